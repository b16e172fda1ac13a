"""Chat templates. The formatter treats each template as an opaque function from turns to text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

# Matches the first character of control tokens in common chat formats, and of the escape sequence itself.
_CONTROL_TOKEN = re.compile(r"<(?=/?s>|\|)|\|(?=>)|\[(?=/?INST\])|&(?=#)")
_ESCAPE_SEQUENCE = re.compile(r"&#(\d+);")
_TAGGED_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


class TurnSpan(NamedTuple):
    """Code point offsets in the output for a full turn (including control tokens) and for its text alone."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderResult(NamedTuple):
    formatted: str
    turns: list[TurnSpan]
    rewrites_history: bool


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render ``<s>``, followed by ``<|role|>``, a newline, the text, ``</s>`` and a newline for each turn."""
    return "<s>" + "".join(
        f"<|{escape(role)}|>\n{escape(text)}</s>\n" for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse formatted text back into turns. This is the exact inverse of :func:`tagged_template`."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TAGGED_TURN.findall(formatted)
    ]


def escape(text: str) -> str:
    """Replace the first character of each control token with a numeric reference to prevent turn injection."""
    if "<" not in text and ">" not in text and "[" not in text and "&" not in text:
        return text
    return _CONTROL_TOKEN.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1])), text)


def render_incrementally(template: Template, turns: Sequence[Turn]) -> RenderResult:
    """Render successive prefixes of a conversation, using the newly appended output as each turn's span.

    If an output does not start with the previous one, the template rewrites history, for example by
    dropping the reasoning from earlier answers. Prefix-based spans would then be wrong, so each turn is located
    in the final output instead, spanning from the end of the previous turn's text to the end of its own.
    """
    spans, previous = [], ""
    for n_turns, (role, _) in enumerate(turns, 1):
        current = template(turns[:n_turns])
        if not current.startswith(previous):
            return _locate_in_final_output(template, turns)
        text_span = _find_text_span(
            template, turns[:n_turns], n_turns - 1, current, len(previous)
        )
        spans.append(TurnSpan(role, len(previous), len(current), *text_span))
        previous = current
    return RenderResult(previous, spans, False)


def render_part(
    template: Template, turns: Sequence[Turn], has_context: bool
) -> RenderResult | None:
    """Render one part of a conversation. If ``has_context``, the first turn precedes the part and is not output.

    Returns None if the part shows that the template needs the whole conversation: it rewrites history, rejects
    a partial conversation, or renders a turn differently when given only the previous turn as context.
    """
    try:
        formatted, spans, rewrites_history = render_incrementally(template, turns)
        if rewrites_history or any(
            template([previous_turn, turn])
            != template([previous_turn]) + formatted[span.start : span.end]
            for previous_turn, turn, span in zip(turns, turns[1:], spans[1:])
        ):
            return None
    except Exception:
        # Templates can raise any exception. Errors unrelated to splitting recur when rendering the full conversation.
        return None
    context_end, part_spans = (spans[0].end, spans[1:]) if has_context else (0, spans)
    shifted_spans = [
        TurnSpan(role, *(offset - context_end for offset in offsets))
        for role, *offsets in part_spans
    ]
    return RenderResult(formatted[context_end:], shifted_spans, False)


def _locate_in_final_output(template: Template, turns: Sequence[Turn]) -> RenderResult:
    output = template(turns)
    spans = []
    previous_end = 0
    for index, (role, _) in enumerate(turns):
        text_start, text_end = _find_text_span(
            template, turns, index, output, previous_end
        )
        end = len(output) if index == len(turns) - 1 else text_end
        spans.append(
            TurnSpan(role, min(previous_end, text_start), end, text_start, text_end)
        )
        previous_end = text_end
    return RenderResult(output, spans, True)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str, fallback: int
) -> tuple[int, int]:
    """Locate a turn's text in ``output`` by substituting two probe strings and excluding the common prefix and suffix.

    Returns an empty span at ``fallback`` if the template does not render the turn's text.
    """
    first, second = (
        template([*turns[:index], (turns[index][0], probe), *turns[index + 1 :]])
        for probe in "01"
    )
    if first == second:
        return fallback, fallback
    start = min(
        _common_prefix_length(first, second), _common_prefix_length(first, output)
    )
    rev_tail = first[start:][::-1]
    suffix_len = min(
        _common_prefix_length(rev_tail, second[start:][::-1]),
        _common_prefix_length(rev_tail, output[start:][::-1]),
    )
    return start, len(output) - suffix_len


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search to compare slices instead of individual characters."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
