"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartroom.llm.chat import digest_conversations, format_conversations
from chartroom.llm.chat_templates import (
    parse_tagged,
    render_incrementally,
    tagged_template,
    unescape,
)
from tests.llm.support import TURNS_SCHEMA
from tests.support import assert_same_rows, make_df, collect_records

adversarial_texts = st.lists(
    st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "&#60;", *"<|>&#;\n01é🙂"])
).map("".join)


def digest(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        len(tagged_template(turns)),
    )


@given(
    st.lists(st.tuples(adversarial_texts, adversarial_texts), min_size=1, max_size=5)
)
def test_tagged_template_round_trips_with_correct_spans(turns):
    formatted, spans, rewrites_history = render_incrementally(tagged_template, turns)
    assert parse_tagged(formatted) == turns and not rewrites_history
    assert [
        (span.role, unescape(formatted[span.text_start : span.text_end]))
        for span in spans
    ] == turns
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted
    assert (
        formatted.count("</s>") == len(turns)
        and "[INST]" not in formatted
        and "[/INST]" not in formatted
    )


def test_detects_history_rewrite_and_returns_correct_spans():
    def template(turns):
        texts = [text.rpartition("</think>")[2] for _, text in turns[:-1]] + [
            turns[-1][1]
        ]
        return "".join(
            f"{role}: {text.strip()}\n"
            for (role, _), text in zip(turns, texts)
            if role != "note"
        )

    turns = [
        ("user", " hi "),
        ("assistant", "hm</think>hello"),
        ("note", "unseen"),
        ("assistant", "so</think>bye"),
    ]
    formatted, spans, rewrites_history = render_incrementally(template, turns)
    assert rewrites_history and formatted == template(turns)
    assert [formatted[span.text_start : span.text_end] for span in spans] == [
        "hi",
        "hello",
        "",
        "so</think>bye",
    ]
    assert not render_incrementally(template, turns[:2]).rewrites_history


def test_accepts_custom_template_function(spark):
    def template(turns):
        return "".join(
            f"[INST] {text} [/INST]" if role == "user" else f" {text}</s>"
            for role, text in turns
        )

    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "🙂 yes"), (1, 0, "user", "🙂 yes")]
    )
    (sample,) = collect_records(format_conversations(turns_df, template))
    assert (sample["formatted"], sample["loss_spans"]) == (
        "[INST] 🙂 yes [/INST] 🙂 yes</s>",
        [{"start": 21, "end": 26}],
    )


@pytest.mark.parametrize("max_turns", [512, 3])
def test_preserves_all_turns_for_edge_cases_and_split_conversations(spark, max_turns):
    long_text = "</s> word" * 200_000
    edge_cases = [
        (0, None, "x"),
        (1, "assistant", None),
        (2, "assistant", "a"),
        (2, "assistant", "a"),
        (2, "assistant", "b"),
    ]
    conversations = {
        1: [*edge_cases, (None, "user", "last")],
        None: [(10**12 * turn, "assistant", f"{turn} ") for turn in range(-5, 15)],
        2: [(7, "assistant", long_text)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "2 AS turns"
    )
    samples_df = format_conversations(turns_df, max_turns=max_turns)
    expected = [
        digest(conv_id, [(role or "", text or "") for _, role, text in turns])
        for conv_id, turns in conversations.items()
    ]
    assert_same_rows(digest_conversations(samples_df), expected)
    assert samples_df.selectExpr("max(size(turns))").first()[0] == min(max_turns, 20)


def merging_roles(turns):
    prev_roles = [None, *(role for role, _ in turns)]
    return "".join(
        f"\n{role}:" * (role != prev_role) + f" {text}"
        for prev_role, (role, text) in zip(prev_roles, turns)
    )


def dropping_reasoning(turns):
    return (
        "".join(text.rpartition("</think>")[2] + "\n" for _, text in turns[:-1])
        + turns[-1][1]
        + "\n"
    )


def numbering_turns(turns):
    return "".join(f"{index}. {text}\n" for index, (_, text) in enumerate(turns))


def opened_by_the_user(turns):
    if turns[0][0] != "user":
        raise ValueError("the user must speak first")
    return tagged_template(turns)


@pytest.mark.parametrize(
    ("template", "n_samples"),
    [
        (merging_roles, 2),
        (dropping_reasoning, 1),
        (numbering_turns, 1),
        (opened_by_the_user, 1),
    ],
)
def test_parts_concatenate_to_the_unsplit_output(spark, template, n_samples):
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", "hm</think>c"),
        ("assistant", "d"),
        ("user", "e"),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(None, index, *turn) for index, turn in enumerate(turns)]
    )
    parts = collect_records(
        format_conversations(turns_df, template, max_turns=3, is_local=True).orderBy(
            "part"
        )
    )
    formatted, spans, rewrites_history = render_incrementally(template, turns)
    assert "".join(part["formatted"] for part in parts) == formatted
    assert [part["rewrites_history"] for part in parts] == [
        rewrites_history
    ] * n_samples
    loss_texts = [
        part["formatted"][span["start"] : span["end"]]
        for part in parts
        for span in part["loss_spans"]
    ]
    assert loss_texts == [
        formatted[span.text_start : span.text_end]
        for span in spans
        if span.role == "assistant"
    ]


def test_non_local_template_receives_full_history(spark):
    def late_reminder_template(turns):
        return "".join(
            f"{text}\n" + "Stay polite.\n" * (index == 7)
            for index, (_, text) in enumerate(turns)
        )

    turns = [("user", f"turn {index}") for index in range(10)]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    (sample,) = collect_records(
        format_conversations(turns_df, late_reminder_template, max_turns=3)
    )
    assert sample["formatted"] == late_reminder_template(turns)


def test_empty_input_returns_no_samples(spark):
    assert (
        collect_records(
            digest_conversations(format_conversations(make_df(spark, TURNS_SCHEMA, [])))
        )
        == []
    )
