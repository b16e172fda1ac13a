"""YAML 1.2 (core schema) to and from trees.

PyYAML's own loaders follow YAML 1.1, where ``yes`` is true, ``010`` is eight and the version
``1.10`` loses its zero. Only its event parser and emitter are used here.
"""

import json
import re
from collections.abc import Iterator
from hashlib import sha256

from chartroom.formats.json_text import canonical_json, read_json
from chartroom.formats.trees import (
    MAX_CELL_BYTES,
    Literal,
    Tree,
    estimate_expanded_bytes,
)

try:
    import yaml
except ImportError:
    yaml = None

# Spellings of null, booleans and numbers in the core schema (YAML 1.2.2, section 10.3.2).
_NULLS = frozenset(["", "~", "null", "Null", "NULL"])
_LITERAL = re.compile(
    r"true|True|TRUE|false|False|FALSE"
    r"|[-+]?(?:\.[0-9]+|[0-9]+(?:\.[0-9]*)?)(?:[eE][-+]?[0-9]+)?"
    r"|0o[0-7]+|0x[0-9a-fA-F]+"
    r"|[-+]?\.(?:inf|Inf|INF)|\.(?:nan|NaN|NAN)"
)
_TYPED_SCALAR_PREFIXES = frozenset(["", *"~nNtTfF+-.0123456789"])
_TYPED_TAGS = frozenset(
    f"tag:yaml.org,2002:{name}" for name in ("null", "bool", "int", "float")
)

# Strings that neither YAML 1.2 nor 1.1 would take for anything else when left unquoted.
_PLAIN_STRING = re.compile(
    r"(?!(?:null|true|false|yes|no|on|off|y|n)$)[a-z/]", re.IGNORECASE
)
_JSON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{},:"]+')

# What YAML 1.2 allows but the scanner takes otherwise: three former line breaks, and most characters in an anchor.
_LEGACY_LINE_BREAK = re.compile("[\x85\u2028\u2029]")
_ANCHOR = re.compile(r"(?<![^\s\[{,])([&*])([^\s\[\]{},\"'\\:]+)")
_ANCHOR_SPECIAL_CHAR = re.compile(r"[^\w\x00-\x1f\x7f-\x9f-]", re.ASCII)


def read_documents(text: str, any_size: bool = False) -> list[Tree]:
    """Every document of a YAML stream. Keys are text, and the last repeated key wins.

    A caller that streams the nodes out can ask for ``any_size``. For the others, a text is an error if
    its aliases expand it beyond the 2 GiB that the cell with their result could hold.
    """
    if text.lstrip().startswith("{"):
        # JSON is YAML, but the YAML parser is slower and refuses escaped surrogate pairs.
        try:
            return [read_json(text)]
        except ValueError:
            pass
    loader = _get_yaml_class("BaseLoader")
    has_anchors = "&" in text
    needs_shield = has_anchors or (
        not text.isascii() and _LEGACY_LINE_BREAK.search(text)
    )
    try:
        documents = _compose(
            _parse_events_with_escaping(loader, text)
            if needs_shield
            else iter(loader(text).get_event, None)
        )
    except yaml.YAMLError as error:
        raise ValueError("invalid YAML: " + " ".join(str(error).split())) from error
    if (
        has_anchors
        and not any_size
        and estimate_expanded_bytes(documents) > MAX_CELL_BYTES
    ):
        raise ValueError("aliases expand the document beyond what one cell can hold")
    return documents


def read_mapping(text: str | None, any_size: bool = False) -> dict:
    """The single mapping that a text holds; a text without content is the empty mapping."""
    documents = read_documents(text or "", any_size)
    if documents in ([], [None]):
        return {}
    if len(documents) > 1 or not isinstance(documents[0], dict):
        raise ValueError("not a single YAML mapping")
    return documents[0]


def canonical_json_to_yaml(text: str | None) -> str | None:
    """Canonical JSON as block-style YAML. It goes token by token, so no tree is built."""
    return text and yaml.emit(
        _json_to_yaml_events(text),
        Dumper=_get_yaml_class("SafeDumper"),
        allow_unicode=True,
        width=2**30,
    )


def json_as_yaml(text: str | None) -> str:
    """Any JSON text as block-style YAML with keys sorted at every level."""
    return canonical_json_to_yaml(canonical_json(read_json(text or "")))


def _get_yaml_class(name: str) -> type:
    if yaml is None:
        raise ImportError(
            "PyYAML must be installed on the executors to read or write YAML"
        )
    return getattr(yaml, "C" + name, None) or getattr(yaml, name)


def _parse_events_with_escaping(loader: type, text: str) -> Iterator:
    """Scan with the characters that YAML 1.1 would trip over spelled as letters, and restore them in the scalars."""
    mark = "Z" + sha256(text.encode()).hexdigest()[:12]

    def spell(character: re.Match) -> str:
        return f"{mark}{ord(character[0]):06x}"

    shielded = _LEGACY_LINE_BREAK.sub(spell, text)
    shielded = _ANCHOR.sub(
        lambda anchor: anchor[1] + _ANCHOR_SPECIAL_CHAR.sub(spell, anchor[2]), shielded
    )
    for event in iter(loader(shielded).get_event, None):
        if type(event) is yaml.ScalarEvent and mark in event.value:
            first, *others = event.value.split(mark)
            event.value = first + "".join(
                chr(int(piece[:6], 16)) + piece[6:] for piece in others
            )
        yield event


def _compose(events: Iterator) -> list[Tree]:
    members = []
    in_mapping = False
    enclosing = []
    anchors = {}
    for event in events:
        kind = type(event)
        if kind is yaml.ScalarEvent:
            is_key = in_mapping and not len(members) % 2
            members.append(event.value if is_key else _parse_scalar(event))
            if event.anchor:
                anchors[event.anchor] = _parse_scalar(event)
        elif kind is yaml.MappingStartEvent or kind is yaml.SequenceStartEvent:
            enclosing.append((members, in_mapping, event.anchor))
            members = []
            in_mapping = kind is yaml.MappingStartEvent
        elif kind is yaml.MappingEndEvent or kind is yaml.SequenceEndEvent:
            value = dict(zip(members[::2], members[1::2])) if in_mapping else members
            members, in_mapping, anchor = enclosing.pop()
            _append_member(members, in_mapping, value)
            if anchor:
                anchors[anchor] = value
        elif kind is yaml.AliasEvent:
            if event.anchor not in anchors:
                raise ValueError(
                    f"alias *{event.anchor} is undefined or refers to itself"
                )
            _append_member(members, in_mapping, anchors[event.anchor])
        elif kind is yaml.DocumentStartEvent:
            anchors = {}
    return members


def _append_member(members: list, in_mapping: bool, value: Tree) -> None:
    if in_mapping and not len(members) % 2 and not isinstance(value, str):
        raise ValueError("a mapping key is not text")
    members.append(value)


def _parse_scalar(event) -> Tree:
    text = event.value
    if text[:1] in _TYPED_SCALAR_PREFIXES and (
        event.tag in _TYPED_TAGS if event.tag else event.implicit[0]
    ):
        if text in _NULLS:
            return None
        if _LITERAL.fullmatch(text):
            return Literal(text)
    return text


def _json_to_yaml_events(text: str) -> Iterator:
    brackets = {
        "{": yaml.MappingStartEvent(None, None, True),
        "}": yaml.MappingEndEvent(),
        "[": yaml.SequenceStartEvent(None, None, True),
        "]": yaml.SequenceEndEvent(),
    }
    yield from (yaml.StreamStartEvent(), yaml.DocumentStartEvent())
    for token in _JSON_TOKEN.finditer(text):
        yield brackets.get(token[0]) or _scalar_event(token[0])
    yield from (yaml.DocumentEndEvent(), yaml.StreamEndEvent())


def _scalar_event(token: str):
    if not token.startswith('"'):
        return yaml.ScalarEvent(None, None, (True, False), token)
    value = json.loads(token) if "\\" in token else token[1:-1]
    style = None if _PLAIN_STRING.match(value) and value.isprintable() else '"'
    return yaml.ScalarEvent(None, None, (True, True), value, style=style)
