"""Flatten YAML and JSON documents into node rows, and provide column expressions for those rows.

Python is used only for parsing. Spark receives a document as nodes with a subset of these columns:

``address``
    The node's RFC 6901 JSON pointer, with array indexes prefixed: ``/hosts/~#0``. The prefix cannot occur
    in an escaped key, so an address also identifies which ancestors are arrays.
``json``
    The node's subtree as canonical JSON.
``summary``
    The canonical JSON if it is short; otherwise its first character and a hash of the subtree.
``children``
    For containers, a map from each child's key or index to its serialised value; null for scalars.

YAML aliases can expand a few hundred bytes into millions of nodes, so values documents are streamed and no row
holds a large subtree. Only schemas, which are JSON and have no aliases, are returned as a single array.
"""

import json
import re
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from chartroom.formats.dialects import ECMASCRIPT
from chartroom.formats.json_text import (
    HASH_PREFIX,
    canonical_json,
    check_json_serialisable,
    read_json,
    scalar_json,
    summarise_nodes,
)
from chartroom.formats.matching import Pattern, read_pattern
from chartroom.formats.trees import (
    MAX_CELL_BYTES,
    PathStep,
    Tree,
    estimate_nested_bytes,
    sorted_keys,
    walk,
)
from chartroom.formats.yaml_text import json_as_yaml, read_mapping
from chartroom.functions.cells import convert_with_errors
from chartroom.functions.patterns import PATTERN

ARRAY_INDEX_PREFIX = "~#"
# JSON longer than this is replaced by a hash in summaries.
MAX_SUMMARY_CHARS = 1024


def schema_nodes(text: Column | str) -> Column:
    """Return (address, json, children, patterns) for each node of a JSON object, or null for any other input.

    ``patterns`` holds the parsed regex of a ``pattern`` node or of each ``patternProperties`` key (null if invalid).
    """
    node_schema = f"struct<address: string, json: string, children: map<string, string>, patterns: array<{PATTERN}>>"
    return convert_with_errors(_read_schema, f"array<{node_schema}>", text)["value"]


def json_members(text: Column | str) -> Column:
    """Return a JSON object's (key, json) members in canonical order and form, or null for any other input."""

    def parse_members(json_text: str | None) -> list[tuple[str, str]]:
        tree = read_json_object(json_text)
        return [(key, canonical_json(tree[key])) for key in sorted_keys(tree)]

    return convert_with_errors(
        parse_members, "array<struct<key: string, json: string>>", text
    )["value"]


def extract_json_at_pointers(text: Column | str, pointers: Column) -> Column:
    """Extract the canonical JSON at each pointer from a YAML mapping, with null for missing or null values.

    Returns null instead of an array if the document is invalid. Only the requested nodes are serialised.
    """

    def extract_values(yaml_text: str | None, pointers_json: str) -> list[str | None]:
        root = parse_yaml_values(yaml_text)
        values = (
            None if path is None else get_json_at_pointer(root, path)
            for path in json.loads(pointers_json)
        )
        return [None if value == "null" else value for value in values]

    return convert_with_errors(
        extract_values, "array<string>", text, to_json(pointers)
    )["value"]


def json_to_yaml(text: Column | str) -> Column:
    """Convert JSON to YAML with sorted keys, returning null for null or invalid input."""
    return convert_with_errors(json_as_yaml, "string", text)["value"]


def node_type(text: Column) -> Column:
    """Return the type of a canonical JSON string or summary: object, array, string, boolean, null or number."""
    first_char = substring(text, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def address_to_pointer(address: Column) -> Column:
    """Convert an address to a plain RFC 6901 JSON pointer."""
    return replace(address, lit(ARRAY_INDEX_PREFIX), lit(""))


def shape(address: Column) -> Column:
    """Strip the index numbers from an address so that all elements of an array share the same path."""
    return regexp_replace(address, ARRAY_INDEX_PREFIX + r"\d+", ARRAY_INDEX_PREFIX)


def escape_key(key: Column) -> Column:
    """Escape a key for use as a JSON pointer segment."""
    return replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))


def unescape_key(step: Column) -> Column:
    """Unescape a JSON pointer segment to recover the original key."""
    return replace(replace(step, lit("~1"), lit("/")), lit("~0"), lit("~"))


def dotted_to_pointer(dotted_path: Column) -> Column:
    """``ingress.enabled`` as ``/ingress/enabled``."""
    return concat(lit("/"), replace(escape_key(dotted_path), lit("."), lit("/")))


def steps(address: Column) -> Column:
    """Split an address into ``array<struct<index, key>>``, which sorts indexes numerically and keys bytewise."""

    def parse_segment(text: Column) -> Column:
        key = unescape_key(address_to_pointer(text))
        index = when(text.startswith(ARRAY_INDEX_PREFIX), key.try_cast("int"))
        return struct(index.alias("index"), key.alias("key"))

    return transform(regexp_extract_all(address, lit("/([^/]*)"), 1), parse_segment)


def parse_yaml_values(text: str | None) -> dict:
    """Parse a JSON-serialisable YAML mapping. Raises ``ValueError`` for any other input."""
    root = read_mapping(text)
    check_json_serialisable(root)
    return root


def read_json_object(text: str | None) -> dict:
    """Parse a JSON object. Raises ``ValueError`` for any other input."""
    tree = read_json(text or "")
    if not isinstance(tree, dict):
        raise ValueError("not a JSON object")
    return tree


def get_json_at_pointer(root: dict, pointer: str) -> str | None:
    """Return the canonical JSON at a pointer, or None if the path does not exist."""
    try:
        return canonical_json(reduce(_child, pointer.split("/"), {"": root}))
    except LookupError:
        return None


def stream_subtrees(
    root: dict, max_chars: int, depth: int | None = None
) -> Iterator[tuple]:
    """Yield (address, json, children) for each node, down to ``depth`` if specified.

    A container or child entry whose JSON is longer than ``max_chars`` is replaced by its hash.
    """
    summaries = summarise_nodes(root, max_chars)
    stack = [("", root)]
    while stack:
        address, node = stack.pop()
        if type(node) is dict or type(node) is list:
            members = _list_members(node)
            yield address, summaries[id(node)], [
                (str(step), summaries[id(child)]) for step, child in members
            ]
            if depth is None or address.count("/") < depth:
                stack += [
                    (address + _format_path_step(step), child)
                    for step, child in reversed(members)
                ]
        else:
            summary = summaries[id(node)]
            yield address, (
                scalar_json(node) if summary[-1] == HASH_PREFIX else summary
            ), None


def stream_summaries(root: dict, folds: bool) -> Iterator[tuple]:
    """Yield (parent address, address, summary, is_folded) for each node. The root's parent is None.

    If ``folds`` is set, each large container is traversed only once. Its other aliases are flagged
    ``is_folded`` and their children are skipped.
    """
    summaries = summarise_nodes(root, MAX_SUMMARY_CHARS)
    visited = set()
    stack = [("", root)]
    yield None, "", summaries[id(root)], False
    while stack:
        parent, container = stack.pop()
        for step, node in _list_members(container):
            address = parent + _format_path_step(step)
            summary = summaries[id(node)]
            is_folded = id(node) in visited
            yield parent, address, summary, is_folded
            if summary[0] in "{[" and not is_folded:
                stack.append((address, node))
                if folds and summary[-1] == HASH_PREFIX:
                    visited.add(id(node))


def stream_nodes(text: str | None) -> Iterator[tuple]:
    """Yield (ordinal, address, json, n_children) for each node of a YAML mapping, or one all-null row if invalid.

    A container's ``json`` is just its opening bracket. Aliases are expanded lazily, so memory usage
    does not grow with the number of rows.
    """
    try:
        root = read_mapping(text, any_size=True)
        check_json_serialisable(root)
    except ValueError:
        yield None, None, None, None
        return
    parent, ordinal = "", 0
    for step, node, is_container_end in walk(root):
        if not isinstance(node, (dict, list)):
            yield ordinal, parent + _format_path_step(step), scalar_json(node), None
        elif is_container_end:
            parent = parent.rpartition("/")[0]
            continue
        else:
            parent += _format_path_step(step)
            yield ordinal, parent, "{" if isinstance(node, dict) else "[", len(node)
        ordinal += 1


def _format_path_step(step: PathStep) -> str:
    if isinstance(step, str):
        return "/" + step.replace("~", "~0").replace("/", "~1")
    return "" if step is None else f"/{ARRAY_INDEX_PREFIX}{step}"


def _list_members(container: dict | list) -> list[tuple[PathStep, Tree]]:
    return list(container.items() if type(container) is dict else enumerate(container))


def _child(node: Tree, step: str) -> Tree:
    if isinstance(node, dict):
        return node[step.replace("~1", "/").replace("~0", "~")]
    if isinstance(node, list) and re.fullmatch("0|[1-9][0-9]{0,18}", step):
        return node[int(step)]
    raise LookupError(step)


def _read_schema(text: str | None) -> list[tuple]:
    root = read_json_object(text)
    if estimate_nested_bytes(root) > MAX_CELL_BYTES:
        raise ValueError("the nodes are more than one cell can hold")
    return [
        (*node, _extract_patterns(*node))
        for node in stream_subtrees(root, MAX_CELL_BYTES)
    ]


def _extract_patterns(
    address: str, text: str, children: list | None
) -> list[Pattern | None] | None:
    def try_parse_pattern(regex: str) -> Pattern | None:
        try:
            return read_pattern(regex, ECMASCRIPT)
        except ValueError:
            return None

    if address.endswith("/pattern") and text.startswith('"'):
        return [try_parse_pattern(json.loads(text))]
    if address.endswith("/patternProperties") and text.startswith("{"):
        return [try_parse_pattern(key) for key, _ in children]
    return None
