"""Strict JSON parsing and canonical JSON (RFC 8785) serialization.

Equal values serialize identically, so Spark can compare, join and group them as strings.
"""

import json
import math
import re
from decimal import Decimal
from hashlib import sha256
from json.encoder import encode_basestring as quote

from chartroom.formats.trees import (
    Literal,
    Tree,
    RawJson,
    get_children,
    iter_distinct_containers,
    sorted_keys,
    walk,
)

# Appended to hashed summaries. Valid JSON never ends with this character.
HASH_PREFIX = "#"

# Larger inputs are likely to contain expanded aliases, so they use the slower parser that deduplicates subtrees.
_SUBTREE_SHARING_THRESHOLD_CHARS = 4 << 20
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"|[][{}]', re.DOTALL)


def read_json(text: str) -> Tree:
    """Parse a single JSON document into a tree, with numbers as :class:`Literal`."""
    try:
        tree = (
            _loads(text)
            if len(text) < _SUBTREE_SHARING_THRESHOLD_CHARS
            else _loads_bottom_up(text)
        )
    except RecursionError:
        tree = _loads_bottom_up(text)
    if "\\ud" in text or "\\uD" in text:
        # Reject escaped lone surrogates: they are invalid Unicode, so encoding raises a ValueError.
        canonical_json(tree, quote_non_finite=True).encode()
    return tree


def canonical_json(tree: Tree, quote_non_finite: bool = False) -> str:
    """Serialize a tree to canonical JSON. Infinity and NaN are rejected unless ``quote_non_finite`` is set.

    Each container is serialized once and cached for its aliases, so the cost is proportional to the output size.
    """
    parts = []
    comma = ""
    start_indices = []
    cache = {}
    for step, node, is_end in walk(tree, cache):
        brackets = "{}" if type(node) is dict else "[]" if type(node) is list else None
        prefix = f"{comma}{quote(step)}:" if isinstance(step, str) else comma
        if not brackets:
            parts.append(prefix + scalar_json(node, quote_non_finite))
        elif not is_end:
            parts += prefix, brackets[0]
            start_indices.append(len(parts) - 1)
        elif (cached := cache.get(id(node))) is None:
            parts.append(brackets[1])
            cache[id(node)] = slice(start_indices.pop(), len(parts))
        else:
            cache[id(node)] = (
                "".join(parts[cached]) if type(cached) is slice else cached
            )
            parts += prefix, cache[id(node)]
        comma = "," if is_end else ""
    return "".join(parts)


def summarise_nodes(root: dict, max_length: int) -> dict[int, str]:
    """Map each node's ``id`` to a short summary. Two summaries are equal if and only if their subtrees are.

    A summary is the node's canonical JSON if that fits in ``max_length`` characters. Otherwise it is the first
    character, a hash over the child summaries, and :data:`HASH_PREFIX`. Aliases are not expanded.
    """

    def hash_if_needed(text: str, contains_hash: bool = False) -> str:
        return (
            text[0] + sha256(text.encode()).hexdigest() + HASH_PREFIX
            if contains_hash or len(text) > max_length
            else text
        )

    summaries = {}
    for container in iter_distinct_containers(root):
        keys = sorted_keys(container) if type(container) is dict else None
        parts, contains_hash = [], False
        for node in container if keys is None else map(container.get, keys):
            if (summary := summaries.get(id(node))) is None:
                summary = summaries[id(node)] = hash_if_needed(scalar_json(node))
            parts.append(summary)
            contains_hash |= summary[-1] == HASH_PREFIX
        members = ",".join(
            parts
            if keys is None
            else [f"{quote(key)}:{part}" for key, part in zip(keys, parts)]
        )
        summaries[id(container)] = hash_if_needed(
            f"[{members}]" if keys is None else f"{{{members}}}", contains_hash
        )
    return summaries


def scalar_json(value: str | bool | None, quote_non_finite: bool = False) -> str:
    """Serialize a scalar to canonical JSON. See :func:`canonical_json`."""
    if type(value) is str:
        return quote(value)
    if value is None:
        return "null"
    if type(value) is RawJson:
        return value
    literal = str(value).lower()
    if literal in ("true", "false"):
        return literal
    try:
        return _format_number(
            float(int(literal, 0) if literal[:2] in ("0o", "0x") else literal)
        )
    except (ValueError, OverflowError):
        if quote_non_finite:
            return quote(literal.lstrip("+"))
        raise ValueError(f"{value} has no JSON form") from None


def check_json_serialisable(tree: dict | list) -> None:
    """Raise the same errors as :func:`canonical_json`, without serializing the tree or expanding aliases."""
    for container in iter_distinct_containers(tree):
        for node in get_children(container):
            if type(node) is Literal:
                scalar_json(node)


def scalar_text(value: Tree) -> str | None:
    """Return a scalar's original text, or None for nulls and containers."""
    if isinstance(value, str):
        return value
    return str(value).lower() if isinstance(value, bool) else None


def _loads(text: str, **options) -> Tree:
    return json.loads(
        text,
        parse_int=Literal,
        parse_float=Literal,
        parse_constant=_reject_constant,
        **options,
    )


def _loads_bottom_up(text: str) -> Tree:
    """Parse one container at a time, with ``[]`` placeholders for nested ones. Identical subtrees share one object."""
    cache: dict[tuple, Tree] = {}

    def intern_container(parts: list[str], children: list[Tree]) -> Tree:
        cache_key = "".join(parts), *map(id, children)
        if cache_key not in cache:
            cache[cache_key] = parse_container(cache_key[0], children)
        return cache[cache_key]

    def parse_container(template: str, children: list[Tree]) -> Tree:
        parsed = _loads(template, object_pairs_hook=tuple)
        child_iter = iter(children)
        if isinstance(parsed, tuple):
            return {
                key: next(child_iter) if value == [] else value for key, value in parsed
            }
        return [next(child_iter) if value == [] else value for value in parsed]

    stack, offset = [(["["], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(text[offset : token.start()] + "[]")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            parts, children = stack.pop()
            stack[-1][1].append(
                intern_container([*parts, text[offset : token.end()]], children)
            )
            offset = token.end()
    if (
        len(stack) > 1
        or len(
            roots := intern_container([*stack[0][0], text[offset:], "]"], stack[0][1])
        )
        != 1
    ):
        raise ValueError("not one whole JSON value")
    return roots[0]


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("not finite")
    if value.is_integer() and abs(value) < 2**53:
        return str(int(value))
    if 1e-6 <= abs(value) < 1e21:
        return format(Decimal(repr(value)), "f").removesuffix(".0")
    digits, exponent = repr(value).split("e")
    return f"{digits}e{int(exponent):+d}"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
