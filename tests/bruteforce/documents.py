"""YAML 1.2 parsing and canonical JSON serialization, implemented independently of the library under test."""

import base64
import json
import math
import re

import numpy as np
import yaml

INVALID = object()
MISSING = object()

_YAML_LITERALS = {
    "true": True,
    "false": False,
    ".inf": math.inf,
    "+.inf": math.inf,
    "-.inf": -math.inf,
}


def load_all(text: str, typed: bool = True) -> list:
    """Parse all YAML documents, or return INVALID. With typed=False, numbers and YAML booleans stay as strings."""
    try:
        if text.startswith('{"'):
            parse_number = float if typed else str
            return [json.loads(text, parse_int=parse_number, parse_float=parse_number)]
        return [
            _node_to_value(node, typed)
            for node in yaml.compose_all(text, yaml.CBaseLoader)
        ]
    except (yaml.YAMLError, ValueError, TypeError, RecursionError):
        return INVALID


def load_values(text: str | None):
    documents = load_all(text or "")
    if documents is INVALID or len(documents) > 1:
        return INVALID
    root = {} if documents in ([], [None]) else documents[0]
    return root if isinstance(root, dict) and _is_json_serializable(root) else INVALID


def load_json(text: str | None):
    try:
        value = json.loads(text or "", parse_int=float)
    except ValueError:
        return INVALID
    return value if _is_json_serializable(value) else INVALID


def from_base64(text: str | None) -> bytes | None:
    base64_pattern = r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    return (
        base64.b64decode(text)
        if text is not None and re.fullmatch(base64_pattern, text)
        else None
    )


def canonical(value) -> str:
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if not isinstance(value, float):
        return json.dumps(value, ensure_ascii=False)
    if value == 0 or 1e-6 <= abs(value) < 1e21:
        return np.format_float_positional(value + 0.0, trim="-")
    return np.format_float_scientific(value, trim="-", exp_digits=1)


def children(value) -> dict:
    if isinstance(value, list):
        return {str(index): item for index, item in enumerate(value)}
    return value if isinstance(value, dict) else {}


def get_nested(value, *path, default=None):
    for segment in path:
        value = children(value).get(segment, MISSING)
    return default if value is MISSING or value is None else value


def to_json_pointer(path) -> str:
    return "".join(
        "/" + str(segment).replace("~", "~0").replace("/", "~1") for segment in path
    )


def type_name(value) -> str:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        float: "number",
    }
    return json_types.get(type(value), "null")


class PlainScalar(str):
    """An unquoted YAML scalar from a document loaded with typed=False."""


def _node_to_value(node, typed: bool):
    if isinstance(node, yaml.MappingNode):
        return {key.value: _node_to_value(value, typed) for key, value in node.value}
    if isinstance(node, yaml.SequenceNode):
        return [_node_to_value(item, typed) for item in node.value]
    text = node.value
    if node.style:
        return text
    if text in ("", "~", "null", "Null", "NULL"):
        return None
    if not typed:
        return PlainScalar(text)
    if text.lower() in _YAML_LITERALS and text in (
        text.lower(),
        text.upper(),
        text.title(),
    ):
        return _YAML_LITERALS[text.lower()]
    if re.fullmatch(r"0x[0-9a-fA-F]+|0o[0-7]+", text):
        return float(int(text, 0))
    return (
        float(text)
        if re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
        else text
    )


def _is_json_serializable(value) -> bool:
    try:
        json.dumps(value, allow_nan=False, ensure_ascii=False).encode()
    except ValueError:
        return False
    return True
