"""Recursive JSON Schema draft 7 validator that reports validity without error details."""

import re

from tests.bruteforce.documents import canonical, get_nested, type_name


def is_valid(value, schema, root_schema) -> bool:
    if isinstance(schema, bool):
        return schema
    if "$ref" in schema:
        return is_valid(
            value, get_nested(root_schema, *schema["$ref"].split("/")[1:]), root_schema
        )
    checks_by_type = {
        "number": _number_checks,
        "string": _string_checks,
        "array": _array_checks,
        "object": _object_checks,
    }

    def matches_schema(instance, subschema) -> bool:
        return is_valid(instance, subschema, root_schema)

    type_checks = checks_by_type.get(type_name(value))
    return all(_general_checks(value, schema, matches_schema)) and (
        not type_checks or all(type_checks(value, schema, matches_schema))
    )


def _general_checks(value, schema, valid):
    json_types = {
        type_name(value),
        "integer" if isinstance(value, float) and value.is_integer() else None,
    }
    yield "type" not in schema or schema["type"] in json_types
    yield canonical(value) in map(canonical, schema.get("enum", [value]))
    yield canonical(value) == canonical(schema.get("const", value))
    yield all(valid(value, subschema) for subschema in schema.get("allOf", []))
    yield any(valid(value, subschema) for subschema in schema.get("anyOf", [True]))
    yield sum(valid(value, subschema) for subschema in schema.get("oneOf", [True])) == 1
    yield not valid(value, schema.get("not", False))
    yield "if" not in schema or valid(
        value, schema.get("then" if valid(value, schema["if"]) else "else", True)
    )


def _number_checks(value, schema, _):
    yield schema.get("minimum", value) <= value <= schema.get("maximum", value)
    yield schema.get("exclusiveMinimum", value - 1) < value < schema.get(
        "exclusiveMaximum", value + 1
    )
    yield "multipleOf" not in schema or value % schema["multipleOf"] == 0


def _string_checks(value, schema, _):
    yield schema.get("minLength", 0) <= len(value) <= schema.get(
        "maxLength", len(value)
    )
    yield re.search(schema.get("pattern", ""), value)


def _array_checks(value, schema, valid):
    yield schema.get("minItems", 0) <= len(value) <= schema.get("maxItems", len(value))
    yield not schema.get("uniqueItems") or len(set(map(canonical, value))) == len(value)
    yield "contains" not in schema or any(
        valid(item, schema["contains"]) for item in value
    )
    items = schema.get("items", True)
    positional, additional = (
        (items, schema.get("additionalItems", True))
        if isinstance(items, list)
        else ([], items)
    )
    yield all(map(valid, value, positional + [additional] * len(value)))


def _object_checks(value, schema, valid):
    yield schema.get("minProperties", 0) <= len(value) <= schema.get(
        "maxProperties", len(value)
    )
    yield set(schema.get("required", [])) <= set(value)
    for key, member in value.items():
        subschemas = [
            subschema
            for name, subschema in schema.get("properties", {}).items()
            if name == key
        ]
        subschemas += [
            subschema
            for pattern, subschema in schema.get("patternProperties", {}).items()
            if re.search(pattern, key)
        ]
        yield all(
            valid(member, subschema)
            for subschema in subschemas or [schema.get("additionalProperties", True)]
        )
        yield valid(key, schema.get("propertyNames", True))
        dependency = schema.get("dependencies", {}).get(key, True)
        yield valid(
            value,
            {"required": dependency} if isinstance(dependency, list) else dependency,
        )
