"""Strict JSON parsing with Spark's built-in parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null."""
    return _parse_strict_object(text, "_any string").isNotNull()


def parse_json_fields(text: Column | str, schema: str) -> Column:
    """Parse the fields in ``schema`` from a JSON object. Fields with a type mismatch are null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Return :func:`parse_json_fields` if :func:`is_json_object` is true, otherwise null. Usually parses only once."""
    return coalesce(
        _parse_strict_object(text, schema),
        when(is_json_object(text), parse_json_fields(text, schema)),
    )


def json_number(text: Column) -> Column:
    """Parse a JSON number as a double. Return null for other JSON types."""
    # Failed casts incur exception overhead, so only cast values that look numeric.
    return when(substring(text, 1, 1).between("-", "9"), text.try_cast("double"))


def json_string(text: Column) -> Column:
    """Decode a JSON string literal. Return null for other JSON types."""
    return when(text.startswith('"'), get_json_object(text, "$"))


def to_json_string(text: Column) -> Column:
    """Encode text as a canonical JSON string literal."""
    quoted = regexp_extract(to_json(array(text)), r"(?s)^\[(.*)\]\z", 1)
    # Spark escapes control characters with uppercase hex digits; canonical JSON requires lowercase.
    tokens = regexp_extract_all(quoted, lit(r"(?s)\\u00..|\\.|[^\\]+"), 0)
    normalized_tokens = transform(
        tokens,
        lambda token: when(
            token.startswith("\\u"), translate(token, "ABCDEF", "abcdef")
        ).otherwise(token),
    )
    needs_escaping = text.rlike(r'["\\\x00-\x1f]')
    return when(needs_escaping, array_join(normalized_tokens, "")).otherwise(
        concat(lit('"'), text, lit('"'))
    )


def _parse_strict_object(text: Column | str, schema: str) -> Column:
    """Parse exactly one JSON object. Return null if it is malformed or a field's type does not match ``schema``.

    ``from_json`` alone accepts trailing content and returns partial results for malformed input. To detect this,
    the text is wrapped in an array between two sentinels containing its hash. In practice the input cannot contain
    its own hash, so it cannot forge a sentinel to escape the array.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":[{"_seal":'),
        sentinel,
        lit("},"),
        text,
        lit(',{"_seal":'),
        sentinel,
        lit("}]}"),
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flawed"}
    parsed = from_json(
        wrapped, f"items array<struct<{schema}, _seal string>>, flawed string", options
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        before, payload, after = (get(wrapper["items"], index) for index in range(3))
        is_valid = (
            wrapper["flawed"].isNull()
            & (before["_seal"] == sentinel)
            & (after["_seal"] == sentinel)
        )
        return when(is_valid, payload.dropFields("_seal"))

    # Bind the wrapper to a lambda argument so it is parsed once, not for each field access.
    return get(transform(array(parsed), unwrap_if_valid), 0)
