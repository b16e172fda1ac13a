"""Column expressions that describe Secret entries without exposing their values unless requested."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    length,
    map_entries,
    map_keys,
    octet_length,
    reverse,
    size,
    unbase64,
    when,
)

from chartroom.functions.text import is_true, decode_utf8_lossy

_BASE64_PATTERN = r"^[A-Za-z0-9+/]*+={0,2}\z"


def deduplicate_map_entries(data: Column | str) -> Column:
    """Return the last (key, value) entry for each key. Maps parsed from JSON can contain duplicate keys."""
    entries = map_entries(data)
    keys = map_keys(data)
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def entry_details(
    key: Column, encoded: Column, reveal_keys: Sequence[str]
) -> dict[str, Column]:
    """Return the ``decodable``, ``size_bytes`` and ``revealed`` columns for a base64 value.

    ``revealed`` holds the decoded text only if the key is in ``reveal_keys``.
    """
    is_decodable = is_true(encoded.rlike(_BASE64_PATTERN) & (length(encoded) % 4 == 0))
    decoded = when(is_decodable, unbase64(encoded))
    return {
        "decodable": is_decodable,
        "size_bytes": octet_length(decoded),
        "revealed": when(key.isin(list(reveal_keys)), decode_utf8_lossy(decoded)),
    }
