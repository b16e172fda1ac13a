"""Edit JSON with an unknown schema as Spark variants, preserving all fields that are not explicitly updated."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_filter,
    to_variant_object,
    try_variant_get,
)

Json = Mapping[str, "Json"] | list["Json"] | Column | str | bool


def to_variant(value: Json) -> Column:
    """Convert nested dicts and lists of columns and literals to a variant, dropping null members and items."""
    if isinstance(value, Mapping):
        return with_members(None, value)
    if isinstance(value, list):
        return append_items(None, value)
    return lit(value).cast("variant")


def get_member(node: Column, path: str) -> Column:
    """Return the variant at a dotted path, or null if the path does not exist."""
    return try_variant_get(node, f"$.{path}", "variant")


def items(node: Column) -> Column:
    """Return an array's items as variants, or an empty array for non-array input."""
    return coalesce(node.try_cast("array<variant>"), array())


def with_members(node: Column | None, members: Mapping[str, Json]) -> Column:
    """Upsert members into an object, removing those set to null. Non-object input is treated as an empty object."""
    updates = create_map(
        *(
            arg
            for key, value in members.items()
            for arg in (lit(key), to_variant(value))
        )
    )
    merged = map_filter(updates, lambda _, value: value.isNotNull())
    if node is not None:
        unchanged = map_filter(
            node.try_cast("map<string, variant>"),
            lambda key, _: ~key.isin(list(members)),
        )
        merged = map_concat(coalesce(unchanged, create_map()), merged)
    return to_variant_object(merged)


def append_items(node: Column | None, new_items: list[Json]) -> Column:
    """Append ``new_items`` to an array, skipping nulls. Non-array input is treated as an empty array."""
    non_null_items = array_compact(array(*map(to_variant, new_items)))
    return to_variant_object(
        non_null_items if node is None else concat(items(node), non_null_items)
    )
