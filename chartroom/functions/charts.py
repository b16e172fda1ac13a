"""Column expressions for the ``charts`` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from chartroom.functions.text import or_empty


def chart_id() -> Column:
    """Build the chart ID, ``<repo_name>/<chart_name>``, which is unique only within a namespace."""
    return concat("repo_name", lit("/"), "chart_name")


def version_id(version: Column) -> Column:
    """Build the version ID, ``<repo_name>/<chart_name>-<version>``."""
    return concat(chart_id(), lit("-"), version)


def latest(field: str) -> Column:
    """Return a field of the chart's latest version. Only that field of ``versions`` is read from disk."""
    return get(col(f"versions.{field}"), 0)


def deduplicate_versions(array_col: str, *fields: str) -> Column:
    """Keep the first entry per non-null version in an array column, as (version, place, *fields) structs.

    Deduplication happens within each row, so it needs no shuffle. Only the requested fields are read from disk.
    """

    def add_position(entry: Column, position: Column) -> Column:
        field_cols = (entry[name].alias(name) for name in fields)
        return struct(
            entry["version"].alias("version"), position.alias("place"), *field_cols
        )

    def keep_first_per_version(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: ~entry["version"].eqNullSafe(
                get(entries, index - 1)["version"]
            ),
        )

    projected = arrays_zip(*(f"{array_col}.{name}" for name in ("version", *fields)))
    # Wrap the sorted entries in a single-element array so they are computed once, not for each comparison.
    return flatten(
        transform(
            array(sort_array(transform(projected, add_position))),
            keep_first_per_version,
        )
    )


def mirror_key() -> Column:
    """Return the latest version's digest, the key that matches a chart to its up-to-date mirrors."""
    return or_empty(latest("digest"))


def api_link(collection: str, *segments: Column | str) -> Column:
    """Build the chart's catalog API path, ``/v1/<collection>/<chart id>/<segments>``."""
    return concat_ws("/", lit(f"/v1/{collection}"), chart_id(), *map(lit, segments))


def icon_link() -> Column:
    """Return the API path of the stored icon, or '' if there is none."""
    return when(col("raw_icon").isNotNull(), api_link("assets", "logo")).otherwise("")
