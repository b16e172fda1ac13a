"""Rank each chart's index entries by version and build its chart record from the latest entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline_outer,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from chartroom.functions.versions import is_parsable, is_stable, version_sort_key
from chartroom.keys import CHART_KEY, REPO_KEY
from chartroom.sources.schemas import METADATA_FIELDS

_VERSION_FIELDS = ("version", "app_version", "created", "digest", "urls")


def sort_by_version_desc(entries: Column) -> Column:
    """Sort entries by descending version precedence. The sort is stable, and unparsable versions come last."""
    sort_keys = transform(
        entries,
        lambda entry, pos: struct(
            version_sort_key(entry["version"]).alias("key"), (-pos).alias("back")
        ),
    )
    return transform(
        sort_array(sort_keys, asc=False), lambda sort_key: entries[-sort_key["back"]]
    )


def rank_versions(indexes: DataFrame) -> DataFrame:
    """Return every entry of the parsed indexes with its 1-based ``version_rank`` within its chart.

    ``chart_live`` is false for all entries of a chart whose latest entry is deprecated.
    """
    entries = (
        indexes.select(*REPO_KEY, "repo_url", inline_outer("listings"))
        .withColumn("entries", sort_by_version_desc(col("entries")))
        .withColumn("chart_live", ~get("entries", 0)["deprecated"])
        .select(
            *CHART_KEY,
            "repo_url",
            "chart_live",
            posexplode_outer("entries").alias("place", "entry"),
        )
    )
    return entries.where(col("place").isNotNull()).select(
        *CHART_KEY,
        "repo_url",
        "entry.*",
        (col("place") + 1).alias("version_rank"),
        is_parsable(col("entry.version")).alias("parsable"),
        is_stable(col("entry.version")).alias("stable"),
        "chart_live",
    )


def build_chart_records(listings: Column) -> Column:
    """Convert an index's listings to chart records with chart_name, metadata fields, versions and ``live``.

    The latest entry supplies the chart's metadata and determines whether it is live or deprecated.
    """

    def build_record(listing: Column) -> Column:
        latest_entry = listing["entries"][0]
        versions = transform(
            listing["entries"],
            lambda entry: struct(
                *(entry[field].alias(field) for field in _VERSION_FIELDS)
            ),
        )
        return struct(
            listing["chart_name"].alias("chart_name"),
            *(latest_entry[field].alias(field) for field in METADATA_FIELDS),
            versions.alias("versions"),
            (~latest_entry["deprecated"]).alias("live"),
        )

    ranked_listings = transform(
        F.filter(listings, lambda listing: size(listing["entries"]) > 0),
        lambda listing: listing.withField(
            "entries", sort_by_version_desc(listing["entries"])
        ),
    )
    return transform(ranked_listings, build_record)
