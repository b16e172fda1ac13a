"""List and look up stored releases, and validate requests against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    least,
    lit,
    ltrim,
    replace,
    sequence,
    struct,
    translate,
    upper,
    when,
    zeroifnull,
)

from chartroom.functions.nodes import json_to_yaml
from chartroom.functions.text import or_empty
from chartroom.functions.times import parse_instant
from chartroom.keys import RELEASE_KEY, REVISION_KEY
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.scaling.ordering import add_row_numbers
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.sources.schemas import METADATA_FIELDS

# Maps each status query keyword to the statuses it selects.
STATUSES_BY_KEYWORD = {
    "deployed": ("DEPLOYED",),
    "deleted": ("DELETED",),
    "deleting": ("DELETING",),
    "failed": ("FAILED",),
    "superseded": ("SUPERSEDED",),
    "pending": ("PENDING_INSTALL", "PENDING_UPGRADE", "PENDING_ROLLBACK"),
}
STATUSES = (
    "UNKNOWN",
    *(status for statuses in STATUSES_BY_KEYWORD.values() for status in statuses),
)

# Sentinel value sent by the UI when no single namespace is selected.
ALL_NAMESPACES = "_all"

_TARGETS_PER_BLOCK = 4096


def get_current_revisions(releases: DataFrame) -> DataFrame:
    """Return the highest revision of each release."""
    return latest_per_key(releases, RELEASE_KEY, "revision")


def get_deployed_revisions(releases: DataFrame) -> DataFrame:
    """Return the highest revision with status DEPLOYED for each release."""
    return get_current_revisions(releases.where(col("status") == "DEPLOYED"))


def parse_status_query(query: str) -> list[str]:
    """Parse a comma-separated status query. '' selects DEPLOYED and FAILED; 'all' excludes only SUPERSEDED."""
    if not query:
        return ["DEPLOYED", "FAILED"]
    if "all" in query:
        return [status for status in STATUSES if status != "SUPERSEDED"]
    return [
        status
        for keyword in query.lower().split(",")
        for status in STATUSES_BY_KEYWORD.get(keyword, ())
    ]


def filter_status(releases: DataFrame, query: str = "") -> DataFrame:
    """Return the revisions whose status matches the query."""
    return releases.where(col("status").isin(parse_status_query(query)))


def list_releases(
    releases: DataFrame,
    queries: Sequence[str],
    namespace: str = "",
    limit: int | None = None,
) -> DataFrame:
    """Return each release's latest matching revision per status query, ranked by name and namespace."""
    if namespace not in ("", ALL_NAMESPACES):
        releases = releases.where(col("namespace") == namespace)
    matching_queries = [
        when(col("status").isin(parse_status_query(query)), query) for query in queries
    ]
    detail_columns = ["revision", "status", "chart_name", "chart_version"]
    matches = releases.select(
        *RELEASE_KEY, *detail_columns, or_empty("chart_metadata.icon").alias("icon")
    ).withColumn("status_query", explode(array_compact(array(*matching_queries))))
    latest_matches = latest_per_key(matches, ["status_query", *RELEASE_KEY], "revision")
    numbered, _ = add_row_numbers(
        latest_matches, "status_query", "release_name", "namespace"
    )
    offsets = numbered.groupBy("status_query").agg(
        (F.min("position") - 1).alias("offset")
    )
    listing = skew_safe_join(numbered, offsets, ["status_query"]).select(
        "status_query",
        *RELEASE_KEY,
        (col("position") - col("offset")).alias("position"),
        *detail_columns,
        "icon",
    )
    return listing if limit is None else listing.where(col("position") <= limit)


def get_releases(
    releases: DataFrame, requests: DataFrame, with_notes: bool = False
) -> DataFrame:
    """Look up the revision for each request. Namespace '' matches every namespace that has the revision.

    Each revision is expanded to one row per lookup key that matches it, so the wildcard namespace and
    "latest" (revision 0) are ordinary join keys.
    """
    join_key = ["asked_namespace", "release_name", "asked_revision"]
    nonzero_revisions = releases.select(*REVISION_KEY).where(col("revision") != 0)
    revision_lookup = (
        nonzero_revisions.withColumn("asked_revision", col("revision"))
        .unionByName(
            get_current_revisions(releases.select(*REVISION_KEY)).withColumn(
                "asked_revision", lit(0)
            )
        )
        .withColumn(
            "asked_namespace", explode(array_distinct(array("namespace", lit(""))))
        )
    )
    request_keys = requests.select(
        "op_id",
        col("namespace").alias("asked_namespace"),
        "release_name",
        zeroifnull("target_revision").alias("asked_revision"),
    )
    contents = releases.withColumn("manifest", ltrim(or_empty("manifest"), lit("\n")))
    return skew_safe_join(
        skew_safe_join(request_keys, revision_lookup, join_key), contents, REVISION_KEY
    ).select(
        "op_id",
        coalesce("namespace", "asked_namespace").alias("namespace"),
        col("revision").isNotNull().alias("found"),
        "revision",
        "status",
        "chart_name",
        "chart_version",
        "manifest",
        *(["notes"] if with_notes else []),
    )


def check_release_requests(releases: DataFrame, requests: DataFrame) -> DataFrame:
    """Validate each request independently against stored releases, adding ``outcome`` and ``current_revision``."""
    current = get_current_revisions(releases).select(
        *RELEASE_KEY,
        col("revision").alias("current_revision"),
        col("status").alias("current_status"),
    )
    targets = releases.select(
        *RELEASE_KEY,
        col("revision").alias("target_revision"),
        lit(True).alias("target_stored"),
    )
    action = col("action")
    release_exists = col("current_revision").isNotNull()
    outcome = (
        when(action == "install", when(release_exists, "conflict").otherwise("ok"))
        .when((action == "rollback") & col("target_revision").isNull(), "unprocessable")
        .when(
            ~release_exists | ((action == "rollback") & col("target_stored").isNull()),
            "not_found",
        )
        .when((action == "upgrade") & (col("current_status") == "DELETED"), "deleted")
        .otherwise("ok")
    )
    return skew_safe_join(
        skew_safe_join(requests, current, RELEASE_KEY),
        targets,
        [*RELEASE_KEY, "target_revision"],
    ).select(*requests.columns, outcome.alias("outcome"), "current_revision")


def list_rollback_targets(releases: DataFrame) -> DataFrame:
    """List every earlier revision number, whether stored or not, for each non-deleted release.

    Numbers are generated in blocks, so a very long history is exploded in parallel across tasks.
    """
    last_target = col("current_revision") - 1
    block_end = least(col("block") + _TARGETS_PER_BLOCK - 1, last_target)
    targets = (
        get_current_revisions(releases)
        .where((col("revision") > 1) & col("deleted_at").isNull())
        .select(*RELEASE_KEY, col("revision").alias("current_revision"))
        .withColumn(
            "block", explode(sequence(lit(1), last_target, lit(_TARGETS_PER_BLOCK)))
        )
        .repartition(*RELEASE_KEY, "block")
        .withColumn("target_revision", explode(sequence("block", block_end)))
    )
    stored_revisions = releases.select(
        *RELEASE_KEY,
        col("revision").alias("target_revision"),
        col("status").alias("target_status"),
        col("chart_version").alias("target_chart_version"),
    )
    return targets.join(
        stored_revisions, [*RELEASE_KEY, "target_revision"], "left"
    ).select(
        *RELEASE_KEY,
        "target_revision",
        "current_revision",
        (col("target_revision") == last_target).alias("is_default"),
        col("target_status").isNotNull().alias("stored"),
        "target_status",
        "target_chart_version",
    )


def normalize_releases(records: DataFrame) -> DataFrame:
    """Convert release records from the newer storage format to the ``releases`` schema.

    Adds ``record_name`` and ``error``. A record missing info or chart metadata is flagged as an
    error and keeps only its identifying columns.
    """
    info = col("release.info")
    chart = col("release.chart.metadata")
    status = upper(
        translate(replace(info["status"], lit("uninstall"), lit("delet")), "-", "_")
    )
    normalized_columns = {
        "status": when(status.isin(*STATUSES), status).otherwise("UNKNOWN"),
        "chart_name": or_empty(chart["name"]),
        "chart_version": or_empty(chart["version"]),
        "app_version": or_empty(chart["appVersion"]),
        "chart_metadata": struct(
            *(chart[field].alias(field) for field in METADATA_FIELDS)
        ),
        "chart_values": json_to_yaml(coalesce("release.chart.values", lit("{}"))),
        "config": json_to_yaml(coalesce("release.config", lit("{}"))),
        "manifest": or_empty("release.manifest"),
        "notes": or_empty(info["notes"]),
    }
    for column, field in (("deployed_at", "last_deployed"), ("deleted_at", "deleted")):
        # The format represents an unset timestamp as a date in year 1.
        normalized_columns[column] = when(
            ~info[field].startswith("0001-"), parse_instant(info[field])
        )
    is_invalid = info.isNull() | chart.isNull()
    return repartition_small_input(records).select(
        "namespace",
        col("release.name").alias("release_name"),
        col("release.version").alias("revision"),
        *(
            when(~is_invalid, value).alias(column)
            for column, value in normalized_columns.items()
        ),
        col("name").alias("record_name"),
        is_invalid.alias("error"),
    )
