"""Determine which repositories to sync, and merge their charts and sync state into the catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    min_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from chartroom.functions.text import is_true, or_empty, trim_whitespace
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, REPO_KEY
from chartroom.operators.ranking import build_chart_records
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.indexes import (
    fetch_succeeded,
    latest_fetches,
    with_row_location,
    with_content,
    with_listings,
)
from chartroom.sources.schemas import METADATA_FIELDS

FAILED_OUTCOMES = ("fetch_failed", "invalid_index", "no_charts")

_FETCH_COLUMNS = [
    *REPO_KEY,
    "fetch_id",
    "fetched_at",
    "repo_url",
    "checksum",
    "outcome",
    "problem",
]


def inspect_fetches(
    fetches: DataFrame,
    fetch_log: DataFrame,
    stored_checksums: DataFrame | None = None,
    failed: DataFrame | None = None,
) -> DataFrame:
    """Classify fetches by outcome, reading and parsing only the indexes that changed.

    ``fetches`` holds summary rows selected from ``fetch_log``, which must include row locations. An index is
    skipped if its ``checksum`` matches the repository's stored checksum or that of one of its earlier
    failures in ``failed`` (see :func:`get_failed_fetches`).

    Returns one row per chart of each parsed index, and at least one row per fetch, with the fetch's
    ``outcome``: 'fetch_failed', 'unchanged', 'invalid_index', 'no_charts' or 'synced'. Materialize
    the result before passing it to :func:`get_fetch_outcomes` and :func:`extract_incoming_charts`.
    """
    return _parse_and_classify_fetches(
        with_content(
            _with_skip_reason(fetches, stored_checksums, failed),
            fetch_log,
            col("skipped").isNull(),
        )
    )


def inspect_latest_fetches(
    fetch_log: DataFrame,
    stored_checksums: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`inspect_fetches` on the latest fetch of each repository, optionally limited to those in ``only``.

    Fetches are selected and compared on a narrow projection, so only changed indexes are shuffled.
    """
    fetch_log = with_row_location(fetch_log)
    latest = (
        latest_fetches(fetch_log)
        if only is None
        else latest_fetches(fetch_log).join(only, REPO_KEY, "left_semi")
    )
    return inspect_fetches(latest, fetch_log, stored_checksums)


def get_fetch_outcomes(inspected: DataFrame) -> DataFrame:
    """Return one row per inspected fetch, with its outcome."""
    return inspected.where(col("chart_pos") == 0).select(*_FETCH_COLUMNS)


def get_failed_fetches(inspected: DataFrame) -> DataFrame:
    """Return the inspected fetches that could not be used, with the failure reason."""
    return get_fetch_outcomes(inspected).where(col("outcome").isin(*FAILED_OUTCOMES))


def get_synced_fetches(inspected: DataFrame) -> DataFrame:
    """Return the inspected fetches whose index replaces their repository's charts."""
    return get_fetch_outcomes(inspected).where(col("outcome") == "synced")


def extract_incoming_charts(inspected: DataFrame) -> DataFrame:
    """Return the live charts of the inspected indexes in the ``charts`` schema, with null icon data."""
    return inspected.where("live").select(
        *CHART_KEY,
        "repo_url",
        *METADATA_FIELDS,
        lit(None).cast("binary").alias("raw_icon"),
        lit(None).cast("string").alias("icon_content_type"),
        "versions",
    )


def upsert_rows(table: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the incoming rows, fully replacing any existing row with the same key."""
    return (
        table.join(incoming, list(key), "left_anti")
        .unionByName(incoming)
        .select(table.columns)
    )


def exclude_repos(table: DataFrame, repositories: DataFrame) -> DataFrame:
    """Filter out the rows of a catalog table that belong to the given repositories."""
    return skew_safe_join(table, repositories.select(*REPO_KEY), REPO_KEY, "left_anti")


def merge_charts(
    charts: DataFrame, incoming: DataFrame, synced: DataFrame
) -> DataFrame:
    """Upsert the incoming charts and delete those no longer in the index, in synced repositories only.

    An index is a full snapshot of its repository, so a single anti-join on the repository key handles both.
    """
    return exclude_repos(charts, synced).unionByName(incoming)


def compute_sync_states(repos: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return every registered or fetched repository with its ``outcome`` and updated sync state."""
    fetched = outcomes.select(
        *REPO_KEY,
        "outcome",
        "fetched_at",
        "repo_url",
        col("checksum").alias("fetched_checksum"),
    )
    is_synced = col("outcome") == "synced"
    return (
        repos.withColumn("is_new", lit(False))
        .join(fetched, REPO_KEY, "full")
        .fillna({"outcome": "not_fetched", "is_new": True})
        .withColumns(
            {
                "url": when(col("is_new"), col("repo_url")).otherwise(col("url")),
                "checksum": when(is_synced, col("fetched_checksum")).otherwise(
                    col("checksum")
                ),
                "last_update": when(is_synced, col("fetched_at")).otherwise(
                    col("last_update")
                ),
            }
        )
        .select(*repos.columns, "outcome", "is_new")
    )


def recorded_repos(states: DataFrame) -> DataFrame:
    """Return the ``repos`` table after a sync. A new repository is registered on its first successful sync."""
    return states.where(~col("is_new") | (col("outcome") == "synced")).drop(
        "outcome", "is_new"
    )


def catalog_changes(charts: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return the chart versions that merging the inspected indexes would add, remove or republish."""
    stored = skew_safe_join(
        charts, get_synced_fetches(inspected).select(*REPO_KEY), REPO_KEY, "left_semi"
    )
    incoming = inspected.where(col("outcome") == "synced")
    joined = stored.select(*CHART_KEY, _tag_versions(is_new=False).alias("old")).join(
        incoming.select(
            *CHART_KEY,
            "live",
            when(col("live"), _tag_versions(is_new=True)).alias("new"),
        ),
        CHART_KEY,
        "full",
    )
    chart_change = (
        when(col("old").isNull(), "new")
        .when(is_true("live"), "kept")
        .when(col("live").isNotNull(), "deprecated")
        .otherwise("gone")
    )
    entries = joined.withColumn("chart_change", chart_change).select(
        *CHART_KEY, "chart_change", inline(flatten(array_compact(array("old", "new"))))
    )
    versions = entries.groupBy(*CHART_VERSION_KEY, "chart_change").agg(
        min_by("digest", when(~col("is_new"), col("place"))).alias("old_digest"),
        min_by("digest", when(col("is_new"), col("place"))).alias("new_digest"),
    )
    change = (
        when(col("old_digest").isNull(), "added")
        .when(col("new_digest").isNull(), "removed")
        .when(col("old_digest") != col("new_digest"), "republished")
    )
    return versions.where(change.isNotNull()).select(
        *CHART_VERSION_KEY,
        change.alias("change"),
        "old_digest",
        "new_digest",
        "chart_change",
    )


def _with_skip_reason(
    fetches: DataFrame, stored_checksums: DataFrame | None, failed: DataFrame | None
) -> DataFrame:
    """Add ``skipped`` (the outcome if parsing can be skipped, else null) and any earlier ``known_problem``."""
    skip_reason = when(~fetch_succeeded(), "fetch_failed")
    known_problem = lit(None).cast("string")
    if stored_checksums is not None:
        fetches = skew_safe_join(
            fetches,
            stored_checksums.select(*REPO_KEY, col("checksum").alias("stored")),
            REPO_KEY,
        )
        skip_reason = skip_reason.when(col("checksum") == col("stored"), "unchanged")
    if failed is not None:
        previous_result = struct("outcome", "problem").alias("earlier")
        rejected_indexes = failed.where(col("outcome") != "fetch_failed").select(
            *REPO_KEY, "checksum", previous_result
        )
        fetches = fetches.join(rejected_indexes, [*REPO_KEY, "checksum"], "left")
        skip_reason = skip_reason.otherwise(col("earlier.outcome"))
        known_problem = col("earlier.problem")
    return fetches.withColumns(
        {
            "skipped": skip_reason,
            "known_problem": when(fetch_succeeded(), known_problem),
        }
    )


def _parse_and_classify_fetches(fetches: DataFrame) -> DataFrame:
    outcome = (
        when(col("skipped").isNotNull(), col("skipped"))
        .when(col("problem").isNotNull(), "invalid_index")
        .when(array_contains("records.live", True), "synced")
        .otherwise("no_charts")
    )
    return (
        with_listings(fetches)
        .withColumn("records", build_chart_records(col("listings")))
        .withColumns({"outcome": outcome, "repo_url": trim_whitespace("repo_url")})
        .withColumn("problem", coalesce("known_problem", "problem"))
        .select(
            *_FETCH_COLUMNS, posexplode_outer("records").alias("chart_pos", "record")
        )
        .select(
            *_FETCH_COLUMNS,
            coalesce("chart_pos", lit(0)).alias("chart_pos"),
            "record.*",
        )
    )


def _tag_versions(is_new: bool) -> Column:
    return transform(
        arrays_zip("versions.version", "versions.digest"),
        lambda entry, position: struct(
            or_empty(entry["version"]).alias("version"),
            or_empty(entry["digest"]).alias("digest"),
            position.alias("place"),
            lit(is_new).alias("is_new"),
        ),
    )
