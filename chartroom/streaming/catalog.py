"""Streaming jobs for repositories and their charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, size, struct, when

from chartroom.functions.charts import latest
from chartroom.keys import CHART_KEY, REPO_KEY
from chartroom.operators import repositories, sync
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.scaling.ordering import SLICE_BITS
from chartroom.scaling.scratch import materialize
from chartroom.sources.folders import stream_index_folder
from chartroom.sources.indexes import fetch_succeeded, index_checksum, with_row_location
from chartroom.sources.tables import stream_table
from chartroom.sources.workspace import Workspace
from chartroom.streaming.predecessors import with_previous
from chartroom.streaming.runner import run_streaming_merge


def stream_catalog_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    index_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sync a catalog from the stream of index fetches, or from the snapshots in ``index_dir``.

    Maintains ``charts``, which starts empty, and ``synced_indexes``, which holds each repository's latest valid fetch.
    """
    if index_dir:
        fetches = stream_index_folder(spark, index_dir)
    else:
        fetches = stream_table(spark, input_dir, "index_fetches", files_per_batch)
    successful_fetches = fetches.where(fetch_succeeded()).withColumn(
        "checksum", index_checksum()
    )
    space = run_streaming_merge(
        "synced_indexes",
        successful_fetches,
        merge_fetches,
        input_dir,
        output_dir,
        interval,
    )
    return skew_safe_join(
        space.read("charts"), space.read("synced_indexes"), REPO_KEY, "inner"
    ).select(
        *CHART_KEY,
        "fetch_id",
        "checksum",
        size("versions.version").alias("n_versions"),
        latest("version").alias("latest_version"),
        latest("digest").alias("latest_digest"),
    )


def stream_repo_actions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Derive sync and cleanup actions from the stream of repository changes.

    Maintains ``repo_orders``. A late event can add an action or retract an existing one.
    The events are kept in Spark's state store, where a batch reads only those adjacent to its own events.
    """
    changes = repositories.extract_repo_changes(
        stream_table(spark, input_dir, "watch_events", files_per_batch)
    )
    lagged = with_previous(changes, REPO_KEY, "seq")
    space = run_streaming_merge(
        "repo_orders",
        lagged,
        merge_repo_changes,
        input_dir,
        output_dir,
        interval,
        has_own_state=True,
    )
    return space.read("repo_orders").drop("slice")


def merge_fetches(space: Workspace, fetches: DataFrame) -> None:
    """Replace each repository's charts with those of its latest valid fetch, if it is newer and the index has changed.

    The batch is materialized as is. Fetches are selected on metadata columns, so index content is never sorted or aggregated.
    """
    fetch_log = with_row_location(materialize(fetches, space.spark))
    metadata, synced = fetch_log.drop("content"), None
    if space.has("synced_indexes"):
        synced = space.read_near("synced_indexes", fetch_log)
        synced_ids = synced.select(*REPO_KEY, col("fetch_id").alias("held_id"))
        is_newer = col("held_id").isNull() | (col("fetch_id") > col("held_id"))
        metadata = (
            skew_safe_join(metadata, synced_ids, REPO_KEY)
            .where(is_newer)
            .drop("held_id")
        )

    inspected = _inspect_newest_first(metadata, fetch_log, synced)
    valid_fetches = sync.get_fetch_outcomes(inspected).where(
        ~col("outcome").isin(*sync.FAILED_OUTCOMES)
    )
    latest_valid = materialize(latest_per_key(valid_fetches, REPO_KEY, "fetch_id"))
    changed = latest_valid.where(col("outcome") == "synced")
    incoming_charts = sync.extract_incoming_charts(
        skew_safe_join(inspected, changed, [*REPO_KEY, "fetch_id"], "left_semi")
    )
    space.upsert("charts", incoming_charts, REPO_KEY, removed=changed)
    space.upsert(
        "synced_indexes",
        latest_valid.select(*REPO_KEY, "fetch_id", "fetched_at", "checksum"),
        REPO_KEY,
    )


def merge_repo_changes(space: Workspace, changes: DataFrame) -> None:
    """Upsert or retract the action for each change that has a new ``previous`` event.

    Actions are partitioned by ranges of ``seq``, so a batch rewrites only the ranges that its changes fall into.
    """
    action = col("action")
    classified = changes.withColumn(
        "action", repositories.determine_repo_action(struct("*"), col("previous"))
    ).select("seq", *REPO_KEY, action, when(action == "sync", col("url")).alias("url"))
    repo_actions = materialize(
        classified.withColumn("slice", shiftright("seq", SLICE_BITS)), space.spark
    )
    upserts = repo_actions.where(action.isNotNull())
    retractions = repo_actions.where(action.isNull())
    space.upsert(
        "repo_orders", upserts, ["slice", "seq"], removed=retractions, by=["slice"]
    )


def _inspect_newest_first(
    metadata: DataFrame, fetch_log: DataFrame, synced: DataFrame | None
) -> DataFrame:
    """Inspect each repository's latest fetch, falling back to older index contents only if it is invalid."""
    latest = materialize(
        sync.inspect_fetches(
            latest_per_key(metadata, REPO_KEY, "fetch_id"), fetch_log, synced
        )
    )
    failed = sync.get_failed_fetches(latest).select(
        *REPO_KEY, col("checksum").alias("bad_checksum")
    )
    if failed.isEmpty():
        return latest
    older = skew_safe_join(metadata, failed, REPO_KEY, "inner").where(
        col("checksum") != col("bad_checksum")
    )
    fallbacks = latest_per_key(
        older.drop("bad_checksum"), [*REPO_KEY, "checksum"], "fetch_id"
    )
    return latest.unionByName(
        materialize(sync.inspect_fetches(fallbacks, fetch_log, synced))
    )
