"""Streaming jobs for release operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, size

from chartroom.keys import RELEASE_KEY
from chartroom.operators import activity, history, replay
from chartroom.scaling.scratch import materialize
from chartroom.sources.tables import empty_table, stream_table
from chartroom.sources.workspace import Workspace
from chartroom.streaming import snapshots
from chartroom.streaming.journal import append_and_read_journal
from chartroom.streaming.runner import run_streaming_merge

_JOURNAL_COLUMNS = [
    "op_id",
    *RELEASE_KEY,
    "action",
    "succeeded",
    "purge",
    "target_revision",
    "chart_name",
    "version",
]


def stream_release_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each release's current revision and status from the stream of completed operations.

    Maintains ``release_states``, and ``release_snapshots``, which holds the state needed to advance or rewind them.
    ``releases`` is copied once into ``starting_revisions``, from which a batch reads only the partitions it needs.
    Operations are deduplicated by id in streaming state, so duplicates cause no further work.
    """
    release_ops = stream_table(spark, input_dir, "release_ops", files_per_batch)
    steps = (
        release_ops.where(replay.classify_history_step().isNotNull())
        .select(_JOURNAL_COLUMNS)
        .dropDuplicates(["op_id"])
    )
    return run_streaming_merge(
        "release_states", steps, merge_operations, input_dir, output_dir, interval
    ).read("release_states")


def stream_failure_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count failed operations per day, action and status code in ``failure_counts`` as they arrive.

    The id of every failure is kept in streaming state, so late or duplicate events are counted exactly once.
    """

    def upsert_counts(space: Workspace, totals: DataFrame) -> None:
        space.upsert("failure_counts", totals, ["day", "action", "code"])

    counts = activity.count_failures(
        stream_table(spark, input_dir, "release_ops", files_per_batch)
    )
    return run_streaming_merge(
        "failure_counts", counts, upsert_counts, input_dir, output_dir, interval
    ).read("failure_counts")


def merge_operations(space: Workspace, operations: DataFrame) -> None:
    """Apply new operations to the affected releases, starting from each release's latest valid snapshot.

    This is the current snapshot unless an operation arrives late, which renumbers all later revisions, or rolls back
    to a revision older than the history tail. Only then are earlier operations read from the journal, and only those
    after the snapshot. The merge is idempotent: a batch retried after its commit is treated as late data.
    """
    if not space.has("release_states"):
        releases = space.read_input("releases").select(
            *RELEASE_KEY, *history.TAIL_FIELDS
        )
        space.write(
            release_states=history.release_states(releases), starting_revisions=releases
        )
        space.partition("starting_revisions", RELEASE_KEY)
    new_ops = materialize(operations.distinct(), space.spark)
    if space.has("release_snapshots"):
        stored_snapshots = space.read_near("release_snapshots", new_ops)
    else:
        stored_snapshots = empty_table(space.spark, snapshots.SNAPSHOTS_SCHEMA)
    affected = materialize(snapshots.rewind_snapshots(stored_snapshots, new_ops))
    steps = append_and_read_journal(
        space,
        "release_ops",
        new_ops,
        RELEASE_KEY,
        "op_id",
        affected.dropna(subset="since"),
    )
    starting_revisions = space.read_near(
        "starting_revisions", affected.where(isnull("start"))
    )
    updated_snapshots = materialize(
        snapshots.advance_snapshots(affected, starting_revisions, steps)
    )

    tails = snapshots.latest_snapshots(updated_snapshots)
    is_empty = size("revisions") == 0
    space.upsert("release_snapshots", updated_snapshots, RELEASE_KEY)
    space.upsert(
        "release_states",
        history.get_states_from_tails(tails.where(~is_empty)),
        RELEASE_KEY,
        removed=tails.where(is_empty),
    )
