"""Run a streaming query that merges into the tables of an output directory."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from chartroom.scaling.scratch import new_scratch_path, temporary_scratch
from chartroom.session import SETTINGS, STATE_STORE_SETTING, setting
from chartroom.sources.tables import empty_table
from chartroom.sources.workspace import Workspace


def run_streaming_merge(
    table: str,
    stream: DataFrame,
    merge_fn: Callable[[Workspace, DataFrame], None],
    input_dir: str,
    output_dir: str | None,
    interval: str | None = None,
    has_own_state: bool = False,
) -> Workspace:
    """Merge each micro-batch of ``stream`` into ``table`` in one commit, and return the output workspace.

    Spark retries interrupted batches, so ``merge_fn`` must be idempotent. With a trigger ``interval`` such as
    '1 minute' the query runs until stopped; otherwise it stops after processing all available data.
    If ``has_own_state`` is set, it uses append mode and RocksDB, regardless of the session's state store provider.
    """
    spark = stream.sparkSession
    output_dir = output_dir or new_scratch_path(spark)

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(spark), Workspace(spark, input_dir, output_dir) as space:
            merge_fn(space, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(
        "append" if has_own_state else "update"
    )
    with (
        setting(spark, STATE_STORE_SETTING, SETTINGS[STATE_STORE_SETTING])
        if has_own_state
        else nullcontext()
    ):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/_streams/{table}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not Workspace(spark, input_dir, output_dir).has(table):
        commit_batch(empty_table(spark, stream.schema), 0)
    return Workspace(spark, input_dir, output_dir)
