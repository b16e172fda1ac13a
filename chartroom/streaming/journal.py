"""Journal of all events in a stream, used to replay the keys affected by a late event.

A journal is append-only. It is partitioned by hash bucket of the key, then by the maximum id of each batch,
so a read starting at a given id can prune partitions by directory name alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from chartroom.filesystem import Folder
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.workspace import Workspace

# Part of the on-disk layout, so it must not change for an existing stream.
N_BUCKETS = 16


def append_and_read_journal(
    space: Workspace,
    name: str,
    events: DataFrame,
    key: Sequence[str],
    id_col: str,
    replay_keys: DataFrame,
) -> DataFrame:
    """Append a batch of distinct ``events`` to a journal, and return them along with the earlier events to replay.

    ``replay_keys`` has one row per key, with the minimum ``id_col`` value to read in its ``since`` column. Only the
    buckets of those keys are read, and within them only the batches that reach that id. A retried batch appends
    duplicates, which are removed on read.
    """
    path = f"{space.output_dir}/_journals/{name}"
    bucket = pmod(xxhash64(*key), lit(N_BUCKETS)).alias("bucket")
    replay_paths = [
        f"{path}/bucket={bucket_id}/{batch_dir}"
        for bucket_id, min_id in replay_keys.groupBy(bucket)
        .agg(F.min("since"))
        .collect()
        for batch_dir in Folder(space.spark, f"{path}/bucket={bucket_id}").names()
        if batch_dir.startswith("upto=")
        and int(batch_dir.removeprefix("upto=")) >= min_id
    ]
    (max_id,) = events.agg(F.max(id_col)).first()
    bucketed = events.select(
        "*", bucket, lit(max_id).cast("bigint").alias("upto")
    ).hint("rebalance", "bucket")
    bucketed.write.mode("append").partitionBy("bucket", "upto").parquet(path)

    if not replay_paths:
        return events
    journal = space.spark.read.schema(events.schema).parquet(*replay_paths)
    prior_events = skew_safe_join(
        journal, replay_keys.select(*key, "since"), key, "inner"
    ).where(col(id_col) >= col("since"))
    return events.unionByName(prior_events.drop("since")).distinct()
