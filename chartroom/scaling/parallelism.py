"""Parallelism helpers for cases where Spark's size-based partitioning would leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# At or above this input size per core, Spark's default splits already use every core.
AMPLE_BYTES_PER_CORE = 16 << 20
# Minimum input size that justifies the overhead of launching a task.
MIN_BYTES_PER_TASK = 32 << 10
_MAX_PARTITIONS = 2**31 - 1


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before a compute-heavy step.

    Spark sizes tasks by bytes, so a few highly compressed megabytes would be parsed on one core.
    Large inputs are returned unchanged to avoid shuffling them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df
        if num_partitions < 2 or size_bytes >= num_cores * AMPLE_BYTES_PER_CORE
        else df.repartition(num_partitions)
    )


def coalesce_input_splits(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Coalesce input splits without a shuffle, for steps whose throughput improves in longer-running tasks."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(max(num_cores, input_bytes(df) // bytes_per_task), _MAX_PARTITIONS)
    )


def rebalance(joined: DataFrame) -> DataFrame:
    """Rebalance join output across partitions before its documents are parsed.

    Spark only splits a skewed partition once it reaches hundreds of megabytes. That is fine for the
    join, but far too much for one task to parse.
    """
    return joined.hint("rebalance")


def map_concurrently(
    spark: SparkSession, action: Callable, *arguments: Iterable
) -> list:
    """Map ``action`` over ``arguments`` in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )
            for args in zip(*arguments)
        ]
        return [future.result() for future in futures]


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, from Spark's file listing statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
