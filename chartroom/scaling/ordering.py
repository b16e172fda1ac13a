"""Compute order-dependent columns without a global window or a window over an entire hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    count,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from chartroom.scaling.keyed import split_hot_keys
from chartroom.scaling.scratch import materialize

# A task sorts at most 2**18 ids per key. Larger keys are split into slices of consecutive ids.
SLICE_BITS = 18


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based ``position`` column ordered by ``order_by``, and the total row count.

    The rows are range-partitioned, sorted and written once. Only per-partition statistics are
    collected to the driver, to compute offsets. ``order_by`` must have no ties.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_serial
        total_rows += row_count
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), "_run")
    return (
        sorted_df.withColumn("position", col("_serial") + offset).drop(
            "_run", "_serial"
        ),
        total_rows,
    )


def with_preceding(
    log: DataFrame,
    key: Sequence[str],
    log_id: Column,
    value: Column,
    output_col: str,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Deduplicate a log and add ``output_col``, the key's last non-null ``value`` at a lower ``log_id``.

    ``log_id`` must be a non-null integer, and rows that share it must be exact duplicates.

    The slices of a hot key are processed in parallel. The value carried into each slice is computed
    from one summary row per slice and prepended as a seed row.
    """
    cold_rows, hot_rows = split_hot_keys(
        log.withColumn("_id", log_id), key, 1 << slice_bits
    )
    cold_result = _with_preceding_in_group(cold_rows, key, value, output_col)
    if hot_rows is None:
        return cold_result
    # Deduplicate first: duplicates share an id, so slicing cannot spread them across tasks.
    sliced = materialize(
        hot_rows.distinct().withColumns(
            {"_slice": shiftright("_id", slice_bits), "_value": value}
        )
    )
    value_col = col("_value")
    seeds = (
        sliced.groupBy(*key, "_slice")
        .agg(max_by(value_col, when(value_col.isNotNull(), col("_id"))).alias("_value"))
        .withColumn(
            "_value",
            _last_non_null_before(
                value_col, Window.partitionBy(*key).orderBy("_slice")
            ),
        )
        .where(value_col.isNotNull())
    )
    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    return cold_result.unionByName(
        _with_preceding_in_group(seeded, [*key, "_slice"], value_col, output_col).drop(
            "_slice", "_value"
        )
    )


def with_following(
    log: DataFrame,
    key: Sequence[str],
    log_id: Column,
    value: Column,
    output_col: str,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Like :func:`with_preceding`, but add the next non-null ``value`` at a higher ``log_id``."""
    return with_preceding(log, key, bitwise_not(log_id), value, output_col, slice_bits)


def _with_preceding_in_group(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the preceding value and deduplicate in a single sort. Seed rows (null id) are also dropped."""
    window = Window.partitionBy(*group_cols).orderBy(asc_nulls_first("_id"))
    is_duplicate = col("_id").eqNullSafe(lag("_id").over(window))
    return (
        df.withColumns(
            {
                output_col: _last_non_null_before(value, window),
                "_is_repeat": is_duplicate,
            }
        )
        .where(~col("_is_repeat"))
        .drop("_id", "_is_repeat")
    )


def _last_non_null_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
