"""Per-key deduplication and joins that tolerate hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, xxhash64

from chartroom.scaling.scratch import materialize

_ROUTE_COLUMN = "_route"


def latest_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Tied rows must be exact duplicates.

    Implemented as an aggregation, so each task shuffles one row per key regardless of how many it
    read. Columns are aggregated separately so that Spark can prune the unused ones.
    """
    return _one_per_key(df, key, order_by, max_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``; see :func:`latest_per_key`."""
    return _one_per_key(df, key, order_by, min_by)


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames where ``left`` may be heavily skewed on the join key.

    Spark broadcasts ``right`` if it is small enough; otherwise AQE splits skewed partitions of
    ``left`` across tasks. That requires both sides to come directly from shuffles and nothing
    downstream to rely on the join's partitioning, which does not hold when ``right`` was just
    aggregated by the same key. Adding a hash of the key to the join keys guarantees that plan shape.
    A plain join is cheaper when the key is unique on both sides.

    The join keys must have the same types on both sides.
    """
    mismatched = [
        name for name in on if dict(left.dtypes)[name] != dict(right.dtypes)[name]
    ]
    if mismatched:
        raise TypeError(f"lookup keys differ in type: {', '.join(mismatched)}")
    key_hash = xxhash64(*on)
    joined = left.withColumn(_ROUTE_COLUMN, key_hash).join(
        right.withColumn(_ROUTE_COLUMN, key_hash), [_ROUTE_COLUMN, *on], how
    )
    return joined.drop(_ROUTE_COLUMN)


def split_hot_keys(
    df: DataFrame, key: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into (cold, hot) rows, where a hot key has more than ``max_rows`` rows.

    The hot DataFrame is None if there are no hot keys. Intended for ordered per-key processing: each
    cold key fits in one task, so only hot keys incur the cost of slicing. The count reads only the key columns.
    """
    hashed = df.withColumn(_ROUTE_COLUMN, xxhash64(*key))
    hot_keys = materialize(
        hashed.groupBy(_ROUTE_COLUMN)
        .count()
        .where(col("count") > max_rows)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return df, None
    cold_rows, hot_rows = (
        hashed.join(hot_keys, _ROUTE_COLUMN, how).drop(_ROUTE_COLUMN)
        for how in ("left_anti", "left_semi")
    )
    return cold_rows, hot_rows


def _one_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence, agg_func: Callable
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*agg_exprs)
