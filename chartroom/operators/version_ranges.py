"""Resolve ranges such as ``^1.2, <1.9 || >=3`` to the latest matching version, without a range join.

Each range is converted to disjoint intervals of version keys. Their endpoints are sorted together with the chart's
versions, and a running count and maximum summarize the versions below each endpoint. The cost scales with ranges plus
versions rather than their product, and each range is resolved once per chart regardless of how many requests use it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from chartroom.functions.text import null_if_empty, trim_whitespace
from chartroom.functions.urls import index_url
from chartroom.functions.versions import is_parsable, is_stable, version_sort_key
from chartroom.keys import CHART_KEY, REPO_KEY
from chartroom.operators.lookups import download_result_columns
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize
from chartroom.sources.indexes import latest_listings

_RANGE_LOOKUP_KEY = [*CHART_KEY, "asked"]
_COMPARISON_PATTERN = r"(?s)^(<=|>=|[=<>~^]?)\s*(.*)"
# The parts of a version key are joined by spaces, so appending the first sentinel sorts before every newer version,
# and appending the second sorts after every key with those leading parts. The third sorts above every key.
_JUST_AFTER = "\x01"
_AFTER_ALL_UNDER = "!"
_ABOVE_ALL = "~"


def resolve_version_ranges(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``n_matches``, ``resolved_version``, ``url`` and ``error`` to rows with a chart and a ``version_range``.

    A range matches if any of its alternatives (``||``) does, and an alternative if all its comparisons (``,``) do.
    ``=``, ``<``, ``<=``, ``>`` and ``>=`` compare by precedence; ``~V`` and ``^V`` require at least V within the same
    minor or major version respectively; and ``*`` matches any stable version. The default operator is ``=`` and the
    default range is ``*``. A pre-release satisfies only comparisons with a pre-release, and an unparsable range
    matches nothing.

    ``n_matches`` counts matching entries in the repository's latest index, including duplicate and deprecated ones.
    The highest-ranked match is resolved as in :func:`~chartroom.operators.lookups.resolve_downloads`.
    """
    normalized_requests = requests.withColumn(
        "asked", coalesce(null_if_empty("version_range"), lit("*"))
    )
    indexes = latest_listings(fetches, requests.select(*REPO_KEY).distinct())
    entries = materialize(
        _explode_index_entries(indexes.where(col("problem").isNull()))
    )
    matches = _match_intervals(
        _build_version_intervals(
            normalized_requests.select(*_RANGE_LOOKUP_KEY).distinct()
        ),
        entries.dropna(subset="key"),
    )
    with_index = skew_safe_join(
        normalized_requests, entries.select(*REPO_KEY, "index_url").distinct(), REPO_KEY
    )
    n_matches = zeroifnull("n_matches").alias("n_matches")
    return skew_safe_join(with_index, matches, _RANGE_LOOKUP_KEY).select(
        *requests.columns, n_matches, *download_result_columns()
    )


def _explode_index_entries(indexes: DataFrame) -> DataFrame:
    """Return one row per entry with its version sort ``key``, and at least one row per index."""
    version = col("version")
    return (
        indexes.select(*REPO_KEY, "repo_url", inline_outer("listings"))
        .select(*CHART_KEY, "repo_url", inline_outer("entries"))
        .select(
            *CHART_KEY,
            index_url("repo_url").alias("index_url"),
            version_sort_key(version).alias("key"),
            is_stable(version).alias("stable"),
            "entry_pos",
            version.alias("resolved_version"),
            trim_whitespace(get("urls", 0)).alias("listed_url"),
        )
    )


def _build_version_intervals(ranges: DataFrame) -> DataFrame:
    """Convert each range to disjoint intervals ``[low, high)``, separately for ``stable`` and pre-release versions."""
    operator, version = (
        regexp_extract(trim_whitespace("comparison"), _COMPARISON_PATTERN, group)
        for group in (1, 2)
    )
    alternatives = (
        ranges.select(
            "*", posexplode(split("asked", r"\|\|")).alias("alternative", "comparison")
        )
        .withColumn("comparison", explode(split("comparison", ",")))
        .withColumns(
            {"operator": operator, "version": version, "key": version_sort_key(version)}
        )
        .withColumns(_interval_bounds(col("operator"), col("key")))
        .groupBy(*_RANGE_LOOKUP_KEY, "alternative")
        .agg(
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            bool_and(isnotnull("key") | (concat("operator", "version") == "*")).alias(
                "is_readable"
            ),
            bool_and(is_parsable(col("version")) & ~is_stable(col("version"))).alias(
                "admits_unstable"
            ),
        )
    )
    preceding_window = (
        Window.partitionBy(*_RANGE_LOOKUP_KEY, "stable")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        alternatives.withColumn(
            "is_readable",
            bool_and("is_readable").over(Window.partitionBy(*_RANGE_LOOKUP_KEY)),
        )
        .withColumn("stable", explode(lit([True, False])))
        .where(
            col("is_readable")
            & (col("stable") | col("admits_unstable"))
            & (col("low") < col("high"))
        )
        .withColumn("low", greatest("low", F.max("high").over(preceding_window)))
        .where(col("low") < col("high"))
        .select(*_RANGE_LOOKUP_KEY, "stable", "low", "high")
    )


def _interval_bounds(operator: Column, key: Column) -> dict[str, Column]:
    def get_prefix_upper_bound(n_parts: int) -> Column:
        return concat(substring_index(key, " ", n_parts), lit(_AFTER_ALL_UNDER))

    successor_key = concat(key, lit(_JUST_AFTER))
    low = when(operator == ">", successor_key).when(~operator.startswith("<"), key)
    high = (
        when(operator == "<", key)
        .when(operator.isin("", "=", "<="), successor_key)
        .when(operator == "~", get_prefix_upper_bound(2))
        .when(operator == "^", get_prefix_upper_bound(1))
    )
    return {"low": coalesce(low, lit("")), "high": coalesce(high, lit(_ABOVE_ALL))}


def _match_intervals(intervals: DataFrame, entries: DataFrame) -> DataFrame:
    """For each chart and range, count the entries within its intervals and select the highest-ranked one."""
    bounds = (
        struct(col(bound).alias("key"), lit(sign).alias("sign"))
        for bound, sign in (("low", -1), ("high", 1))
    )
    endpoints = intervals.select(
        *_RANGE_LOOKUP_KEY, "stable", "low", inline(array(*bounds))
    )
    entry = struct("key", -col("entry_pos"), "resolved_version", "listed_url").alias(
        "entry"
    )
    # An endpoint sorts before entries with the same key, so its window frame covers only strictly lower entries.
    ordered_window = Window.partitionBy(*CHART_KEY, "stable").orderBy(
        "key", isnull("sign")
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        endpoints.unionByName(
            entries.select(*CHART_KEY, "stable", "key", entry), allowMissingColumns=True
        )
        .withColumns(
            {
                "n_below": count("entry").over(cumulative_window),
                "best": F.max("entry").over(cumulative_window),
            }
        )
        .dropna(subset="sign")
        .groupBy(*_RANGE_LOOKUP_KEY)
        .agg(
            F.sum(col("sign") * col("n_below")).alias("n_matches"),
            F.max(when(col("best.key") >= col("low"), col("best"))).alias("best"),
        )
        .select(
            *_RANGE_LOOKUP_KEY, "n_matches", "best.resolved_version", "best.listed_url"
        )
    )
