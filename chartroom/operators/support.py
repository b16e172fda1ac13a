"""Check whether the charts used by releases, and their dependencies, are still published and maintained."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    size,
    sort_array,
    when,
    zeroifnull,
)

from chartroom.keys import REPO_KEY, REVISION_KEY
from chartroom.scaling.graphs import shortest_paths
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize

_CHART_VERSION_KEY = ["chart_name", "chart_version"]


def find_unsupported_releases(
    revisions: DataFrame, ranked_entries: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return revisions whose ``support`` is not 'published' or that have deprecated dependencies (``deprecated_needs``).

    The status is 'unlisted' if no repository has the chart, and 'withdrawn' if none has the version. It is
    'deprecated' if all ``n_repos`` repositories with the version have deprecated the chart's latest entry.
    A direct or transitive dependency is deprecated if every repository that has it has deprecated its latest entry.
    """
    versions = materialize(
        ranked_entries.groupBy("chart_name", col("version").alias("chart_version")).agg(
            count_distinct(*REPO_KEY).alias("n_repos"),
            bool_or("chart_live").alias("version_live"),
        )
    )
    charts = versions.groupBy("chart_name").agg(
        bool_or("version_live").alias("chart_live")
    )
    deprecated_charts = charts.where(~col("chart_live"))
    chart_status = charts.join(
        _find_deprecated_dependencies(dependencies, deprecated_charts),
        "chart_name",
        "full",
    )
    support_status = (
        when(col("chart_live").isNull(), "unlisted")
        .when(col("version_live").isNull(), "withdrawn")
        .when(~col("version_live"), "deprecated")
        .otherwise("published")
    )
    classified = skew_safe_join(
        skew_safe_join(revisions, versions, _CHART_VERSION_KEY),
        chart_status,
        ["chart_name"],
    ).select(
        *REVISION_KEY,
        *_CHART_VERSION_KEY,
        zeroifnull("n_repos").alias("n_repos"),
        support_status.alias("support"),
        coalesce("deprecated_needs", array()).alias("deprecated_needs"),
    )
    return classified.where(
        (col("support") != "published") | (size("deprecated_needs") > 0)
    )


def _find_deprecated_dependencies(
    dependencies: DataFrame, deprecated_charts: DataFrame
) -> DataFrame:
    """List each chart's deprecated dependencies, traversing backwards from them to avoid the full transitive closure."""
    reverse_edges = dependencies.select(
        col("needs").alias("source"), col("chart_name").alias("target")
    )
    return (
        shortest_paths(
            reverse_edges, deprecated_charts.select(col("chart_name").alias("source"))
        )
        .where(col("source") != col("target"))
        .groupBy(col("target").alias("chart_name"))
        .agg(sort_array(collect_list("source")).alias("deprecated_needs"))
    )
