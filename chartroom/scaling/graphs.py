"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected (node, neighbour) edges as (node, root) rows.

    The root is the component's minimum node and has no row of its own. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): long chains
    shrink geometrically, the edge count never grows, and high-degree nodes are handled by an aggregation
    and a skew-safe join.
    """
    links = materialize(
        edges.where(col("node") != col("neighbour"))
        .select(
            greatest("node", "neighbour").alias("node"),
            least("node", "neighbour").alias("root"),
        )
        .distinct()
    )
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a :func:`connected_components` result with (node, neighbour) edges between roots or isolated nodes.

    Iterates over the new edges only, then reassigns existing members to their new root in a single join.
    """
    merged = connected_components(new_edges)
    remapped = skew_safe_join(components, merged.toDF("root", "new_root"), ["root"])
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged
    )


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return every pair reachable over directed (source, target) edges, with its shortest-path ``depth``.

    Runs a breadth-first search from all nodes at once, or from each ``source`` in ``sources``. A pair is expanded
    only in the iteration after it is found, and only along direct edges, so the cost is the number of pairs
    times the out-degree, even on a dense graph.
    """
    pair_key = ["source", "target"]
    direct = materialize(edges.select(*pair_key).distinct().withColumn("depth", lit(1)))
    visited = frontier = (
        direct
        if sources is None
        else materialize(skew_safe_join(direct, sources, ["source"], "left_semi"))
    )
    next_hops = direct.select(col("source").alias("via"), "target")
    while not frontier.isEmpty():
        frontier = materialize(
            skew_safe_join(
                frontier.withColumnRenamed("target", "via"), next_hops, ["via"], "inner"
            )
            .groupBy(*pair_key)
            .agg((F.min("depth") + 1).alias("depth"))
            .join(visited, pair_key, "left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited


def follow_chains(
    links: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Resolve each link's ``end_col`` to the terminal node of its chain, summing ``hops``.

    Within each ``group_cols`` group, a node must have at most one outgoing link and there must be no
    cycles. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    while True:
        next_hops = links.select(
            *group_cols,
            col(start_col).alias(end_col),
            col(end_col).alias("_end"),
            col("hops").alias("_hops")
        )
        joined = materialize(skew_safe_join(links, next_hops, [*group_cols, end_col]))
        links = joined.withColumns(
            {
                end_col: coalesce("_end", end_col),
                "hops": col("hops") + coalesce("_hops", lit(0)),
            }
        ).drop("_end", "_hops")
        if joined.where(col("_end").isNotNull()).isEmpty():
            return links


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to its parent's minimum neighbour, if that is smaller than the parent."""
    min_roots = (
        links.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(links, min_roots, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        skew_safe_join(links, min_roots, ["node"], "inner")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node links to exactly one root and no root has an outgoing link."""
    endpoints = links.select("node", lit(True).alias("points")).unionAll(
        links.select("root", lit(False))
    )
    unconverged = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("flag")
    )
    return unconverged.where("flag").isEmpty()
