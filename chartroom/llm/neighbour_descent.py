"""Detect near-duplicate embeddings using an approximate nearest-neighbour graph built with NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour (Dong et al., "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures", 2011). Neighbour lists are initialised from the leaves
of a few random projection trees. Each pass runs a local join around every *hub* node: its forward and reverse
neighbours are compared in one matrix multiplication, and each keeps its best candidates. A *match* is an edge whose
cosine similarity meets the threshold. A list filled with matches is *saturated* and doubles in size for the next pass.

Matches are ranked by id regardless of similarity. Members of a large cluster therefore quickly converge on the same
top-ranked hub, and are compared once there instead of at every hub.

Clusters with thousands of members do not fit in a neighbour list, and their pairs must not be materialized as rows.
When progress stalls, saturated lists that share a match are merged into one neighbourhood and compared by tiled matrix
multiplication. Its saturated members are already known to be connected, so matches between them are only counted.
Those within half the threshold angle of a large neighbourhood's centroid form its *core*. By the triangle inequality,
all core members match each other, so tiles within the core are skipped and a tight cluster takes linear time.

Graphs have the schema (node, neighbour, cosine, rank, is_new), where ``is_new`` flags edges found in the last step.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartroom.llm.arrays import group_bounds, list_array, rebatch_by_group
from chartroom.llm.rows import deduplicate_by_id
from chartroom.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from chartroom.scaling.graphs import connected_components
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize, materialized

logger = logging.getLogger(__name__)

# Maximum vectors compared at once in a leaf or local join. Larger hubs are split with a new salt on each pass.
LEAF_ROWS = 256
# Merged neighbourhoods are split into blocks of at most BLOCK_ROWS, and each block pair is compared independently.
# Medium-sized neighbourhoods use smaller blocks so that they are also processed in parallel.
BLOCK_ROWS = 1024
_SMALL_BLOCK_ROWS = 64
_MOST_SMALL_BLOCKS = 16
# Maximum number of times a saturated list doubles. Further matches are found in the merged neighbourhoods.
DOUBLINGS = 3
# The recall audit sample grows until this many of its vectors have a match.
MIN_LINKED_AUDIT_ROWS = 50

_EDGE_SCHEMA = "node long, neighbour long, cosine double"
_CODE_BITS = 64
_INITIAL_AUDIT_ROWS = 512


class _DescentSettings(NamedTuple):
    threshold: float
    list_size: int
    target_recall: float
    trees: int
    audit_rows: int
    max_passes: int | None


def group_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    list_size: int = 6,
    target_recall: float = 0.99,
    trees: int = 4,
    audit_rows: int = 1 << 15,
    max_passes: int | None = None,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``threshold`` and group them into connected components.

    Returns ``vec_id``, ``n_links`` (the match count), ``component_id`` (the component's minimum id), ``kept`` (true
    for that id) and ``audited_recall``. Matches are verified in double precision, so there are no false positives, but
    some may be missed. Recall is estimated by comparing up to ``audit_rows`` vectors against all others and averaging
    the fraction of their matches that were found. It is null if no sampled vector has a match.

    Once a pass adds few matches, neighbourhoods of vectors with at least ``list_size`` matches are counted exhaustively,
    regardless of size. The search stops if recall then reaches ``target_recall``, and otherwise continues with another
    ``trees`` projection trees. If ``max_passes`` is set and reached first, it stops with a warning.

    Exact duplicates are searched once and count as matches. Null vectors, zero vectors and vectors with null or
    non-finite elements never match, nor do vectors of different dimensions. Rows with a null ``vec_id`` are dropped,
    and the rest are deduplicated by ``vec_id``. Other columns are ignored, and empty input produces empty output.
    """
    if (
        not (0 < threshold < 1 and target_recall <= 1)
        or min(list_size, trees, audit_rows, max_passes or 1) < 1
    ):
        raise ValueError(
            "threshold and target_recall must lie between 0 and 1, and the sizes must be positive"
        )
    rows = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    return _assign_components(
        rows,
        _DescentSettings(
            threshold, list_size, target_recall, trees, audit_rows, max_passes
        ),
    )


@materialized
def _assign_components(rows: DataFrame, settings: _DescentSettings) -> DataFrame:
    valid_df = rows.where(is_valid_vector("embedding"))
    points = materialize(
        valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )
    matches, degrees, recall = _run_nn_descent(points, settings)
    components = points.join(degrees, "node", "left").join(
        connected_components(matches), "node", "left"
    )
    component_id = coalesce("root", "node", "vec_id")
    return skew_safe_join(rows, components, ["embedding"]).select(
        "vec_id",
        zeroifnull(col("copies") - 1 + zeroifnull("degree")).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _run_nn_descent(
    points: DataFrame, settings: _DescentSettings
) -> tuple[DataFrame, DataFrame, float | None]:
    """Return component-spanning matches, node degrees and recall for distinct (node, embedding, copies) rows."""
    exact_degrees = _sample_exact_degrees(points, settings)
    trees = range(settings.trees)
    graph = materialize(
        _rank_neighbours(_init_from_projection_trees(points, trees, settings), settings)
    )
    for pass_number in count(1):
        graph = _refine(graph, points, pass_number, settings)
        if (
            pass_number != settings.max_passes
            and _new_edge_fraction(graph, settings) > 1 - settings.target_recall
        ):
            continue
        matches, degrees = _finalise_graph(graph, points, settings)
        recall = _estimate_recall(degrees, exact_degrees)
        if recall is None or recall >= settings.target_recall:
            return matches, degrees, recall
        if pass_number == settings.max_passes:
            logger.warning(
                "the neighbour graph has not settled, and has an audited recall of %.3f",
                recall,
            )
            return matches, degrees, recall
        trees = range(trees.stop, trees.stop + settings.trees)
        new_edges = _init_from_projection_trees(points, trees, settings).unionByName(
            matches.withColumn("is_new", lit(True))
        )
        graph = materialize(
            _rank_neighbours(graph.drop("rank").unionByName(new_edges), settings)
        )


def _init_from_projection_trees(
    points: DataFrame, trees: range, settings: _DescentSettings
) -> DataFrame:
    """Generate edges within tree leaves. Leaves are slices of rows sorted by hash code, so skew cannot enlarge them."""

    def compute_hyperplane_hashes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), len(trees)), np.int64)
        for length in np.unique(lengths):
            unit_vectors = normalize_rows(as_matrix(vectors.filter(lengths == length)))
            for tree_idx, seed in enumerate(trees):
                sign_bits = (
                    unit_vectors
                    @ np.random.default_rng(seed).standard_normal((length, _CODE_BITS))
                    > 0
                )
                codes[lengths == length, tree_idx] = np.packbits(
                    sign_bits, axis=1
                ).view(">i8")[:, 0]
        return list_array(np.arange(len(vectors) + 1) * len(trees), codes.ravel())

    tree_codes = posexplode(
        arrow_udf(compute_hyperplane_hashes, "array<long>")("embedding")
    ).alias("tree", "code")
    sort_keys = ["tree", "length", "code", "node"]
    return (
        points.select("*", F.size("embedding").alias("length"), tree_codes)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_join_leaves, settings=settings), _EDGE_SCHEMA)
        .withColumn("is_new", lit(True))
    )


@materialized
def _refine(
    graph: DataFrame, points: DataFrame, number: int, settings: _DescentSettings
) -> DataFrame:
    """Run the neighbours-of-neighbours local join for pass ``number`` and return the updated graph."""
    expanded_size = settings.list_size << min(number, DOUBLINGS)
    max_rank = when(col("cosine") >= settings.threshold, expanded_size).otherwise(
        settings.list_size
    )
    top_neighbours = graph.where(col("rank") <= max_rank)
    hub_node_columns = [
        ("neighbour", "node"),
        ("node", "neighbour"),
        ("neighbour", "neighbour"),
    ]
    memberships = array(
        *(
            struct(col(hub).alias("hub"), col(node).alias("node"))
            for hub, node in hub_node_columns
        )
    )
    members = materialize(
        top_neighbours.select(inline(memberships), "is_new")
        .groupBy("hub", "node")
        .agg(bool_or("is_new").alias("is_new"))
    )
    active_hubs = (
        members.groupBy("hub")
        .agg(
            ceil(F.count("*") / LEAF_ROWS).alias("n_blocks"),
            bool_or("is_new").alias("has_news"),
        )
        .where("has_news")
    )
    min_cosine = when(F.count("*") >= settings.list_size, F.min("cosine")).otherwise(
        -2.0
    )
    node_stats = top_neighbours.groupBy("node").agg(
        min_by("neighbour", "rank").alias("first_hub"),
        least(min_cosine, lit(settings.threshold)).alias("floor"),
    )
    active_members = skew_safe_join(members, active_hubs, ["hub"], "inner").join(
        points.join(node_stats, "node"), "node"
    )
    join_key = xxhash64("hub", pmod(xxhash64("node", lit(number)), "n_blocks")).alias(
        "meeting"
    )
    candidates = _partition_by_join_group(
        active_members.select(
            join_key, "hub", "node", "embedding", "first_hub", "floor", "is_new"
        )
    )
    edges = candidates.mapInArrow(
        partial(_join_neighbourhoods, size=expanded_size, settings=settings),
        _EDGE_SCHEMA,
    )
    existing_edges = graph.drop("rank").withColumn("is_new", lit(False))
    return _rank_neighbours(
        existing_edges.unionByName(edges.withColumn("is_new", lit(True))), settings
    )


def _find_saturated_nodes(graph: DataFrame, settings: _DescentSettings) -> DataFrame:
    return graph.where(
        (col("rank") == settings.list_size) & (col("cosine") >= settings.threshold)
    ).select("node")


def _new_edge_fraction(graph: DataFrame, settings: _DescentSettings) -> float:
    """Return the fraction of matches in unsaturated neighbour lists that were found in the last pass."""
    matches = graph.where(col("cosine") >= settings.threshold).join(
        _find_saturated_nodes(graph, settings), "node", "left_anti"
    )
    return matches.agg(avg(col("is_new").cast("int"))).first()[0] or 0.0


def _finalise_graph(
    graph: DataFrame, points: DataFrame, settings: _DescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return explicit match edges and per-node counts: ``n_found`` (distinct) and ``degree`` (with duplicates)."""
    matches = graph.where(col("cosine") >= settings.threshold)
    saturated_nodes = _find_saturated_nodes(graph, settings)
    flagged_points = points.join(
        saturated_nodes.withColumn("is_full", lit(True)), "node", "left"
    ).fillna({"is_full": False})
    edges_and_counts = matches.select("node", "neighbour", "cosine").withColumns(
        dict.fromkeys(["n_found", "degree"], lit(0))
    )
    if not saturated_nodes.isEmpty():
        edges_and_counts = edges_and_counts.unionByName(
            _compare_saturated_neighbourhoods(graph, flagged_points, settings)
        )
    matches = edges_and_counts.dropna(subset="neighbour").select(
        "node", "neighbour", "cosine"
    )

    symmetric_edges = (
        matches.select("node", "neighbour")
        .union(matches.select("neighbour", "node"))
        .distinct()
    )
    neighbours = flagged_points.select("node", "copies", "is_full").toDF(
        "neighbour", "degree", "is_other_full"
    )
    explicit_counts = (
        skew_safe_join(
            skew_safe_join(symmetric_edges, neighbours, ["neighbour"]),
            flagged_points.select("node", "is_full"),
            ["node"],
        )
        .where(~(col("is_full") & col("is_other_full")))
        .select("node", lit(1).alias("n_found"), "degree")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_found", "degree"))
    return matches, materialize(
        explicit_counts.unionByName(edges_and_counts.select(explicit_counts.columns))
        .groupBy("node")
        .agg(*sum_exprs)
    )


@materialized
def _compare_saturated_neighbourhoods(
    graph: DataFrame, points: DataFrame, settings: _DescentSettings
) -> DataFrame:
    """Compare vectors connected by saturated lists, plus their reverse neighbours, once per block pair."""
    matches = graph.where(col("cosine") >= settings.threshold).select(
        "node", "neighbour"
    )
    components = connected_components(
        matches.join(_find_saturated_nodes(graph, settings), "node", "left_semi")
    ).select("root", "node")
    components = components.union(components.select("root", "root")).distinct()
    top_neighbours = graph.where(col("rank") <= settings.list_size)
    reverse_neighbours = skew_safe_join(
        top_neighbours,
        components.withColumnRenamed("node", "neighbour"),
        ["neighbour"],
        "inner",
    )
    members = materialize(
        components.union(reverse_neighbours.select("root", "node")).distinct()
    )
    core = _core_members(members, points, settings.threshold)
    members = members.join(
        core.select("root", "node", lit(True).alias("in_core")),
        ["root", "node"],
        "left",
    )
    result_schema = f"{_EDGE_SCHEMA}, n_found long, degree long"
    tiles = _partition_by_join_group(_build_tiles(members, points))
    tile_results = tiles.mapInArrow(
        partial(_count_tile_edges, threshold=settings.threshold), result_schema
    )

    core_totals = core.groupBy("root").agg(
        (F.count("*") - 1).alias("n_found"), F.sum("copies").alias("all_copies")
    )
    degree = (col("all_copies") - col("copies")).alias("degree")
    core_degrees = skew_safe_join(core, core_totals, ["root"], "inner").select(
        "node", "n_found", degree
    )
    return tile_results.unionByName(core_degrees, allowMissingColumns=True)


def _core_members(members: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Return (root, node, copies) for saturated nodes within half the threshold angle of a large group's centroid."""
    large_groups = members.groupBy("root").count().where(col("count") > BLOCK_ROWS)
    saturated_members = skew_safe_join(
        members, large_groups, ["root"], "left_semi"
    ).join(points.where("is_full"), "node")
    columns = ["root", "node", "copies"]
    if large_groups.isEmpty():
        return saturated_members.select(columns).limit(0)
    # Cosine of half the threshold angle, plus a margin for floating-point error.
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, unit_vectors in _group_by_dimension(batches):
            roots, group_indices = np.unique(
                batch["root"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(roots), unit_vectors.shape[1]))
            np.add.at(sums, group_indices, unit_vectors)
            root_indices, dimensions = np.indices(sums.shape).reshape(2, -1)
            yield pa.record_batch(
                [roots[root_indices], dimensions, sums.ravel()],
                ["root", "dimension", "entry"],
            )

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, unit_vectors in _group_by_dimension(batches):
            centroids = as_matrix(batch["centre"])
            in_core = (unit_vectors * centroids).sum(
                axis=1
            ) > min_cosine * np.linalg.norm(centroids, axis=1)
            yield batch.select(columns).filter(in_core)

    centroids = (
        saturated_members.mapInArrow(
            sum_unit_vectors, "root long, dimension long, entry double"
        )
        .groupBy("root", "dimension")
        .agg(F.sum("entry").alias("entry"))
        .groupBy("root")
        .agg(
            sort_array(collect_list(struct("dimension", "entry")))["entry"].alias(
                "centre"
            )
        )
    )
    members_with_centroids = skew_safe_join(
        saturated_members, centroids, ["root"], "inner"
    )
    return materialize(
        members_with_centroids.mapInArrow(
            filter_near_centroid, "root long, node long, copies long"
        )
    )


def _build_tiles(members: DataFrame, points: DataFrame) -> DataFrame:
    """Emit each member once per tile (block pair) it is in. Core blocks come last, and core-core tiles are skipped."""
    size, core_size = F.count("*"), F.count("in_core")
    n_large, n_small = (
        ceil(size / block_size) for block_size in (BLOCK_ROWS, _SMALL_BLOCK_ROWS)
    )
    n_blocks = greatest(n_large, least(n_small, lit(_MOST_SMALL_BLOCKS)))
    block_counts = members.groupBy("root").agg(
        ceil(n_blocks * (size - core_size) / size).alias("n_rim"),
        ceil(n_blocks * core_size / size).alias("n_core"),
    )
    in_core = col("in_core")
    n_non_core = col("n_rim")
    n_core = col("n_core")
    node_hash = xxhash64("node")
    block = when(in_core, n_non_core + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_non_core)
    )
    other_block = col("other_block")
    n_tiles = when(in_core, n_non_core).otherwise(n_non_core + n_core)
    join_key = xxhash64(
        "root", least(block, other_block), greatest(block, other_block)
    ).alias("meeting")
    return (
        skew_safe_join(members, block_counts.where(n_non_core > 0), ["root"], "inner")
        .join(points, "node")
        .withColumn("other_block", explode(sequence(lit(0).cast("long"), n_tiles - 1)))
        .select(
            join_key,
            (block - other_block).alias("side"),
            "node",
            "embedding",
            "copies",
            "is_full",
        )
    )


def _partition_by_join_group(members: DataFrame) -> DataFrame:
    return members.repartition("meeting").sortWithinPartitions("meeting")


def _rank_neighbours(edges: DataFrame, settings: _DescentSettings) -> DataFrame:
    """Deduplicate and rank edges, keeping each node's top ``list_size`` neighbours and any further matches."""
    cosine = col("cosine")
    rank_window = Window.partitionBy("node").orderBy(
        least(cosine, lit(settings.threshold)).desc(), "neighbour"
    )
    return (
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max(cosine).alias("cosine"), bool_and("is_new").alias("is_new"))
        .withColumn("rank", row_number().over(rank_window))
        .where((col("rank") <= settings.list_size) | (cosine >= settings.threshold))
    )


def _sample_exact_degrees(
    points: DataFrame, settings: _DescentSettings
) -> dict[int, int]:
    """Return exact non-zero match counts for a node sample, growing it up to ``audit_rows`` if too few nodes match."""
    sample_size = min(_INITIAL_AUDIT_ROWS, settings.audit_rows)
    while True:
        sample = (
            points.orderBy(xxhash64("node"))
            .limit(sample_size)
            .toArrow()
            .combine_chunks()
        )
        exact_degrees = _count_exact_edges(sample, points, settings.threshold)
        if (
            len(exact_degrees) >= MIN_LINKED_AUDIT_ROWS
            or len(sample) < sample_size
            or sample_size == settings.audit_rows
        ):
            return exact_degrees
        sample_size = min(8 * sample_size, settings.audit_rows)


def _count_exact_edges(
    sample: pa.Table, points: DataFrame, threshold: float
) -> dict[int, int]:
    """Count each sampled node's matches by brute force, excluding pairs within rounding error of the threshold."""
    queries = [
        (nodes, unit_vectors)
        for _, nodes, unit_vectors in _group_by_dimension(
            sample.to_batches(_INITIAL_AUDIT_ROWS)
        )
    ]

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nodes, unit_vectors in _group_by_dimension(batches):
            for query_nodes, query_vectors in queries:
                if query_vectors.shape[1] == unit_vectors.shape[1]:
                    is_match = (query_vectors @ unit_vectors.T >= threshold + 1e-12) & (
                        query_nodes[:, None] != nodes
                    )
                    yield pa.record_batch(
                        [query_nodes, is_match.sum(axis=1)], ["node", "links"]
                    )

    partial_counts = points.mapInArrow(count_matches, "node long, links long")
    return dict(
        partial_counts.where(col("links") > 0)
        .groupBy("node")
        .agg(F.sum("links"))
        .collect()
    )


def _estimate_recall(degrees: DataFrame, exact_degrees: dict[int, int]) -> float | None:
    if not exact_degrees:
        return None
    found_counts = (
        degrees.where(expr(f"node IN ({', '.join(map(str, exact_degrees))})"))
        .select("node", "n_found")
        .collect()
    )
    return sum(
        min(n_found / exact_degrees[node], 1.0)
        for node, n_found in sorted(found_counts)
    ) / len(exact_degrees)


def _join_leaves(
    batches: Iterator[pa.RecordBatch], settings: _DescentSettings
) -> Iterator[pa.RecordBatch]:
    for batch, all_nodes, unit_vectors in _group_by_dimension(batches):
        bounds = group_bounds(batch["tree"].to_numpy())
        edges = []
        for tree in map(np.arange, bounds[:-1], bounds[1:]):
            for leaf in np.array_split(tree, math.ceil(len(tree) / LEAF_ROWS)):
                nodes = all_nodes[leaf]
                cosines = unit_vectors[leaf] @ unit_vectors[leaf].T
                src, dst = np.nonzero(
                    _select_candidate_edges(
                        nodes, cosines, settings.list_size, settings.threshold
                    )
                )
                edges.append((nodes[src], nodes[dst], cosines[src, dst]))
        yield _build_edge_batch(edges)


def _select_candidate_edges(
    nodes: np.ndarray, cosines: np.ndarray, size: int, threshold: float
) -> np.ndarray:
    """Return a mask of each node's top ``size`` neighbours in a join group, plus matches with a different top hub.

    Nodes with the same top-ranked hub are connected through it, so they are compared when saturated lists are merged.
    """
    if len(nodes) <= size + 1:
        return nodes[:, None] != nodes
    sort_keys = np.where(
        cosines >= threshold, np.argsort(np.argsort(nodes)) - 2 * len(nodes), -cosines
    )
    top_hubs = sort_keys.argmin(axis=1)
    is_candidate = (cosines >= threshold) & (top_hubs[:, None] != top_hubs)
    np.fill_diagonal(sort_keys, np.inf)
    np.put_along_axis(
        is_candidate, np.argpartition(sort_keys, size)[:, :size], True, axis=1
    )
    return is_candidate


def _join_neighbourhoods(
    batches: Iterator[pa.RecordBatch], size: int, settings: _DescentSettings
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within each join group that include a new member and either match or improve a neighbour list."""
    for batch, nodes, unit_vectors in _group_by_dimension(
        rebatch_by_group(batches, "meeting", BLOCK_ROWS)
    ):
        hubs, top_hubs, min_cosines = (
            batch[name].to_numpy() for name in ("hub", "first_hub", "floor")
        )
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        bounds = group_bounds(batch["meeting"].to_numpy()).tolist()
        edges = []
        for group in map(slice, bounds[:-1], bounds[1:]):
            cosines = unit_vectors[group] @ unit_vectors[group].T
            shares_other_hub = (top_hubs[group, None] == top_hubs[group]) & (
                top_hubs[group] != hubs[group]
            )
            is_candidate = (
                (cosines >= min_cosines[group, None])
                & (is_new[group, None] | is_new[group])
                & ~shares_other_hub
            )
            src, dst = np.nonzero(
                is_candidate
                & _select_candidate_edges(
                    nodes[group], cosines, size, settings.threshold
                )
            )
            edges.append((nodes[group][src], nodes[group][dst], cosines[src, dst]))
        yield _build_edge_batch(edges)


def _count_tile_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's matches as edges if either node is unsaturated, and as per-node counts otherwise."""
    for batch, nodes, unit_vectors in _group_by_dimension(
        rebatch_by_group(batches, "meeting", BLOCK_ROWS)
    ):
        sides, copies, is_saturated = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("side", "copies", "is_full")
        )
        bounds = group_bounds(batch["meeting"].to_numpy())
        edges = []
        weights = np.column_stack([is_saturated, is_saturated * copies]).astype(float)
        sums = np.zeros((len(nodes), 2))
        for tile in map(np.arange, bounds[:-1], bounds[1:]):
            left = tile[sides[tile] <= 0]
            right = tile[sides[tile] >= 0]
            cosines = unit_vectors[left] @ unit_vectors[right].T
            is_match = (
                cosines >= threshold
                if sides[tile[0]]
                else np.triu(cosines >= threshold, 1)
            )
            src, dst = np.nonzero(
                is_match & ~(is_saturated[left, None] & is_saturated[right])
            )
            edges.append((nodes[left[src]], nodes[right[dst]], cosines[src, dst]))
            sums[left] += is_match @ weights[right]
            sums[right] += is_match.T @ weights[left]
        n_found, degree = sums[is_saturated].astype(np.int64).T
        counts = pa.table(
            {"node": nodes[is_saturated], "n_found": n_found, "degree": degree}
        )
        yield from pa.concat_tables(
            [pa.table(_build_edge_batch(edges)), counts], promote_options="default"
        ).to_batches()


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split each batch by embedding dimension, yielding the rows, node ids and unit vectors of each group."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for rows in (batch.filter(lengths == length) for length in np.unique(lengths)):
            yield rows, rows["node"].to_numpy(), normalize_rows(
                as_matrix(rows["embedding"])
            )


def _build_edge_batch(edges: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*edges)],
        ["node", "neighbour", "cosine"],
    )
