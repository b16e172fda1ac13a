"""Tests for vector search and near-duplicate detection against brute force, using synthetic embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.dataset
import pytest
from pyspark.sql import DataFrameWriter

from chartroom.llm import neighbour_descent, search
from chartroom.llm.queries import embedding_neighbours
from chartroom.llm.statements import EMBEDDING_NEIGHBOURS_SQL
from tests.llm.support import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    find_component_roots,
    run_duckdb_query,
)
from tests.support import assert_same_rows, make_df, collect_records

SETTINGS = neighbour_descent._DescentSettings(
    0.95, 6, 0.99, trees=4, audit_rows=4096, max_passes=None
)


def test_quantised_scores_tightly_bound_exact_dot_products():
    rng = np.random.default_rng(1)
    vectors = rng.standard_t(2, (300, 48)) * 10.0 ** rng.integers(-20, 20, (300, 1))
    tile = search._Tile(
        pa.table({"vec_id": np.arange(300), "embedding": vectors.tolist()})
    )
    lower, upper = tile.score_bounds(tile)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= vectors @ vectors.T).all()
        and (vectors @ vectors.T <= upper).all()
    )
    assert (upper - lower < 0.08 * np.outer(tile.lengths, tile.lengths)).all()


def test_search_is_exact_across_blocks_and_tiles_with_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "TILE_ROWS", 32)
    rng = np.random.default_rng(2)
    vectors = (
        (rng.normal(size=(900, 16)) * rng.uniform(0.1, 5, (900, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    corpus_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    expected = []
    for query_id in range(0, 900, 4):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert_same_rows(
        search.find_nearest_neighbours(
            corpus_df.where("vec_id % 4 = 0"), corpus_df, 7, block_values=2000
        ),
        expected,
    )


def test_search_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = valid_rows + list(enumerate(INVALID_VECTORS, 10))
    corpus_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "1 AS score", "2 AS length"
    )
    assert_same_rows(
        search.find_nearest_neighbours(corpus_df, corpus_df, 20),
        [(1, 1, 2, -2.0), (2, 1, 1, -2.0)],
    )
    assert (
        collect_records(
            search.find_nearest_neighbours(corpus_df, corpus_df.limit(0), 20)
        )
        == []
    )


def test_search_matches_duckdb_on_sample_data(spark, sample_dir):
    actual = [
        tuple(row.values())
        for row in collect_records(embedding_neighbours(spark, sample_dir))
    ]
    expected = run_duckdb_query(sample_dir, EMBEDDING_NEIGHBOURS_SQL)
    rounded = (
        [(*row[:3], round(row[3], 10)) for row in rows] for rows in (actual, expected)
    )
    assert_same_rows(*rounded)


@pytest.mark.parametrize("trees", [4, 1])
def test_nn_descent_finds_edges_in_pairs_and_sparse_and_dense_clusters(
    spark, monkeypatch, trees
):
    monkeypatch.setattr(neighbour_descent, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    clusters = (
        [(1, 0.0)] * 600
        + [(2, 0.2)] * 150
        + [(20, 0.23)] * 10
        + [(300, 0.1), (200, 0.0)]
    )
    vectors = np.concatenate(
        [
            rng.normal(size=32) + std * rng.normal(size=(size, 32))
            for size, std in clusters
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    degrees = adjacency.sum(axis=1)
    roots = find_component_roots(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = neighbour_descent.group_near_duplicate_vectors(
        embeddings_df, target_recall=0.97, trees=trees
    )
    rows = sorted(collect_records(result_df), key=lambda row: row["vec_id"])
    n_links = np.array([row["n_links"] for row in rows])
    recall = np.mean(n_links[degrees > 0] / degrees[degrees > 0])
    assert (n_links <= degrees).all() and recall >= 0.96
    assert rows[0]["audited_recall"] == pytest.approx(recall, abs=0.03)
    assert all(roots[row["component_id"]] == roots[row["vec_id"]] for row in rows)
    assert (
        np.mean([row["component_id"] == roots[row["vec_id"]] for row in rows]) >= 0.98
    )


def test_nn_descent_converges_with_edge_case_rows(spark, caplog):
    x_axis = [1.0, 0.0]
    valid_rows = [
        (1, x_axis),
        (1, x_axis),
        (2, [1e30, 1e28]),
        (3, x_axis),
        (4, [*x_axis, 0.0]),
        (None, x_axis),
    ]
    invalid_rows = list(enumerate(INVALID_VECTORS * 2, 10))
    embeddings_df = make_df(
        spark, VECTORS_SCHEMA, valid_rows + invalid_rows
    ).selectExpr("*", "1 AS node", "2 AS kept")
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((n, 0, n, True) for n in [4, *dict(invalid_rows)]),
    ]
    assert_same_rows(
        neighbour_descent.group_near_duplicate_vectors(embeddings_df).drop(
            "audited_recall"
        ),
        expected,
    )
    assert "not settled" not in caplog.text


def assert_every_link_is_found(spark, vectors: np.ndarray, **options):
    vectors = vectors.astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    degrees = adjacency.sum(axis=1)
    roots = find_component_roots(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    embeddings_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    rows = collect_records(
        neighbour_descent.group_near_duplicate_vectors(
            embeddings_df, **options
        ).orderBy("vec_id")
    )
    n_links = np.array([row["n_links"] for row in rows])
    recall = np.mean(n_links[degrees > 0] / degrees[degrees > 0])
    assert (
        n_links == degrees
    ).all(), f"{n_links.sum() // 2} of {degrees.sum() // 2} links, recall {recall:.4f}"
    assert all(
        row["component_id"] == roots[row["vec_id"]] and row["audited_recall"] == 1
        for row in rows
    )


def test_finds_all_edges_in_large_sparse_cluster(spark):
    assert_every_link_is_found(
        spark, 1 + 0.26 * np.random.default_rng(4).normal(size=(3000, 64))
    )


def test_core_points_skip_tiled_comparison_and_border_points_are_compared(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    core_sizes = []
    original_core_members = neighbour_descent._core_members

    def spy_core_members(*args):
        core_df = original_core_members(*args)
        core_sizes.append(core_df.count())
        return core_df

    monkeypatch.setattr(neighbour_descent, "_core_members", spy_core_members)
    core_points = 1 + 0.05 * rng.normal(size=(1200, 64))
    border_points = 1 + 0.26 * rng.normal(size=(300, 64))
    assert_every_link_is_found(
        spark,
        np.concatenate(
            [core_points, border_points, core_points[:50], border_points[:50]]
        ),
    )
    assert set(core_sizes) == {1200}


def test_large_cluster_degrees_are_exact_without_materializing_all_pairs(
    spark, monkeypatch
):
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        row_counts.append(pyarrow.dataset.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    vectors = 1 + 0.02 * np.random.default_rng(6).normal(size=(6000, 16))
    result_df = neighbour_descent.group_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    assert_same_rows(result_df.select("n_links", "component_id"), [(5999, 0)] * 6000)
    # Each vector gets at most k = 6 candidates from each of four trees, plus 2k from each of its 2k neighbours.
    assert max(row_counts) <= 6000 * (4 * 6 + 12 * 12)


def test_refinement_improves_recall_and_non_convergence_is_logged(spark, caplog):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(2000, 32)), 2, axis=0) + 0.15 * rng.normal(
        size=(4000, 32)
    )
    embeddings_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))

    def measure_single_pass_recall() -> float:
        return (
            neighbour_descent.group_near_duplicate_vectors(
                embeddings_df, trees=2, max_passes=1
            )
            .first()
            .audited_recall
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbour_descent, "_refine", lambda graph, *_: graph)
        baseline_recall = measure_single_pass_recall()
    assert "not settled" in caplog.text
    assert 1 - measure_single_pass_recall() < 0.7 * (1 - baseline_recall)


def test_recall_audit_expands_sample_until_edge_found_or_returns_null(spark):
    points_df = make_df(
        spark,
        "node long, embedding array<double>",
        list(enumerate(np.eye(600).tolist())),
    )
    near_duplicate_df = make_df(
        spark, "node long, embedding array<double>", [(600, [1.0, 0.1] + [0.0] * 598)]
    )
    assert neighbour_descent._sample_exact_degrees(
        points_df.union(near_duplicate_df), SETTINGS
    ) == {0: 1, 600: 1}
    orthogonal_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert (
        neighbour_descent.group_near_duplicate_vectors(orthogonal_df)
        .first()
        .audited_recall
        is None
    )


def test_leaf_join_preserves_bridge_edge_between_dense_clusters():
    angles = np.array([0.0] * 8 + [0.7] * 8 + [0.2, 0.5])
    embeddings = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    leaf = pa.record_batch(
        {"tree": [0] * 18, "node": range(18), "embedding": embeddings}
    )
    (edges,) = neighbour_descent._join_leaves([leaf], SETTINGS)
    assert {(16, 17), (17, 16)} <= set(
        zip(edges["node"].to_pylist(), edges["neighbour"].to_pylist())
    )
