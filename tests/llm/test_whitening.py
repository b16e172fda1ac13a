"""Tests for PCA whitening against a reference covariance computed with exact rational arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from chartroom.llm.queries import whitened_embeddings
from chartroom.llm.whitening import Centroid, fit_whitening, compute_covariance, whiten
from tests.llm.support import VECTORS_SCHEMA, read_table_rows, write_corpus
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    explain_plan,
    collect_records,
)


def exact_covariance(points: list) -> np.ndarray:
    n, matrix = len(points), np.array(points, object)
    centred = n * matrix - matrix.sum(axis=0)
    return np.array(
        [[float(Fraction(entry, n**3)) for entry in row] for row in centred.T @ centred]
    )


def assert_whitened(
    rows: list[dict], embeddings: list[tuple], n_components: int
) -> None:
    quantised_rows = [
        (vec_id, tuple(math.floor(256 * float(np.float32(entry))) for entry in vector))
        for vec_id, vector in embeddings
        if vector is not None
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    ]
    points_by_id = dict(quantised_rows)
    distinct_points = list({point for _, point in quantised_rows})
    n = len(distinct_points)
    sums = np.array(distinct_points, object).sum(axis=0)
    covariance = exact_covariance(distinct_points)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    expected_keys = [
        (vec_id, component + 1)
        for vec_id, _ in quantised_rows
        for component in range(n_components)
    ]
    assert_same_rows([(row["vec_id"], row["component"]) for row in rows], expected_keys)
    for row in rows:
        centred = n * np.array(points_by_id[row["vec_id"]], object) - sums
        eigenvalue = eigenvalues[-row["component"]]
        eigenvector = eigenvectors[:, -row["component"]]
        whitened = (
            (centred / n)
            @ eigenvector
            * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            / math.sqrt(eigenvalue)
        )
        assert (row["n"], row["deviation"]) == (n, centred @ centred)
        assert row["whitened"] == pytest.approx(whitened, abs=1e-9)
        assert row["explained"] == pytest.approx(
            eigenvalue / covariance.trace(), rel=1e-9
        )
        assert row["identity_error"] < 1e-9


def generate_correlated_points(n_rows: int, n_dims: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))


def test_whitening_matches_brute_force_on_sample_data(spark, sample_dir):
    embeddings = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    assert_whitened(
        collect_records(whitened_embeddings(spark, sample_dir)), embeddings, 4
    )


def test_handles_invalid_vectors_duplicates_and_large_mean(spark, tmp_path):
    vectors = (generate_correlated_points(60, 6, 1) + 30_000).tolist()
    invalid_vectors = [
        None,
        [1.0] * 5 + [None],
        [math.nan] * 6,
        [1.0] * 5 + [-math.inf],
    ]
    embeddings = list(enumerate(vectors + invalid_vectors + [vectors[0]] * 30))
    embeddings += [embeddings[1], (None, vectors[2])]
    assert_whitened(
        collect_records(
            whitened_embeddings(spark, write_corpus(tmp_path, embeddings=embeddings))
        ),
        embeddings,
        4,
    )


def test_drops_zero_variance_components_and_accepts_zero_vector(spark, tmp_path):
    embeddings = list(
        enumerate(
            [
                [a, b, a + b, 1.0 * (a - b), 0.0]
                for a, b in [(0, 0), (1, 5), (2, 3), (-7, 1)]
            ]
        )
    )
    assert_whitened(
        collect_records(
            whitened_embeddings(spark, write_corpus(tmp_path, embeddings=embeddings))
        ),
        embeddings,
        2,
    )


@pytest.mark.parametrize("scale", [1, 10**6, 10**17])
def test_covariance_is_exact_across_magnitudes(spark, scale):
    points = [
        [int(entry * scale) + i for entry in row]
        for i, row in enumerate(generate_correlated_points(50, 5, 2))
    ]
    quotient, remainder = np.array(
        [divmod(sum(entries), len(points)) for entries in zip(*points)]
    ).T
    points_df = make_df(
        spark, "point array<long>", [(point,) for point in points]
    ).repartition(7)
    assert (
        compute_covariance(points_df, Centroid(len(points), quotient, remainder))
        == exact_covariance(points)
    ).all()


def test_full_whitening_yields_identity_covariance_without_shuffle(spark):
    embeddings_df = make_df(
        spark,
        VECTORS_SCHEMA,
        list(enumerate(generate_correlated_points(300, 8, 3).tolist())),
    )
    model = fit_whitening(embeddings_df)
    whitened_df = whiten(embeddings_df, model)
    assert np.cov(
        collect_column(whitened_df, "whitened"), rowvar=False, bias=True
    ) == pytest.approx(np.eye(8), abs=1e-9)
    assert sum(model.explained) == pytest.approx(1) and "Exchange" not in explain_plan(
        whitened_df
    )


def test_axes_with_equal_eigenvalues_are_independent_of_partitioning(spark):
    isotropic_df = make_df(
        spark,
        VECTORS_SCHEMA,
        list(enumerate([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])),
    )
    model = fit_whitening(isotropic_df.coalesce(1))
    repartitioned_model = fit_whitening(isotropic_df.repartition(3))
    assert (
        (model.axes == repartitioned_model.axes).all()
        and model.explained == [0.5, 0.5]
        and model.identity_error < 1e-12
    )


def test_handles_mismatched_dimensions_large_values_and_conflicting_columns(spark):
    vectors = [[0.0], [2.0**50], [], [1.0, 2.0], [1e30], None]
    embeddings_df = make_df(
        spark,
        "embedding array<float>, whitened string, point int",
        [(vector, "mine", 7) for vector in vectors],
    )
    result_df = whiten(embeddings_df, fit_whitening(embeddings_df)).select(
        "whitened", "deviation", "point"
    )
    assert_same_rows(
        result_df, [([-1.0], 2**116, 7), ([1.0], 2**116, 7), *[(None, None, 7)] * 4]
    )


@pytest.mark.parametrize(
    "embeddings", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.001, 2.001])]]
)
def test_fewer_than_two_distinct_points_yield_no_components(
    spark, tmp_path, embeddings
):
    assert not collect_records(
        whitened_embeddings(spark, write_corpus(tmp_path, embeddings=embeddings))
    )
