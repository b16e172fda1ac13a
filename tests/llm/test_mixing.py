"""Tests for resampling to target domain weights, using synthetic posteriors and texts."""

import random
from collections import Counter

import numpy as np
import pytest

from chartroom.llm.mixing import (
    sample_copy_count,
    fit_sampling_rates,
    resample,
    with_domains,
)
from chartroom.llm.queries import domain_mixture
from chartroom.llm.recipes import balance_domains, build_training_pieces
from chartroom.llm.subwords import train_classifier
from chartroom.llm.tables import read_documents, read_labelled_documents
from tests.llm.support import DOCS_SCHEMA, generate_text
from tests.support import assert_same_rows, collect_column, make_df, collect_records

CLASSIFIED_SCHEMA = "doc_id long, n_tokens long, posteriors map<string, double>"


def expected_tokens(rows: list[dict], weight_col: str = "rate") -> dict[str, float]:
    domains = dict(rows[0]["posteriors"])
    totals = sum(
        row[weight_col]
        * row["n_tokens"]
        * np.array(list(dict(row["posteriors"]).values()))
        for row in rows
    )
    return dict(zip(domains, totals))


def test_sampling_rates_meet_targets_with_soft_domain_assignments(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([1.2, 0.4, 0.3], 4000)
    sizes = rng.integers(1, 500, 4000).tolist()
    classified_df = make_df(
        spark,
        CLASSIFIED_SCHEMA,
        [(n, sizes[n], dict(zip("abc", posteriors[n]))) for n in range(4000)],
    )
    rates_df = fit_sampling_rates(
        classified_df, {"a": 2, "b": 2, "c": 1}, token_budget=500_000
    ).rated
    rows = collect_records(rates_df.withColumn("copies", sample_copy_count()))
    targets = {"a": 200_000, "b": 200_000, "c": 100_000}
    assert expected_tokens(rows) == pytest.approx(targets, rel=0.01)
    assert expected_tokens(rows, "copies") == pytest.approx(targets, rel=0.08)
    assert all(0 <= row["rate"] <= 4 for row in rows)
    assert_same_rows(
        resample(rates_df).select("doc_id"),
        [(row["doc_id"],) for row in rows for _ in range(row["copies"])],
    )


@pytest.mark.parametrize("rare_tokens", [1000, 20])
def test_rare_domain_is_upsampled_to_target_weight(spark, caplog, rare_tokens):
    sizes = {"a": 50_000, "b": 30_000, "c": 20_000 - rare_tokens, "d": rare_tokens}
    rows = [
        (n, sizes[domain], {name: 0.997 if name == domain else 0.001 for name in sizes})
        for n, domain in enumerate(sizes)
    ]
    rates_df = fit_sampling_rates(
        make_df(spark, CLASSIFIED_SCHEMA, rows), dict.fromkeys(sizes, 1)
    ).rated
    assert expected_tokens(collect_records(rates_df)) == pytest.approx(
        dict.fromkeys(sizes, 25_000), rel=0.01
    )
    assert "closest mixture" not in caplog.text


def test_missing_domain_weight_is_redistributed_to_unpinned_domains(spark, caplog):
    docs = [(9000, [1.0, 0.0, 0.0]), (100, [0.99, 0.01, 0.0]), (900, [0.0, 0.0, 1.0])]
    rows = [
        (n, n_tokens, dict(zip("abc", posteriors)))
        for n, (n_tokens, posteriors) in enumerate(docs)
    ]
    rates_df, targets, achieved = fit_sampling_rates(
        make_df(spark, CLASSIFIED_SCHEMA, rows), {"a": 10, "b": 9, "c": 1}, pinned="c"
    )
    assert collect_column(rates_df, "rate") == pytest.approx(
        [9500 / 9100, 9500 / 9100, 500 / 900], abs=0.01
    )
    assert targets == pytest.approx({"a": 9499, "c": 500})
    assert achieved == pytest.approx({"a": 9499, "b": 1, "c": 500}, abs=1)
    assert "closest mixture" in caplog.text


def test_sampling_rates_match_dense_least_squares_solver(spark):
    rng = np.random.default_rng(3)
    posteriors = rng.dirichlet([0.3, 0.3, 0.3], 200)
    sizes = rng.integers(1, 500, 200)
    classified_df = make_df(
        spark,
        CLASSIFIED_SCHEMA,
        [(n, sizes[n], dict(zip("abc", posteriors[n]))) for n in range(200)],
    )
    rates_df = fit_sampling_rates(
        classified_df, {"a": 5, "b": 3, "c": 2}
    ).rated.orderBy("doc_id")
    # Among all rates that meet the targets, the solver converges to those closest to 1 in token-weighted distance.
    residuals = sizes.sum() * np.array([0.5, 0.3, 0.2]) - sizes @ posteriors
    expected = 1 + np.linalg.lstsq(posteriors.T * np.sqrt(sizes), residuals)[
        0
    ] / np.sqrt(sizes)
    assert collect_column(rates_df, "rate") == pytest.approx(expected, abs=0.005)


def test_large_copy_counts_do_not_overflow_or_skew_partitions(spark):
    rows = [(1, 10**12, {"a": 1.0, "b": 0.0}), (2, 100, {"a": 0.0, "b": 1.0})]
    rates_df = fit_sampling_rates(
        make_df(spark, CLASSIFIED_SCHEMA, rows), {"a": 1, "b": 1}
    ).rated
    assert max(
        collect_column(rates_df.select(sample_copy_count().alias("copies")), "copies")
    ) == pytest.approx(5e9)
    resampled_df = resample(
        make_df(
            spark,
            "doc_id long, n_tokens long, rate double",
            [(1, 5, 100_001.0), (2, 5, 3.0)],
        )
    )
    id_columns = (
        resampled_df.selectExpr("doc_id", "spark_partition_id()")
        .toArrow()
        .to_pydict()
        .values()
    )
    doc_counts, partition_counts = map(Counter, id_columns)
    assert doc_counts == {1: 100_001, 2: 3} and max(partition_counts.values()) < 20_000


def test_balancing_preserves_monolingual_corpus_size(spark, sample_dir):
    english_df = read_labelled_documents(spark, sample_dir).where(
        "lang = 'en' AND quality = 1"
    )
    rates_df = balance_domains(english_df, sample_dir).rated
    tokens_before, tokens_after = rates_df.selectExpr(
        "sum(n_tokens)", "sum(n_tokens * rate)"
    ).first()
    assert tokens_after == pytest.approx(tokens_before, rel=0.03)


def test_balances_sample_data_by_training_token_count(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    mixture = balance_domains(docs_df, sample_dir, in_training_tokens=True)
    token_counts_df = build_training_pieces(docs_df).groupBy("doc_id").sum("length")
    assert_same_rows(mixture.rated.select("doc_id", "n_tokens"), token_counts_df)
    assert expected_tokens(collect_records(mixture.rated)) == pytest.approx(
        mixture.targets, rel=0.01
    )


def test_infeasible_target_is_approximated_with_warning(spark, caplog):
    sizes = {"a": 900, "b": 10, "c": 90}
    rows = [
        (n, sizes[domain], {name: float(name == domain) for name in sizes})
        for n, domain in enumerate(sizes)
    ]
    rates_df = fit_sampling_rates(
        make_df(spark, CLASSIFIED_SCHEMA, rows), {"a": 1, "b": 1}, max_rate=3
    ).rated.orderBy("doc_id")
    assert collect_column(rates_df, "rate") == pytest.approx([500 / 900, 3, 0])
    assert "closest mixture" in caplog.text
    for weights in ({"unknown": 1}, {"a": -1}, {"a": 0}):
        with pytest.raises(ValueError):
            fit_sampling_rates(make_df(spark, CLASSIFIED_SCHEMA, rows), weights)


def test_assigns_sampling_rates_to_edge_case_rows(spark):
    rng = random.Random(2)
    labelled_rows = [
        (generate_text(rng, 30, name), name) for name in ("aa", "bb") for _ in range(30)
    ]
    classifier = train_classifier(
        make_df(spark, "text string, label string", labelled_rows), letters_only=False
    )
    short_text = generate_text(rng, 25_000, "aa")
    long_text = generate_text(rng, 150_000, "bb")
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(1, None), (2, " "), (3, short_text), (3, short_text), (None, long_text)],
    )
    classified_df = with_domains(
        docs_df.selectExpr("*", "'x' AS rate", "5 AS shares"), classifier
    )
    rates_df = fit_sampling_rates(classified_df, {"aa": 1, "bb": 1}).rated
    expected = [
        (1, 0, 0.0, 5),
        (2, 0, 0.0, 5),
        *[(3, 25_000, 2.0, 5)] * 2,
        (None, 150_000, 0.7, 5),
    ]
    assert_same_rows(
        rates_df.selectExpr("doc_id", "n_tokens", "round(rate, 1)", "shares"), expected
    )
    assert (
        collect_records(
            fit_sampling_rates(
                with_domains(docs_df.limit(0), classifier), {"aa": 1}
            ).rated
        )
        == []
    )


def test_sample_data_mixture_matches_target_shares(spark, sample_dir):
    rows = collect_records(domain_mixture(spark, sample_dir))
    total_tokens = sum(row["n_tokens"] for row in rows)
    shares = {
        name: tokens / total_tokens for name, tokens in expected_tokens(rows).items()
    }
    assert shares == pytest.approx(
        {"low quality": 0.05, **dict.fromkeys(["de", "en", "es", "fr"], 0.2375)},
        abs=0.005,
    )
