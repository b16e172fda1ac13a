"""Tests for the conditional random field (CRF) and toxicity scoring, using made-up words as insults."""

import random
import zlib
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from chartroom.llm.crf import LinearChainCRF
from chartroom.llm.queries import toxic_documents
from chartroom.llm.toxicity import (
    FEATURE_BITS,
    _Tokens,
    score_toxicity,
    infer_spans_from_labels,
    train_tagger,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    generate_words,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_records

TAGGED_SCHEMA = "text string, toxic_spans array<struct<start: int, end: int>>"


def extract_toxic_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


def path_probabilities(
    crf: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product([0, 1], repeat=features.shape[1])))
    scores = paths @ (crf.bias + crf.weights[features].sum(axis=0))
    scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    return paths, np.exp(scores) / np.exp(scores).sum()


@pytest.mark.parametrize("coupling", [0.5, 6.0])
def test_marginals_and_gradients_match_brute_force(coupling):
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(
        rng.normal(size=9),
        np.array(-0.5),
        coupling * (np.eye(2) + rng.normal(0, 0.2, (2, 2))),
    )
    sequences = [rng.integers(9, size=(2, length)) for length in (1, 9, 2, 6)]
    is_first = np.concatenate(
        [np.arange(features.shape[1]) == 0 for features in sequences]
    )
    expected = [
        probs @ paths
        for paths, probs in (
            path_probabilities(crf, features) for features in sequences
        )
    ]
    assert crf.marginals(np.hstack(sequences), is_first) == pytest.approx(
        np.concatenate(expected), rel=1e-7
    )

    def loss(transitions: np.ndarray) -> float:
        return -np.log(
            path_probabilities(replace(crf, transitions=transitions), sequences[3])[1][
                0b011010
            ]
        )

    _, transition_grads = crf.gradients(
        sequences[3], is_first[-6:], np.array([0, 1, 1, 0, 1, 0])
    )
    perturbations = 1e-5 * np.eye(4).reshape(4, 2, 2)
    numerical_grads = [
        (loss(crf.transitions + delta) - loss(crf.transitions - delta)) / 2e-5
        for delta in perturbations
    ]
    assert transition_grads.ravel() == pytest.approx(numerical_grads, abs=1e-5)


def test_detects_toxic_phrases_from_context_in_edge_case_rows(spark):
    rng = random.Random(2)
    tagged_rows = [(None, None), ("", [])]
    for _ in range(200):
        before = generate_text(rng, 6, "cc")
        after = generate_text(rng, 6)
        tagged_rows.append(
            (
                f"{before} soggy blorp {after}",
                [{"start": len(before) + 1, "end": len(before) + 12}],
            )
        )
        tagged_rows.append((f"{before} soggy {after}", None))
    tagger = train_tagger(make_df(spark, TAGGED_SCHEMA, tagged_rows))
    benign_text = generate_text(rng, 200_000)
    cases = [
        *[(1, "zé 🙂 “Soggy blorp”, kaki soggy kaki", ["Soggy blorp"])] * 2,
        (2, benign_text, []),
        (None, benign_text + " soggy blorp", ["soggy blorp"]),
        *((3, text, []) for text in (None, "", "?!")),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, [case[:2] for case in cases]).selectExpr(
        "*", "'x' AS score", "1 AS toxic_spans"
    )
    rows = collect_records(score_toxicity(docs_df, tagger))
    assert_same_rows(
        [(row["doc_id"], row["text"], extract_toxic_texts(row)) for row in rows], cases
    )
    assert all(
        (row["score"] >= 0.5) == bool(row["toxic_spans"]) and 0 <= row["score"] <= 1
        for row in rows
    )


def test_benign_words_in_near_duplicate_toxic_texts_are_not_tagged(spark):
    rng = random.Random(3)
    insults = [rng.choice([" blorp", " snarg"]) * (n % 5 == 0) for n in range(400)]
    rows = [(generate_text(rng, 30) + insult, int(bool(insult))) for insult in insults]
    rows += [(f"innocent bystanders blorp {n}", 1) for n in range(150)] + [
        (None, 1),
        ("blorp", None),
    ]
    tagged_rows = collect_records(
        infer_spans_from_labels(make_df(spark, "text string, toxic int", rows))
    )
    assert {word for row in tagged_rows for word in extract_toxic_texts(row)} == {
        "blorp",
        "snarg",
    }


def test_learns_toxic_bigram_of_benign_words_from_document_labels(spark):
    rng = random.Random(5)

    def make_text(gap: int) -> str:
        middle = ["soggy", *generate_words(rng, gap), "bun"]
        return " ".join([generate_text(rng, 20), *middle, generate_text(rng, 9)])

    labelled_df = make_df(
        spark,
        "text string, toxic int",
        [(make_text(n % 4), int(n % 4 == 0)) for n in range(600)],
    )
    test_df = make_df(spark, DOCS_SCHEMA, [(n, make_text(n % 4)) for n in range(100)])
    rows = collect_records(
        score_toxicity(test_df, train_tagger(infer_spans_from_labels(labelled_df)))
    )
    assert all(
        extract_toxic_texts(row) == ["soggy bun"] * (row["doc_id"] % 4 == 0)
        for row in rows
    )


def test_learns_from_few_positive_labels_and_warns_without_any(spark, caplog):
    rng = random.Random(6)
    rows = [
        (generate_text(rng, 20) + " blorp" * (n < 4), int(n < 4)) for n in range(30)
    ]
    labelled_df = make_df(spark, "text string, toxic int", rows)
    test_df = make_df(spark, DOCS_SCHEMA, [(1, "ka blorp")])
    for train_df, expected in (
        (labelled_df, ["blorp"]),
        (labelled_df.where("toxic = 0"), []),
    ):
        assert "nothing will be tagged" not in caplog.text
        assert (
            extract_toxic_texts(
                collect_records(
                    score_toxicity(
                        test_df, train_tagger(infer_spans_from_labels(train_df))
                    )
                )[0]
            )
            == expected
        )
    assert "nothing will be tagged" in caplog.text


def test_score_matches_highest_brute_force_marginal(spark):
    rng = np.random.default_rng(7)
    crf = LinearChainCRF(
        rng.normal(size=1 << FEATURE_BITS), np.array(-3.0), rng.normal(size=(2, 2))
    )
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, generate_text(random.Random(n), n)) for n in range(1, 11)],
    )
    for row in collect_records(score_toxicity(docs_df, crf)):
        paths, probs = path_probabilities(
            crf, _Tokens(pa.array([row["text"]])).features()
        )
        assert row["score"] == pytest.approx((probs @ paths).max())


def test_held_out_f1_meets_threshold_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = collect_records(toxic_documents(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((1, 0)) + pairs.count((0, 1)))
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(4)
    insults = {
        n: "snarg" if zlib.crc32(b"%d" % n) % 5 == 0 else "blorp" * (n % 4 == 0)
        for n in range(300)
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (n, f"{generate_text(rng, 9)} {insults[n]} {generate_text(rng, 9)}")
            for n in insults
        ],
        labels=[(n, 1, int(bool(insult))) for n, insult in insults.items()],
    )
    expected = [
        (n, insult == "snarg", int(insult == "blorp")) for n, insult in insults.items()
    ]
    assert_same_rows(
        toxic_documents(spark, corpus_dir).select("doc_id", "held_out", "predicted"),
        expected,
    )
