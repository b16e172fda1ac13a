"""Tests for language identification, using synthetic languages."""

import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pytest

from chartroom.llm import subwords
from chartroom.llm.language import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from chartroom.llm.queries import document_languages
from chartroom.llm.tables import read_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    SYLLABLES,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, explain_plan, collect_records


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, language), language)
        for language in SYLLABLES
        for _ in range(60)
    ]
    edge_cases = [(None, "zz"), ("123", "zz"), ("kaki", None), rows[0]]
    return train_language_model(
        make_df(spark, "text string, lang string", rows + edge_cases)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_records(document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)
    assert sum(row["rejected"] for row in rows) <= 0.01 * len(rows)


def test_training_excludes_held_out_documents(spark, tmp_path):
    rng = random.Random(2)
    languages = {
        n: "cc" if zlib.crc32(b"%d" % n) % 4 == 2 else rng.choice(["aa", "bb"])
        for n in range(80)
    }
    documents = [
        (n, generate_text(rng, 30, language), language)
        for n, language in languages.items()
    ]
    data_dir = write_corpus(tmp_path, documents=documents)
    assert {
        row["lang_pred"] for row in collect_records(document_languages(spark, data_dir))
    } == {"aa", "bb"}


def test_scores_are_calibrated_for_similar_languages(spark):
    rng = random.Random(3)

    def make_example(n_words: int) -> tuple[str, str]:
        language, weights = rng.choice([("one", [3, 2, 3, 2]), ("two", [2, 3, 2, 3])])
        return (
            " ".join(
                "".join(rng.choices("abcd", weights, k=4)) for _ in range(n_words)
            ),
            language,
        )

    model = train_language_model(
        make_df(
            spark, "text string, lang string", [make_example(200) for _ in range(600)]
        )
    )
    test_df = make_df(
        spark,
        "text string, lang string",
        [make_example(n_words) for n_words in (1, 4, 16, 200) for _ in range(300)],
    )
    rows = collect_records(identify_languages(test_df, model))
    accuracy = {
        rejected: sum(correct) / len(correct)
        for rejected in (False, True)
        if (
            correct := [
                row["lang_pred"] == row["lang"]
                for row in rows
                if row["rejected"] is rejected
            ]
        )
    }
    assert accuracy[True] < 0.7 and accuracy[False] > 0.85
    assert abs(
        sum(row["score"] - (row["lang_pred"] == row["lang"]) for row in rows)
    ) < 0.06 * len(rows)


def test_threshold_rejects_most_unknown_language_texts(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    model = train_language_model(docs_df.where("lang != 'de'"))
    grouped = (
        identify_languages(docs_df, model)
        .selectExpr("lang = 'de' AS unknown", "int(rejected)")
        .groupBy("unknown")
    )
    rejection_rates = dict(grouped.avg("rejected").collect())
    assert rejection_rates[True] >= 0.93 and rejection_rates[False] <= 0.02


def test_prediction_uses_full_text_of_long_documents(spark, model):
    rng = random.Random(4)
    text = generate_text(rng, 20_000, "aa") + generate_text(rng, 200_000, "bb")
    assert (
        collect_records(
            identify_languages(make_df(spark, DOCS_SCHEMA, [(1, text)]), model)
        )[0]["lang_pred"]
        == "bb"
    )


def test_returns_predictions_for_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 – 3 …"),
        (None, "kakiku mamimu"),
        *[(5, "STRÖMBERG holmgren")] * 2,
    ]
    rows.append((6, "日本語の文章です"))
    docs_df = make_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS score", "1 AS `a.b`"
    )
    predictions_df = identify_languages(docs_df, model)
    assert model.labels == ("aa", "bb", "cc") and "Exchange" not in explain_plan(
        predictions_df
    )
    assert_same_rows(
        predictions_df.where("doc_id < 4").select("lang_pred", "score", "rejected"),
        [("und", 0.0, True)] * 3,
    )
    assert_same_rows(
        drop_rejected(docs_df, model), [(*row, "mine", 1) for row in rows[3:6]]
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = train_language_model(make_df(spark, "text string, lang string", []))
    assert_same_rows(
        identify_languages(make_df(spark, DOCS_SCHEMA, [(1, "kaki")]), model),
        [(1, "kaki", "und", 0.0, True)],
    )


def reference_ngram_buckets(text: str) -> list[int]:
    padded = [
        b"\0" + word + b"\0"
        for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ]
    ngrams = [
        word[i : i + size]
        for word in padded
        for size in (2, 3, 4)
        for i in range(len(word) - size + 1)
    ]
    return [
        (int.from_bytes(ngram, "little") ^ len(ngram) << 28) * 0x9E3779B1 % 2**32 >> 15
        for ngram in ngrams
    ]


def test_scores_match_reference_and_ties_resolve_to_first_language(spark, model):
    docs_df = make_df(
        spark, DOCS_SCHEMA, list(enumerate(["Ka", "kaki, 12 STRÖM", "zé lund ta", "x"]))
    )
    for row in collect_records(identify_languages(docs_df, model)):
        buckets = reference_ngram_buckets(row["text"])
        exp_logits = np.exp(
            model.bucket_logits[buckets].sum(axis=0)
            * model.sharpness
            / (len(buckets) + model.half_length)
        )
        assert row["lang_pred"] == model.labels[exp_logits.argmax()]
        assert row["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-5
        )
    uniform_model = replace(model, bucket_logits=0 * model.bucket_logits)
    assert {
        row["lang_pred"]
        for row in collect_records(identify_languages(docs_df, uniform_model))
    } == {"aa"}


def test_training_excerpts_cover_all_subwords_of_long_text():
    rng = random.Random(5)
    text = "".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) + " "
        for _ in range(1500)
    )
    examples = subwords._TrainingExamples(
        np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]), np.zeros(1)
    )
    sampled_buckets = examples.excerpts(
        np.zeros(5000, int), 128, np.random.default_rng(0)
    )
    assert set(sampled_buckets.ravel().tolist()) == set(reference_ngram_buckets(text))
