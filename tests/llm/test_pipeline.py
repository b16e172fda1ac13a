"""Tests for the corpus pipeline stages on synthetic texts, and for every query on empty tables."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from chartroom.jobs import discover_jobs
from chartroom.llm import queries
from chartroom.llm.recipes import build_training_pieces
from chartroom.scaling.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, DOCUMENTS_SCHEMA, generate_text, write_corpus
from tests.support import make_df, collect_records

JOBS = {"pipeline": corpus_pipeline.run, **discover_jobs(queries)}
CONFLICTING_COLUMNS = [
    "score",
    "rejected",
    "component_id",
    "removed_spans",
    "rate",
    "n_tokens",
    "row",
    "rest",
    "a.b",
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    passage = " ".join(generate_text(rng, 20) for _ in range(3))
    languages = {n: "aa" if n % 4 else "bb" for n in range(100, 300)}
    texts = {n: generate_text(rng, 80, language) for n, language in languages.items()}
    texts |= {1: None, 2: "", 3: "1234", 400: texts[101], 401: texts[101] + " kaki"}
    texts |= {
        500: f"{generate_text(rng, 80)} {passage}",
        501: f"{passage} {generate_text(rng, 80)}",
        502: passage,
    }
    texts |= {600: generate_text(rng, 30_000), 601: generate_text(rng, 10_000, "bb")}
    rows = [(n, text, languages.get(n), None, None) for n, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=[(n, 1, None) for n in languages]
    )
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (None, generate_text(rng, 30), None, None, None)],
    )
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )

    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs.append(collect_records(docs_df))
    filtered, doc_deduped, span_deduped, resampled, packed = stage_outputs

    assert {row["doc_id"] for row in filtered} == texts.keys() - {1, 2, 3} | {None}
    assert sorted(row["doc_id"] for row in doc_deduped) == sorted(
        texts.keys() - {1, 2, 3, 400, 401}
    )
    expected = {n: texts[n] for n in [*languages, 500, 600, 601]} | {
        501: texts[501].removeprefix(passage + " ")
    }
    assert {row["doc_id"]: row["text"] for row in span_deduped} == expected
    assert all(
        row["text"] == expected[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in resampled
    )
    assert all(row[name] == "mine" for row in resampled for name in CONFLICTING_COLUMNS)
    sampled_counts = Counter(row["lang"] for row in resampled)
    token_counts = Counter()
    for piece in collect_records(
        build_training_pieces(make_df(spark, DOCS_SCHEMA, list(expected.items())))
    ):
        token_counts[(languages | {601: "bb"}).get(piece["doc_id"], "aa")] += piece[
            "length"
        ]
    for language, count, tolerance in (("aa", 150, 20), ("bb", 50, 10)):
        assert sampled_counts[language] == pytest.approx(
            count * token_counts.total() / 2 / token_counts[language], abs=tolerance
        )
    assert Counter(row["doc_id"] for row in packed if row["start"] == 0) == Counter(
        row["doc_id"] for row in resampled
    )
    assert len({(row["doc_id"], row["copy"], row["start"]) for row in packed}) == len(
        packed
    )
    assert sum(row["length"] for row in packed) == sum(
        row["doc_tokens"] for row in packed if row["start"] == 0
    )


@pytest.fixture(scope="module")
def empty_runs(spark, tmp_path_factory, in_background):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return in_background(lambda job: collect_records(JOBS[job](spark, corpus_dir)))


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(empty_runs, job):
    assert empty_runs[job].result() == []
