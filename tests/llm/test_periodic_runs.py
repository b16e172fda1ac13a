"""Tests for periodic run detection against a brute-force scan of every period, using synthetic texts."""

import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartroom.llm.lyndon import find_runs, compute_lyndon_groups
from chartroom.llm.periodic_runs import collapse_runs, summarise_runs
from chartroom.llm.queries import document_runs
from tests.llm.support import DOCS_SCHEMA, read_table_rows, write_corpus
from tests.support import assert_same_rows, make_df, explain_plan, collect_records

SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)), max_size=6
).map(
    lambda parts: [symbol for pattern, repeats in parts for symbol in pattern * repeats]
)


def brute_force_runs(
    words: list, min_words: int = 6, min_exponent: int = 4
) -> list[tuple[int, int, int]]:
    smallest_period = {}
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        matches = word_ids[period:] == word_ids[:-period]
        for is_match, group in groupby(
            matches.tolist() if b"\1" * period in matches.tobytes() else []
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_exponent * period):
                smallest_period.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: run[::2],
    )


def brute_force_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    max_exponent_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*max_exponent_run, 1000 * max_exponent_run[1] // max_exponent_run[2])
            if max_exponent_run
            else [None] * 4
        ),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        sha256(
            " ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            ).encode()
        ).hexdigest(),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@given(SEQUENCES)
def test_groups_match_longest_lyndon_words(symbols):
    positions = range(len(symbols))
    ends = [
        next(
            (end for end in positions[start:] if symbols[end:] < symbols[start:]), None
        )
        for start in positions
    ]
    words = [tuple(symbols[start:end]) for start, end in enumerate(ends)]
    lengths, groups = compute_lyndon_groups(np.array(symbols, np.int64))
    assert lengths.tolist() == list(map(len, words))
    assert len(set(zip(groups, words))) == len(set(groups)) == len(set(words))


@given(SEQUENCES, st.integers(2, 5))
def test_finds_each_run_exactly_once(symbols, min_exponent):
    padded = [3, *symbols, 4]
    assert_same_rows(
        find_runs(np.array(padded), min_exponent).T.tolist(),
        brute_force_runs(padded, 0, min_exponent),
    )


def test_sample_data_runs_match_brute_force(spark, sample_dir):
    expected = [
        brute_force_summary(row["doc_id"], split_words(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert any(n_runs for _, n_runs, *_ in expected)
    assert_same_rows(summarise_runs(document_runs(spark, sample_dir)), expected)


def test_nested_overlapping_tied_runs_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)

    def generate_nested_runs(depth: int) -> list[str]:
        if not depth:
            return rng.choices(["a", "A", "é ", "\x00"], k=rng.randint(1, 2))
        return [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_nested_runs(depth - 1) * rng.randint(1, 7)
        ]

    texts = [
        None,
        "",
        " \n",
        "a a a a a",
        "a a a",
        "a a a",
        "a a a a a a",
        "a a a a a a b b b b b b",
        "a b " * 4,
    ]
    texts += [
        "".join(
            word + rng.choice([" ", "\t\n", " \x0b"])
            for word in generate_nested_runs(n % 4)
        )
        for n in range(300)
    ]
    docs = [*enumerate(texts), (None, texts[6]), (6, texts[6])]
    expected = [brute_force_summary(doc_id, split_words(text)) for doc_id, text in docs]
    assert_same_rows(
        summarise_runs(collapse_runs(make_df(spark, DOCS_SCHEMA, docs))), expected
    )


@pytest.mark.parametrize(("min_words", "min_exponent"), [(2, 2), (10, 3)])
def test_runs_with_custom_thresholds_match_brute_force(spark, min_words, min_exponent):
    rng = random.Random(2)
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(n, " ".join(rng.choices("ab", k=n))) for n in range(150)]
    )
    for row in collect_records(
        collapse_runs(docs_df, min_words=min_words, min_exponent=min_exponent)
    ):
        expected = brute_force_runs(split_words(row["text"]), min_words, min_exponent)
        assert [tuple(run.values()) for run in row["runs"]] == expected


def test_long_texts_and_periods_are_not_truncated(spark):
    pattern = " ".join(f"w{i}" for i in range(30_000))
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (0, f"start {pattern} {pattern} {pattern} {pattern} w0 end"),
            (1, "la " * 300_000),
        ],
    )
    expected = [
        ([(1, 120_001, 30_000)], f"start {pattern} end"),
        ([(0, 300_000, 1)], "la "),
    ]
    assert_same_rows(collapse_runs(docs_df).select("runs", "collapsed"), expected)


def test_preserves_whitespace_and_overwrites_conflicting_columns(spark):
    docs_df = make_df(
        spark,
        "text string, runs int, best int",
        [(" Title\n\n" + "buy  now\n" * 5 + "\tend", 1, 2)],
    )
    collapsed_df = collapse_runs(docs_df).drop("text")
    assert_same_rows(collapsed_df, [([(1, 10, 2)], 2, " Title\n\nbuy  now\n\tend")])
    assert "Exchange" not in explain_plan(collapsed_df)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert summarise_runs(document_runs(spark, write_corpus(tmp_path))).isEmpty()
