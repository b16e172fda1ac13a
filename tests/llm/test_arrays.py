"""Tests for the array and text helpers that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from chartroom.llm.arrays import rebatch_by_group
from chartroom.llm.rows import balanced_sample, deduplicate_by_id
from chartroom.llm.texts import Texts, hash_ranges
from tests.support import assert_same_rows, collect_column, make_df


@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 6))
def test_rebatch_preserves_rows_without_splitting_groups(keys, batch_rows, block_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    blocks = [
        block["key"].to_pylist()
        for block in rebatch_by_group(batches, "key", block_rows)
    ]
    assert sum(blocks, []) == keys
    assert sum(len(set(block)) for block in blocks) == len(set(keys))
    assert all(len(block) <= block_rows or len(set(block)) == 1 for block in blocks)


@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1c", max_size=60), min_size=1))
def test_words_and_hashes_match_bytes_split(values):
    texts = Texts(pa.array(["skipped", *values], pa.string())[1:])
    words = texts.words()
    expected = [(value or "").encode().split() for value in values]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    hashes = hash_ranges(texts.data, words.starts, words.ends).tolist()
    expected_words = sum(expected, [])
    assert (
        len(set(zip(hashes, expected_words)))
        == len(set(hashes))
        == len(set(expected_words))
    )


def test_deduplicate_keeps_one_complete_row_per_id(spark):
    rows = [
        (1, "b", {"k": 1}),
        (1, "a", {"k": 2}),
        (1, "a", {"k": 2}),
        (None, "x", None),
        (2, None, None),
    ]
    deduplicated_df = deduplicate_by_id(
        make_df(spark, "doc_id long, row string, id map<string, int>", rows), "doc_id"
    )
    assert_same_rows(deduplicated_df, [(1, "a", [("k", 2)]), (2, None, None)])


def test_balanced_sample_limits_size_deduplicates_and_keeps_rare_labels(spark):
    rows = [
        *((f"text {n}", "big") for n in range(2000)),
        *[("copy", "big")] * 1000,
        ("one", "rare"),
        (None, "rare"),
    ]
    sample_df = balanced_sample(
        make_df(spark, "text string, label string", [*rows, ("unlabelled", None)]), 200
    )
    texts = collect_column(sample_df, "text")
    assert (
        "one" in texts
        and 40 < len(set(texts)) == len(texts) <= 200
        and not {None, "unlabelled"} & set(texts)
    )
