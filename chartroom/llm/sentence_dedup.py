"""Sentence-level deduplication by hashing sliding windows (spans) of sentences."""

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from chartroom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    list_array,
    mix,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from chartroom.llm.removal import remove_ranges, collect_ranges
from chartroom.llm.rows import deduplicate_by_id
from chartroom.llm.texts import Texts, Words, hash_ranges, is_whitespace, map_texts
from chartroom.scaling.scratch import materialize, materialized

# Byte lookup tables for sentence terminators and the closing punctuation that may follow them.
_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))

# Half-open code point ranges of scripts written without spaces, including their punctuation.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts
        (0x1B00, 0x1B80),  # Balinese
        (0x2E80, 0x3130),  # Han radicals, punctuation, kana, Bopomofo
        (0x3190, 0xA4D0),  # Han, Yi
        (0xA980, 0xAA00),  # Javanese
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFF00, 0xFFA0),  # full-width forms, half-width kana
        (0x20000, 0x40000),  # rare Han
    ]
)
# Terminators that need no trailing space, and code points that attach to the preceding character.
_UNICODE_TERMINATORS = list(map(ord, "。．！？｡។။།"))
_TRAILING_CODE_POINTS = [
    *_UNICODE_TERMINATORS,
    *map(ord, ".!?\"')]”’」』）］】〕〉》，、；：\u3000"),
    *(
        code_point
        for code_point in range(0x10000)
        if unicodedata.category(chr(code_point)).startswith("M")
    ),
]

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_SPANS_TYPE = "array<struct<hash: long, start: int, end: int, is_echo: boolean>>"


def remove_repeated_sentences(
    docs: DataFrame,
    *,
    span_sentences: int = 3,
    min_words: int = 20,
    ample_words: int = 30,
    passage_words: int = 50
) -> DataFrame:
    """Remove sentences covered by a previously seen span from ``text``, and add ``removed_spans``.

    A span of ``span_sentences`` sentences starts at every sentence. It is extended to at least
    ``min_words`` words to avoid false matches on short phrases. Fewer sentences also form a span if they
    already have ``ample_words`` words. A sentence ends at a line feed, or at ``.``, ``!`` or ``?``
    followed by whitespace. Spans are compared by a 64-bit hash of their words, ignoring whitespace.

    In scripts without spaces, such as Chinese, Japanese and Thai, each character counts as a word, and
    full-width terminators end a sentence regardless of what follows.

    A passage pasted mid-sentence, or one without terminators, may contain no whole-sentence span. If a
    window of ``passage_words`` consecutive words contains none, four fifths of it form a clipped span,
    which starts or ends mid-sentence and removes only its own words. This guarantees that no duplicate
    passage of that length is left intact.

    Occurrences are ordered by ``doc_id``, then by position in the text. Sentences are removed with their
    trailing whitespace, and ``removed_spans`` lists the removed byte ranges of the original text.

    Long texts are processed in full, and empty input produces empty output.
    Documents are kept even if all their text is removed; null and empty texts are unchanged. Rows with a
    null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``. Other columns pass through.
    """
    if min(span_sentences, min_words, ample_words, passage_words) < 1:
        raise ValueError(
            "span_sentences, min_words, ample_words and passage_words must be positive"
        )
    docs = deduplicate_by_id(docs, "doc_id")
    rule = _SpanRule(span_sentences, min_words, ample_words, passage_words)
    duplicate_ranges = _find_repeated_ranges(docs.select("doc_id", "text"), rule)
    return remove_ranges(docs, duplicate_ranges, "text").withColumn(
        "text", col("text").cast("string")
    )


class _Spans(NamedTuple):
    """Parallel arrays of each span's start word index, exclusive end word index and hash."""

    first: np.ndarray
    after: np.ndarray
    hashes: np.ndarray

    def merged(self, other: "_Spans") -> "_Spans":
        """Return the spans of both collections, sorted by start word index."""
        combined = _Spans(*map(np.concatenate, zip(self, other)))
        order = np.argsort(combined.first, kind="stable")
        return _Spans(*(values[order] for values in combined))


@dataclass(frozen=True)
class _SpanRule:
    span_sentences: int
    min_words: int
    ample_words: int
    passage_words: int

    def spans(self, column: pa.Array) -> pa.Array:
        """Return the spans of each text. ``is_echo`` flags duplicates of an earlier span in the same text."""
        texts = Texts(column)
        words, terminator_positions = _find_words_and_terminators(texts)
        word_hashes = hash_ranges(texts.data, words.starts, words.ends)
        whole_spans = self._whole_spans(
            word_hashes,
            words.offsets,
            _find_sentence_bounds(texts, words, terminator_positions),
        )
        starts, ends, hashes = whole_spans.merged(
            self._clipped_spans(word_hashes, words.offsets, whole_spans)
        )
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1

        hash_order = np.argsort(hashes, kind="stable")
        is_duplicate = np.empty(len(hashes), bool)
        is_duplicate[hash_order] = ~(
            run_start_mask(hashes[hash_order])
            | run_start_mask(text_indices[hash_order])
        )
        byte_offsets = np.append(words.starts, len(texts.data))
        text_starts = texts.offsets[text_indices]
        spans = struct_array(
            hash=hashes.view(np.int64),
            start=(byte_offsets[starts] - text_starts).astype(np.int32),
            end=(
                np.minimum(byte_offsets[ends], texts.offsets[text_indices + 1] - 1)
                - text_starts
            ).astype(np.int32),
            is_echo=is_duplicate,
        )
        return list_array(
            np.searchsorted(text_indices, np.arange(len(column) + 1)), spans
        )

    def _whole_spans(
        self, word_hashes: np.ndarray, text_offsets: np.ndarray, bounds: np.ndarray
    ) -> _Spans:
        text_bounds = np.searchsorted(bounds, text_offsets)
        text_ends = np.repeat(text_bounds[1:], np.diff(text_bounds))
        min_ends = np.arange(len(text_ends)) + self.span_sentences
        default_ends = np.maximum(
            min_ends, np.searchsorted(bounds, bounds[:-1] + self.min_words)
        )
        short_ends = np.searchsorted(bounds, bounds[:-1] + self.ample_words)
        starts, is_short = np.nonzero(
            np.column_stack(
                [
                    default_ends <= text_ends,
                    (short_ends <= text_ends) & (short_ends < default_ends),
                ]
            )
        )
        ends = np.where(is_short, short_ends[starts], default_ends[starts])
        sentence_hashes = _hash_sequences(word_hashes, bounds[:-1], bounds[1:])
        return _Spans(
            bounds[starts], bounds[ends], _hash_sequences(sentence_hashes, starts, ends)
        )

    def _clipped_spans(
        self, word_hashes: np.ndarray, text_offsets: np.ndarray, whole_spans: _Spans
    ) -> _Spans:
        """Select one span per passage that has no whole span, using only its words so that duplicates match.

        A whole span counts only if it is strictly inside the passage, since a duplicate may lack a sentence
        boundary at either end. The minimum hash is selected, as in winnowing, so overlapping passages
        usually share a span.
        """
        max_shift = self.passage_words // 5
        n_words = len(word_hashes)
        earliest_end = np.full(n_words + 1, n_words)
        np.minimum.at(earliest_end, whole_spans.first, whole_spans.after)
        earliest_end = np.minimum.accumulate(earliest_end[::-1])[::-1]
        passage_starts = concat_ranges(
            text_offsets[:-1],
            np.maximum(np.diff(text_offsets) - self.passage_words + 1, 0),
        )
        uncovered_starts = passage_starts[
            earliest_end[passage_starts + 1] >= passage_starts + self.passage_words
        ]
        if not len(uncovered_starts):
            return _Spans(uncovered_starts, uncovered_starts, word_hashes[:0])
        hashes = _compute_rolling_hashes(word_hashes, self.passage_words - max_shift)
        starts = uncovered_starts + sliding_window_view(hashes, max_shift + 1)[
            uncovered_starts
        ].argmin(axis=1)
        starts = starts[run_start_mask(starts)]
        return _Spans(starts, starts + self.passage_words - max_shift, hashes[starts])


@materialized
def _find_repeated_ranges(texts: DataFrame, rule: _SpanRule) -> DataFrame:
    """Return the byte ranges of duplicate spans in each document.

    An aggregation finds each span's first document, and the join back can be split for skewed hashes.
    Within-document duplicates skip both steps, so each text contributes at most one row per join key.
    """
    spans = materialize(
        texts.select("doc_id", inline(map_texts(rule.spans, _SPANS_TYPE, "text")))
    )
    within_doc_duplicates = spans.where("is_echo")
    candidates = spans.where(~col("is_echo"))
    shared_hashes = materialize(
        candidates.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), count("*").alias("count"))
        .where(col("count") > 1)
        .drop("count")
    )
    cross_doc_duplicates = (
        candidates.join(shared_hashes, "hash")
        .where(col("doc_id") > col("first_doc"))
        .drop("first_doc")
    )
    return collect_ranges(cross_doc_duplicates.unionByName(within_doc_duplicates))


def _find_words_and_terminators(texts: Texts) -> tuple[Words, np.ndarray]:
    """Return the words and the byte positions of Unicode terminators, splitting unspaced scripts by character."""
    data, words = texts.data, texts.words()
    lead_positions = np.flatnonzero(data >= 0xE0)
    code_points, sizes = _decode_code_points_at(data, lead_positions)
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, "right") % 2 == 1
    )
    if not is_unspaced.any():
        return words, lead_positions[:0]
    splits = np.column_stack([lead_positions, lead_positions + sizes])[
        is_unspaced
    ].ravel()
    splits = splits[
        run_start_mask(splits)
        & ~is_whitespace(data[splits - 1])
        & ~is_whitespace(data[splits])
    ]
    splits = splits[
        ~np.isin(_decode_code_points_at(data, splits)[0], _TRAILING_CODE_POINTS)
    ]
    starts, ends = (
        np.sort(np.append(bounds, splits), kind="stable")
        for bounds in (words.starts, words.ends)
    )
    return (
        Words(starts, ends, np.searchsorted(starts, texts.offsets)),
        lead_positions[np.isin(code_points, _UNICODE_TERMINATORS)],
    )


def _decode_code_points_at(
    data: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point (-1 if truncated) and byte length of the UTF-8 sequence at each position."""
    lead_bytes = data[positions].astype(np.int32)
    sizes = np.searchsorted([0, 0xC0, 0xE0, 0xF0], lead_bytes, "right")
    code_points = lead_bytes & (0xFF >> sizes)
    is_truncated = np.zeros(len(positions), bool)
    for offset in (1, 2, 3):
        byte = data.take(positions + offset, mode="clip")
        in_sequence = offset < sizes
        code_points = np.where(in_sequence, code_points << 6 | byte & 0x3F, code_points)
        is_truncated |= in_sequence & (byte >> 6 != 2)
    return np.where(is_truncated, -1, code_points), sizes


def _find_sentence_bounds(
    texts: Texts, words: Words, terminator_positions: np.ndarray
) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = texts.data[words.ends - 1]
    second_last_byte = texts.data[words.ends - 2]
    is_boundary = np.append(
        True,
        _IS_TERMINATOR[last_byte]
        | (_IS_CLOSING_PUNCTUATION[last_byte] & _IS_TERMINATOR[second_last_byte]),
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_boundary[np.searchsorted(words.starts, terminator_positions, "right")] = True
    return np.flatnonzero(is_boundary)


def _hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Combine each non-empty range of hashes into one order-sensitive hash."""
    sizes = ends - starts
    terms = mix(
        hashes[concat_ranges(starts, sizes)]
        + concat_ranges(1, sizes).astype(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(terms, sizes_to_offsets(sizes)[:-1])


def _compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash per window of ``width`` hashes. Prefix sums make the cost independent of width."""
    prefix_sums = np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)))
    window_sums = prefix_sums[width - 1 :] - np.append(
        np.uint64(0), prefix_sums[:-width]
    )
    return mix(
        window_sums * np.cumprod(np.full(len(window_sums), _GOLDEN_RATIO_64_INVERSE))
    )
