"""Detect and collapse periodic runs (consecutively repeated word sequences) in text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    expr,
    format_string,
    get,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from chartroom.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from chartroom.llm.lyndon import find_runs
from chartroom.llm.rows import with_fields
from chartroom.llm.texts import Texts, Words, map_texts
from chartroom.llm.words import (
    ranges_to_mask,
    factorize,
    factorize_words_per_text,
    get_text_indices,
    extract_word_bytes,
    count_ngrams,
)

_RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def collapse_runs(
    docs: DataFrame, *, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Add ``runs`` (all periodic runs in ``text``) and ``collapsed`` (the text with each run cut to its first period).

    Words are split on ASCII whitespace, indexed from 0 and compared bytewise. A run is a maximal periodic span of at
    least ``min_words`` words and at least ``min_exponent`` times its smallest ``period``. All runs are returned,
    including nested and overlapping ones, sorted by ``start`` and then period. A word and its preceding whitespace are
    removed if it falls in any run after that run's first period. All other formatting is preserved.

    Period length is unbounded, no shuffle is needed, and memory is linear in the longest text. Null text is treated as
    empty. Rows with null ids and duplicate rows are processed normally. Empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    def collapse_batch(column: pa.Array) -> pa.Array:
        texts = Texts(column)
        words = texts.words()
        text_indices = get_text_indices(words)
        starts, lengths, periods = _find_word_runs(
            factorize_words_per_text(texts.data, words),
            text_indices,
            min_words,
            min_exponent,
        )
        runs = struct_array(
            start=starts - words.offsets[text_indices[starts]],
            length=lengths,
            period=periods,
        )
        return struct_array(
            runs=list_array(np.searchsorted(starts, words.offsets), runs),
            collapsed=_remove_byte_ranges(
                texts,
                words.ends[starts + periods - 1],
                words.ends[starts + lengths - 1],
            ),
        )

    return with_fields(docs, map_texts(collapse_batch, _RESULT_TYPE, "text"))


def summarise_runs(collapsed_df: DataFrame) -> DataFrame:
    """Summarise each row of :func:`collapse_runs` output, for reporting or comparing corpus versions.

    Returns ``doc_id`` and ``n_runs``. ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run with
    the highest exponent (the first on a tie), and are null if there are no runs. ``runs_sha256`` hashes one
    ``start,length,period`` line per run, and ``collapsed_sha256`` hashes the remaining words joined by single spaces.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = trim(regexp_replace("collapsed", r"[\x09-\x0D]\s*+| \s++", " "))
    return collapsed_df.select(
        "doc_id",
        "runs",
        "collapsed",
        aggregate("runs", get("runs", 0), max_by_exponent).alias("best"),
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _find_word_runs(
    word_ids: np.ndarray, text_indices: np.ndarray, min_words: int, min_exponent: int
) -> np.ndarray:
    """Return the starts, lengths and periods of a batch's word runs as three rows, sorted by start and then period.

    In a run of k periods, every bigram occurs at least k - 1 times, so texts can be split at less frequent bigrams
    without losing any runs. Segments that are still long enough are concatenated, with a unique sentinel symbol
    at each boundary.
    """
    is_frequent_bigram = count_ngrams(word_ids, text_indices, 2) >= min_exponent - 1
    ends = np.flatnonzero(~is_frequent_bigram) + 1
    sizes = np.diff(ends, prepend=0)
    ends = ends[sizes >= min_words]
    sizes = sizes[sizes >= min_words]
    word_indices = concat_ranges(ends - sizes, sizes)
    boundaries = sizes_to_offsets(sizes)
    symbols = factorize(
        np.insert(word_ids[word_indices], boundaries, -1 - np.arange(len(boundaries)))
    )

    runs = find_runs(symbols, min_exponent)
    starts, lengths, periods = runs[:, runs[1] >= min_words]
    return np.stack(
        [np.insert(word_indices, boundaries, -1)[starts], lengths, periods]
    )[:, np.lexsort((periods, starts))]


def _remove_byte_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the texts with the given byte ranges removed."""
    keep_mask = ~ranges_to_mask(len(texts.data), starts, ends)
    offsets = sizes_to_offsets(
        np.add.reduceat(keep_mask, texts.offsets[:-1], dtype=np.int64)
    )
    text_spans = Words(offsets[:-1], offsets[1:] - 1, np.arange(len(offsets)))
    return extract_word_bytes(texts.data[keep_mask], text_spans).view(pa.string())
