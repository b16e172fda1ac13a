"""Encode words and lines as integer IDs by exact byte equality, so hash collisions cannot affect results."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartroom.llm.texts import Words


def extract_word_bytes(data: np.ndarray, words: Words) -> pa.BinaryArray:
    """Return the bytes of each word as an Arrow binary array."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(data)).astype(
        np.int32
    )
    words_and_gaps = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer IDs, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def get_text_indices(words: Words) -> np.ndarray:
    """Return the index of the text containing each word."""
    return np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))


def factorize_words_per_text(data: np.ndarray, words: Words) -> np.ndarray:
    """Encode words as integer IDs, with one ID per distinct (text, word) pair."""
    return factorize(
        factorize(extract_word_bytes(data, words)) * len(words.offsets)
        + get_text_indices(words)
    )


def count_ngrams(word_ids: np.ndarray, text_indices: np.ndarray, n: int) -> np.ndarray:
    """Count how often the n-gram starting at each word occurs in its text, or 0 if fewer than ``n`` words remain.

    ``word_ids`` must come from :func:`factorize_words_per_text`.
    """
    starts = np.flatnonzero(
        text_indices[n - 1 :] == text_indices[: max(len(text_indices) - n + 1, 0)]
    )
    ngram_ids = word_ids[starts]
    counts = np.zeros(len(word_ids), np.int64)
    for offset in range(1, n):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
    counts[starts] = np.bincount(ngram_ids)[ngram_ids]
    return counts


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
