"""Vectorized byte-level operations on text columns."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chartroom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    slice_by_size,
    sliding_byte_view,
)

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts:
    """Texts concatenated into a UTF-8 ``data`` buffer, each followed by a line feed. Nulls are treated as empty.

    Text ``i`` starts at ``offsets[i]``.
    """

    def __init__(self, column: pa.Array):
        joined = pc.binary_join_element_wise(
            pc.fill_null(column.cast(pa.binary()), b""), b"", b"\n"
        )
        self.offsets = np.frombuffer(
            joined.buffers()[1], np.int32, len(column) + 1
        ).astype(np.int64)
        self.data = np.frombuffer(joined.buffers()[2], np.uint8, self.offsets[-1])

    def lower_ascii(self) -> np.ndarray:
        return self.data + (self.data - ord("A") < 26) * np.uint8(32)

    def words(self, in_word: np.ndarray | None = None) -> Words:
        """Return the maximal runs of ``in_word`` bytes, splitting on ASCII whitespace by default."""
        if in_word is None:
            in_word = ~is_whitespace(self.data)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
    windows = sliding_byte_view(data, "<u8")
    lengths = ends - starts
    hashes = (
        mix(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_ranges = np.flatnonzero(lengths > 8)
    if len(long_ranges):
        counts = (lengths[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, counts)
        offsets = 8 * concat_ranges(1, counts)
        tail_blocks = (
            windows[starts[range_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_indices] - offsets, 8)]
        )
        hashes[long_ranges] += np.add.reduceat(
            mix(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(counts)[:-1],
        )
    return hashes


def iter_text_chunks(
    column: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that each cover about ``target_bytes`` bytes of text, or a single longer text."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(column), 0).to_numpy() + 1, target_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of whole texts."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_text_chunks(batch):
                yield func(batch[chunk])
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return arrow_udf(apply_to_chunks, result_type).asNondeterministic()(text)
