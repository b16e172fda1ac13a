"""NumPy and Arrow helpers for processing data within a single Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The SplitMix64 increment and multipliers, all odd.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(keys)), len(keys))


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view whose element ``i`` starts at byte offset ``i``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of at most ``max_rows`` rows without splitting a group.

    A group larger than ``max_rows`` gets its own batch.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
            yield from _split_batch_by_group(
                pa.concat_batches([*buffer, batch[:last_group_start]]), key, max_rows
            )
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield from _split_batch_by_group(pa.concat_batches(buffer), key, max_rows)


def _split_batch_by_group(
    batch: pa.RecordBatch, key: str, max_rows: int
) -> Iterator[pa.RecordBatch]:
    bounds = group_bounds(batch[key].to_numpy())
    for group_slice in slice_by_size(np.diff(bounds), max_rows):
        yield batch[bounds[group_slice.start] : bounds[group_slice.stop]]
