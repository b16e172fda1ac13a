"""Blockwise suffix sorting with a difference cover, for the text within a single task.

This follows Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). The suffixes at
the positions of a difference cover are ranked first. Any two positions can be shifted into that sample
by the same small offset, so a tie of any length is then resolved by looking up two ranks. All other suffixes
are range-partitioned into buckets by splitters, and only one bucket is sorted and held in memory at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np

from chartroom.llm.arrays import (
    run_start_mask,
    group_bounds,
    concat_ranges,
    sliding_byte_view,
)

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 7
COVER = (0, 1, 3)
MIN_DEPTH = 8
MAX_SECTIONS = 1 << 16
SUFFIXES_PER_BUCKET = 1 << 17

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SHIFTS = np.array(
    [
        [
            np.argmax(np.roll(_IN_COVER, -a) & np.roll(_IN_COVER, -b))
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)
_HEAD_BYTES = PERIOD - 1
_PAIRS_PER_COMPARISON = 1 << 13

Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixSorter:
    """Sorts selected suffixes of ``data`` by section, then by their first ``depth`` bytes.

    Suffixes are given as runs: run ``i`` has ``counts[i]`` consecutive suffixes starting at ``starts[i]`` and
    belongs to ``sections[i]``, which must be less than ``MAX_SECTIONS``. Every suffix must have at least
    ``depth`` bytes, and the bytes of different runs must not overlap.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        sections: np.ndarray,
        depth: int,
    ):
        self._depth = depth
        self._octets = sliding_byte_view(data, ">u8")
        self._sample_strings = sliding_byte_view(data, f"V{depth - _HEAD_BYTES}")
        self._ranks = np.zeros(len(data), np.int32)
        self._rank_sample(starts, counts + _HEAD_BYTES, sections.astype(np.uint16))
        self._positions = concat_ranges(starts, counts).astype(np.int32)
        self._sections = np.repeat(sections.astype(np.uint16), counts)

    def sorted_buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array by bucket, as positions and a mask of suffixes that differ from the previous one.

        Suffixes with the same first ``depth`` bytes in a section share a bucket, in no particular order.
        """
        return self._sort(
            self._positions, self._sections, _HEAD_BYTES, self._compare_by_cover
        )

    def _rank_sample(
        self, starts: np.ndarray, counts: np.ndarray, sections: np.ndarray
    ) -> None:
        positions = concat_ranges(starts, counts).astype(np.int32)
        is_sampled = _IN_COVER[positions % PERIOD]
        rank = 0
        sample = positions[is_sampled], np.repeat(sections, counts)[is_sampled]
        prefix_bytes = min(_HEAD_BYTES, self._sample_strings.itemsize)
        for sorted_positions, is_group_start in self._sort(
            *sample, prefix_bytes, self._compare_bytes
        ):
            self._ranks[sorted_positions] = rank + np.cumsum(is_group_start)
            rank = self._ranks[sorted_positions[-1]]

    def _sort(
        self,
        positions: np.ndarray,
        sections: np.ndarray,
        prefix_bytes: int,
        compare: Comparison,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = self._octets[positions] >> 8 * (8 - prefix_bytes)
        keys |= sections.astype(np.uint64) << 8 * _HEAD_BYTES
        stride = SUFFIXES_PER_BUCKET // 64
        splitters = np.sort(keys[::61])[stride::stride]
        buckets = np.searchsorted(splitters, keys).astype(np.int32)
        for bucket in range(len(splitters) + 1):
            indices = np.flatnonzero(buckets == bucket)
            if len(indices):
                indices = indices[np.argsort(keys[indices])]
                yield _sort_ties(
                    positions[indices].astype(np.int64),
                    run_start_mask(keys[indices]),
                    compare,
                )

    def _compare_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare sampled suffixes byte by byte, up to the length needed for difference cover lookups."""
        signs = np.empty(len(left), np.int8)
        for start in range(0, len(left), _PAIRS_PER_COMPARISON):
            chunk = slice(start, start + _PAIRS_PER_COMPARISON)
            left_bytes, right_bytes = (
                self._sample_strings[side[chunk]][:, None].view(np.uint8)
                for side in (left, right)
            )
            first_mismatch = np.arange(len(left_bytes)), (
                left_bytes != right_bytes
            ).argmax(axis=1)
            signs[chunk] = _compare_elementwise(
                left_bytes[first_mismatch], right_bytes[first_mismatch]
            )
        return signs

    def _compare_by_cover(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal prefixes by sample rank, then by trailing bytes the rank may not cover."""
        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        tail_offset = self._depth - 8
        rank_signs = _compare_elementwise(
            self._ranks[left + shift], self._ranks[right + shift]
        )
        return np.where(
            rank_signs,
            rank_signs,
            _compare_elementwise(
                self._octets[left + tail_offset], self._octets[right + tail_offset]
            ),
        )


def _sort_ties(
    positions: np.ndarray, is_group_start: np.ndarray, compare: Comparison
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all groups of tied suffixes with a vectorized three-way quicksort, pivoting on each middle element."""
    tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
    while len(tied):
        tied_positions = positions[tied]
        group_ids = np.cumsum(is_group_start[tied]) - 1
        bounds = group_bounds(group_ids)
        signs = compare(
            tied_positions, tied_positions[(bounds[:-1] + bounds[1:]) // 2][group_ids]
        )
        partition_ids = 3 * group_ids + signs
        order = np.argsort(partition_ids, kind="stable")
        is_partition_start = run_start_mask(partition_ids[order])
        positions[tied], is_group_start[tied] = (
            tied_positions[order],
            is_partition_start,
        )
        tied = tied[
            (signs[order] != 0)
            & ~(is_partition_start & np.append(is_partition_start[1:], True))
        ]
    return positions, is_group_start


def _compare_elementwise(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left > right).view(np.int8) - (left < right).view(np.int8)
