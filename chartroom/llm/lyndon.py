"""Find the runs (maximal repetitions) in a sequence using Lyndon arrays.

A Lyndon word is lexicographically smaller than all its other rotations, so each period of a run contains the start of
exactly one, its *Lyndon root*. Under one of the two alphabet orderings, the root is also the longest Lyndon word at that
position (Bannai et al., "The 'Runs' Theorem", 2017). Extending these words in both directions finds each run once.
"""

from array import array

import numpy as np

from chartroom.llm.arrays import sizes_to_offsets

_SYMBOLS_PER_COMPARISON = 1 << 18


def compute_lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, and a group id shared by identical words.

    Implements phase one of Baier, "Linear-time Suffix Sorting" (2016). Positions are grouped by *context*, initially
    one symbol. Groups are processed in descending order, at which point their contexts are final. Each context is
    appended to the one that ends just before it, whose position moves to a new group directly above its old one.
    ``ranks`` holds the zero-based rank of each symbol.
    """
    size = len(ranks)
    sorted_positions = np.argsort(ranks, kind="stable")
    offsets = sizes_to_offsets(np.bincount(ranks)).tolist()
    # The extra slot is a sentinel at position -1 for contexts with no predecessor.
    lengths = array("q", [1]) * (size + 1)
    predecessors = array("q", range(-1, size))
    group_ids = array("q", np.append(ranks, -1).astype(np.int64).tobytes())
    n_groups = len(offsets) - 1
    # ``subgroups`` maps a pending group to the groups split from it, highest first. They are processed before it.
    stack = list(range(n_groups))
    members = {}
    subgroups = {}
    while stack:
        if stack[-1] in subgroups:
            stack.extend(reversed(subgroups.pop(stack[-1])))
            continue
        group, updated_lengths = stack.pop(), {}
        for position in (
            members.pop(group, None)
            or sorted_positions[offsets[group] : offsets[group + 1]].tolist()
        ):
            if group_ids[position] == group:
                parent = predecessors[position + lengths[position]] = predecessors[
                    position
                ]
                lengths[parent] = updated_lengths[parent] = (
                    lengths[parent] + lengths[position]
                )
        updated_lengths.pop(-1, None)
        splits = {}
        for parent, length in updated_lengths.items():
            splits.setdefault((length, group_ids[parent]), []).append(parent)
        for (_, old_group), parents in sorted(splits.items(), reverse=True):
            for parent in parents:
                group_ids[parent] = n_groups
            members[n_groups] = parents
            subgroups.setdefault(old_group, []).append(n_groups)
            n_groups += 1
    return (
        np.frombuffer(lengths, np.int64)[:-1],
        np.frombuffer(group_ids, np.int64)[:-1],
    )


def find_runs(symbols: np.ndarray, min_exponent: int) -> np.ndarray:
    """Return all runs of at least ``min_exponent`` periods, unordered, as three rows: starts, lengths and periods.

    ``symbols`` must be numbered from 0, and the first and last must each be a unique sentinel.
    """
    runs = np.hstack(
        [
            _find_runs_for_ordering(ranks, min_exponent)
            for ranks in (symbols, symbols.max() - symbols)
        ]
    )
    _, lengths, periods = runs
    return runs[:, lengths >= min_exponent * periods]


def _find_runs_for_ordering(ranks: np.ndarray, min_exponent: int) -> np.ndarray:
    """Find candidate runs by extending the first word in each sufficiently long chain of identical Lyndon words."""
    lengths, group_ids = compute_lyndon_groups(ranks)
    next_starts = np.minimum(np.arange(len(ranks)) + lengths, len(ranks) - 1)
    matches_next = group_ids[next_starts] == group_ids
    is_first = next_starts < len(ranks) - 1
    is_first[0] = is_first[next_starts[matches_next]] = False
    roots = cursors = np.flatnonzero(is_first)
    # A run of k periods contains at least k - 1 complete roots.
    for _ in range(min_exponent - 2):
        roots = roots[matches_next[cursors]]
        cursors = next_starts[cursors[matches_next[cursors]]]
    periods = lengths[roots]
    left_extension = _longest_common_extension(
        ranks, roots - 1, roots + periods - 1, -1
    )
    right_extension = _longest_common_extension(ranks, roots, roots + periods, 1)
    return np.stack(
        [roots - left_extension, left_extension + periods + right_extension, periods]
    )


def _longest_common_extension(
    symbols: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length for each pair of positions, using a vectorized galloping search."""
    match_lengths, pending, width = (
        np.zeros(len(starts_a), np.int64),
        np.arange(len(starts_a)),
        1,
    )
    while len(pending):
        offsets = direction * (match_lengths[pending, None] + np.arange(width))
        window_a, window_b = (
            symbols.take(starts[pending, None] + offsets, mode="clip")
            for starts in (starts_a, starts_b)
        )
        mismatches = window_a != window_b
        has_mismatch = mismatches.any(axis=1)
        match_lengths[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        pending = pending[~has_mismatch]
        width = min(2 * width, 1 + _SYMBOLS_PER_COMPARISON // (len(pending) + 1))
    return match_lengths
