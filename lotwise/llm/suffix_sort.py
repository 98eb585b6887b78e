"""Task-local steps of suffix deduplication: anchor (minimizer) selection and radix sort."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotwise.llm.arrays import GOLDEN, sliding_uint64, concat_ranges, find_run_starts

_POSITION_BITS = 16
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_CHUNK_SIZE = 1 << (_POSITION_BITS - 1)
_MAX_RUN_LENGTH = 512

MAX_DEPTH = _CHUNK_SIZE


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    `recurs` is true if the anchor occurs more than once in a run, in which case the run may contain duplicate windows.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, gram_size: int
) -> Iterator[AnchorRuns]:
    """Assign every `depth`-byte window of every text to exactly one run.

    A window's anchor is its minimizer: the minimum hash of its `gram_size`-byte substrings. It depends only on the
    window's content, so equal windows have equal anchors, and adjacent windows usually share an anchor.
    """
    boundaries = np.sort(np.concatenate((offsets, offsets - depth + 1)))
    for chunk_start in range(0, len(data) - depth + 1, _CHUNK_SIZE):
        hashes = _hash_grams(
            data[chunk_start : chunk_start + _CHUNK_SIZE + depth - 1], gram_size
        )
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            depth - gram_size + 1,
        )
        lo, hi = np.searchsorted(
            boundaries, [chunk_start, chunk_start + len(minimizers)]
        )
        starts = np.union1d(
            find_run_starts(minimizers), boundaries[lo:hi] - chunk_start
        )
        window_counts = np.diff(starts, append=len(minimizers))
        rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + depth <= offsets[rows + 1]
        if in_bounds.any():
            starts, rows = starts[in_bounds], rows[in_bounds]
            anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
            yield _merge_short_runs(
                rows,
                chunk_start + starts - offsets[rows],
                window_counts[in_bounds],
                anchors,
            )


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes of `data` that share their first `depth` bytes with another suffix.

    Uses a most-significant-digit radix sort with 8-byte digits. Each pass sorts only the groups that the current
    digit splits, then drops singleton groups. The groups remaining at `depth` are the repeats.
    """
    digits = sliding_uint64(data).view(">u8").astype(np.uint64)
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, 8):
        digit = digits[offset:].take(suffixes)
        if depth - offset < 8:
            digit >>= 8 * (offset + 8 - depth)
        split_points = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if offset == 0 or len(split_points):
            order = _argsort_within_groups(
                np.cumsum(is_group_start), digit, split_points
            )
            digit = digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
            non_singletons = np.flatnonzero(
                ~(is_group_start & np.append(is_group_start[1:], True))
            )
            suffixes = suffixes[order[non_singletons]]
            is_group_start = is_group_start[non_singletons]
    return suffixes


def _argsort_within_groups(
    group_ids: np.ndarray, digit: np.ndarray, split_points: np.ndarray
) -> np.ndarray:
    """Return the permutation that sorts groups containing a split point by digit, leaving other groups in place."""
    needs_sort = np.zeros(group_ids[-1] + 1, bool)
    needs_sort[group_ids[split_points]] = True
    sort_indices = np.flatnonzero(needs_sort[group_ids])
    by_digit = sort_indices[np.argsort(digit[sort_indices])]
    order = np.arange(len(group_ids))
    order[sort_indices] = by_digit[
        np.sort(group_ids[by_digit] << 32 | np.arange(len(sort_indices))) & 0xFFFFFFFF
    ]
    return order


def _hash_grams(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the `gram_size`-byte substring at every offset, doubling the hashed length at each step."""
    hashed_length = min(gram_size, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - hashed_length + 1] << 8 * (8 - hashed_length)
    ) * GOLDEN
    hashes ^= hashes >> 32
    while hashed_length < gram_size:
        step = min(hashed_length, gram_size - hashed_length)
        hashes = (
            hashes[:-step] * (GOLDEN + np.uint64(2 * hashed_length)) + hashes[step:]
        )
        hashed_length += step
    return hashes * GOLDEN


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _merge_short_runs(
    rows: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, anchors: np.ndarray
) -> AnchorRuns:
    """Merge consecutive runs with the same anchor, which periodic text produces, into runs of bounded length."""
    group_starts = find_run_starts(rows, anchors)
    recurs = np.diff(group_starts, append=len(rows)) > 1
    window_counts = np.add.reduceat(window_counts, group_starts)
    run_counts = -(-window_counts // _MAX_RUN_LENGTH)
    group_ids = np.repeat(np.arange(len(group_starts)), run_counts)
    run_offsets = concat_ranges(np.zeros_like(run_counts), run_counts) * _MAX_RUN_LENGTH
    lengths = np.minimum(window_counts[group_ids] - run_offsets, _MAX_RUN_LENGTH)
    return AnchorRuns(
        rows[group_starts[group_ids]],
        starts[group_starts[group_ids]] + run_offsets,
        lengths,
        anchors[group_starts[group_ids]],
        recurs[group_ids],
    )
