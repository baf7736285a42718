"""Build suffix and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs across shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from glomera.llm.arrays import find_run_boundaries

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1
_INITIAL_SORT_DEPTH = 4
_LANE_POSITIONS = 256
_COMPARISON_BATCH_BYTES = 2**22


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions in sorted order, which is exact for the first ``depth`` bytes.

    Uses Larsson and Sadakane's prefix doubling (2007): each pass sorts the tied groups by the rank of the suffix
    that starts where the sorted prefix ends, doubling the prefix length. Fully sorted groups are skipped.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(_INITIAL_SORT_DEPTH, np.int64)]
    )
    keys = np.zeros(len(text), np.int64)
    for offset in range(_INITIAL_SORT_DEPTH):
        keys = keys << 9 | symbols[offset : offset + len(text)]
    suffix_array = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + depth, np.int32)
    slots = suffixes = np.arange(len(text))
    sorted_depth = _INITIAL_SORT_DEPTH
    while True:
        # Later passes split few groups, and merge sort handles nearly sorted keys in about linear time.
        keys = np.sort(
            keys << _POSITION_BITS | suffixes,
            kind="stable" if sorted_depth > 16 else None,
        )
        suffix_array[slots] = suffixes = keys & MAX_SHARD_BYTES
        keys >>= _POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        if sorted_depth >= depth or not len(tied):
            return suffix_array
        rank[suffixes] = new_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start[:-1]
        )
        step = min(sorted_depth, depth - sorted_depth)
        slots, suffixes = slots[tied], suffixes[tied]
        keys = new_ranks[tied] << _POSITION_BITS | rank[step:][suffixes]
        sorted_depth += step


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in ``suffix_array``, capped at ``limit``.

    Uses the algorithm of Kasai et al. (2001): in text order, each comparison resumes from the previous match length
    minus one. To vectorize it, the text is split into lanes that advance in lockstep, comparing eight bytes at a time.
    """
    size = len(text)
    rank = np.full(size + 2, -1, np.int32)
    previous = np.full(size, size, np.int32)
    rank[suffix_array], previous[suffix_array[1:]] = np.arange(size), suffix_array[:-1]
    # Resuming requires the next two suffixes to keep their relative order, which ties at the limit can violate.
    can_resume = rank[1:][previous] < rank[1:-1]
    words = _words(text, "<")
    lcp = np.zeros(size, np.int32)
    position = np.arange(0, size, _LANE_POSITIONS + 1)
    lane_end = np.minimum(position + _LANE_POSITIONS + 1, size)
    matched = np.zeros(len(position), np.int64)
    while len(position):
        predecessor = previous[position]
        diff_bits = words[position + matched] ^ words[predecessor + matched]
        max_length = np.minimum(size - np.maximum(position, predecessor), limit)
        matched = np.minimum(
            matched + (np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3),
            max_length,
        )
        lcp[position] = matched
        done = (diff_bits != 0) | (matched == max_length)
        matched = np.where(
            done, np.maximum(matched - 1, 0) * can_resume[position], matched
        )
        position = position + done
        if not (active := position < lane_end).all():
            position = position[active]
            lane_end = lane_end[active]
            matched = matched[active]
    return lcp[suffix_array]


def find_duplicates_across_runs(
    text: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    runs: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the ``width``-byte strings at ``starts`` that also occur in another run of their group.

    The input must be ordered by group, then by run, with runs numbered from 0 in each group. Each run must be
    sorted and free of duplicates. Adjacent runs are merged pairwise, by binary searching the first for each string
    of the second, until one run per group remains.
    """
    is_duplicate = np.zeros(len(starts), bool)
    string_ids = np.arange(len(starts))
    prefixes = _words(text, ">")[starts]
    windows = sliding_window_view(text, width)
    while runs.any():
        bounds = find_run_boundaries(groups * (runs.max() + 1) + runs)
        needles = np.flatnonzero(runs % 2)
        needle_runs = np.searchsorted(bounds, needles, side="right") - 1
        low = bounds[needle_runs - 1]
        high = bounds[needle_runs]
        merge_keys = 2 * np.arange(len(string_ids)) + 1
        pending = needles
        while len(pending):
            middle = (low + high) // 2
            needle_ids = string_ids[pending]
            probe_ids = string_ids[middle]
            sign = (prefixes[needle_ids] > prefixes[probe_ids]).astype(np.int8) - (
                prefixes[needle_ids] < prefixes[probe_ids]
            )
            tied = np.flatnonzero(sign == 0)
            sign[tied] = _compare_windows(
                windows, starts[needle_ids[tied]], starts[probe_ids[tied]]
            )
            is_duplicate[needle_ids[sign == 0]] = is_duplicate[probe_ids[sign == 0]] = (
                True
            )
            low = np.where(sign > 0, middle + 1, low)
            high = np.where(sign < 0, middle, high)
            merge_keys[pending] = np.where(sign == 0, -1, 2 * low)
            active = (sign != 0) & (low < high)
            pending = pending[active]
            low = low[active]
            high = high[active]
        needs_merge = np.isin(groups, groups[runs > 1], kind="table")
        remaining = np.flatnonzero(needs_merge & (merge_keys >= 0))
        merged = remaining[np.argsort(merge_keys[remaining], kind="stable")]
        string_ids = string_ids[merged]
        groups = groups[merged]
        runs = runs[merged] // 2
    return is_duplicate


def _words(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the zero-padded 64-bit word at every byte offset, including ``len(text)``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, f"{byte_order}u8", padded, strides=1).astype(
        np.uint64
    )


def _compare_windows(
    windows: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    signs = np.empty(len(left_starts), np.int8)
    batch_size = _COMPARISON_BATCH_BYTES // windows.shape[1] + 1
    for start in range(0, len(left_starts), batch_size):
        left = windows[left_starts[start : start + batch_size]]
        right = windows[right_starts[start : start + batch_size]]
        first_mismatch = np.arange(len(left)), (left != right).argmax(axis=1)
        signs[start : start + batch_size] = np.sign(
            left[first_mismatch].astype(np.int16) - right[first_mismatch]
        )
    return signs
