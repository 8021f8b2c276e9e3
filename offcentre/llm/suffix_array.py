"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of the text within a single task.

Suffixes are sorted only by their first ``depth`` bytes, which is enough to find repeats of that length.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offcentre.llm.arrays import changes, spans_to_mask, find_runs

# Number of suffixes whose prefixes are compared per batch.
_COMPARE_BATCH_ROWS = 4096


def suffix_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of ``data`` that start in the given spans. Each must be at least ``depth`` bytes long."""
    # Append an ascending sentinel pair so that every run of L-type suffixes ends at an S-type suffix.
    data = np.concatenate(
        [data, np.array([0, 1], np.uint8), np.zeros(depth + 8, np.uint8)]
    )
    run_starts, run_lengths = find_runs(changes(data))
    run_values = data[run_starts]
    is_s_type = np.repeat(
        np.append(run_values[:-1] < run_values[1:], False), run_lengths
    )

    # An L-type suffix is induced from its successor, so extend each span to the next S-type suffix.
    last_positions = ends - 1
    while len(pending := np.flatnonzero(~is_s_type[last_positions])):
        last_positions[pending] += 1
    is_needed = spans_to_mask(starts, last_positions + 1, len(data))
    s_suffixes = _radix_sort_suffixes(
        data, np.flatnonzero(is_needed & is_s_type), depth
    )
    order = _induced_sort(data, s_suffixes, np.roll(is_needed & ~is_s_type, 1))
    return order[spans_to_mask(starts, ends, len(data))[order]]


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``; 0 for the first."""
    lengths = np.zeros(len(order), np.int64)
    prefixes = sliding_window_view(np.append(data, np.uint8(0)), depth + 1)
    for start in range(1, len(order), _COMPARE_BATCH_ROWS):
        rows = prefixes[order[start - 1 : start + _COMPARE_BATCH_ROWS]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lengths[start : start + _COMPARE_BATCH_ROWS] = mismatches.argmax(axis=1)
    return lengths


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """MSD radix sort the suffixes eight bytes per pass, re-sorting only groups that differ in those bytes."""
    uint64_blocks = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in range(0, depth, 8):
        blocks = uint64_blocks[offset:][suffixes]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[group_ids[changes(blocks) & ~is_group_start]] = True
        rows = np.flatnonzero(needs_sort[group_ids])
        rows_by_block = rows[np.argsort(blocks[rows])]
        sorted_rows = rows_by_block[
            np.sort(group_ids[rows_by_block] << 32 | np.arange(len(rows))) & 0xFFFFFFFF
        ]
        suffixes[rows] = suffixes[sorted_rows]
        is_group_start[rows] |= changes(blocks[sorted_rows])
    return suffixes


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, follows_l_type: np.ndarray
) -> np.ndarray:
    """Induce the full order by scanning first-byte buckets and queueing each L-type predecessor in its own bucket."""
    bucket_starts = np.searchsorted(data[s_suffixes], np.arange(257))
    queues = [[] for _ in range(256)]
    order = [s_suffixes[:0]]

    def emit_and_induce(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        induced = suffixes[follows_l_type[suffixes]] - 1
        induced = induced[np.argsort(data[induced], kind="stable")]
        starts, lengths = find_runs(changes(data[induced]))
        for byte, start, length in zip(
            data[induced[starts]].tolist(),
            starts.tolist(),
            lengths.tolist(),
            strict=True,
        ):
            queues[byte].append(induced[start : start + length])

    for byte in range(256):
        while queues[byte]:
            l_suffixes, queues[byte] = np.concatenate(queues[byte]), []
            emit_and_induce(l_suffixes)
        if bucket_starts[byte] < bucket_starts[byte + 1]:
            emit_and_induce(s_suffixes[bucket_starts[byte] : bucket_starts[byte + 1]])
    return np.concatenate(order)
