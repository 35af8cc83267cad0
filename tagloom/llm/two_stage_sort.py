"""Byte-level suffix array by two-stage sorting (Itoh and Tanaka, 1999), with its longest common prefix (LCP) array.

The text is a concatenation of non-empty, null-terminated strings. Each suffix stops at the end of its string, and equal
suffixes are ordered by position.
"""

from __future__ import annotations

import numpy as np

from tagloom.llm.sorting import is_run_start, runs, stable_argsort
from tagloom.llm.words import uint64_windows


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array. Only S-type suffixes (those smaller than their successor) are compared directly."""
    return _induced_sort(
        text,
        _radix_sort_suffixes(text, np.flatnonzero(is_smaller_than_successor(text))),
    )


def common_prefix_lengths(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes between each suffix in `order` and the next, excluding the null terminator."""
    windows = uint64_windows(text, "<").copy()
    limits = _remaining_bytes(text).take(order[:-1])

    def count_equal(xor: np.ndarray) -> np.ndarray:
        return np.bitwise_count(~xor & (xor - np.uint64(1))) >> 3

    prefixes = windows.take(order)
    lengths = count_equal(prefixes[:-1] ^ prefixes[1:]).astype(np.int64)
    depth = 8
    active = np.flatnonzero((lengths == depth) & (limits > depth))
    while active.size:
        lengths[active] += count_equal(
            windows.take(order[active] + depth)
            ^ windows.take(order[active + 1] + depth)
        )
        depth += 8
        active = active.compress((lengths[active] == depth) & (limits[active] > depth))
    return np.minimum(lengths, limits)


def is_smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal bytes, every suffix has the type of the last one."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    repeats = np.flatnonzero(text[:-1] == text[1:])
    run_starts, run_lengths = runs(repeats - np.arange(len(repeats)))
    is_s_type[repeats] = np.repeat(
        is_s_type[repeats[run_starts] + run_lengths], run_lengths
    )
    return is_s_type


def _remaining_bytes(text: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(text == 0)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))


def _radix_sort_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort suffixes by MSD radix sort, refining tied groups a few bytes at a time until their strings end."""
    windows = uint64_windows(text, ">").astype(np.uint64)
    n_remaining = _remaining_bytes(text)
    tied = np.arange(len(starts))
    groups = np.zeros(len(starts), np.uint64)
    depth = 0
    while tied.size:
        # Use as many bytes as fit in one integer alongside the group ID and the index.
        width = max(
            1, (63 - len(tied).bit_length() - int(groups[-1]).bit_length()) // 8
        )
        pos = starts.take(tied) + depth
        pad_bits = (8 * np.maximum(width - n_remaining.take(pos), 0)).view(np.uint64)
        keys = (
            groups << np.uint64(8 * width)
            | windows.take(pos) >> np.uint64(64 - 8 * width) >> pad_bits << pad_bits
        )
        order = stable_argsort(keys)
        starts[tied], keys = pos.take(order) - depth, keys.take(order)
        is_start = is_run_start(keys)
        unsorted = np.flatnonzero(
            ~(is_start & np.append(is_start[1:], True)) & (keys.astype(np.uint8) != 0)
        )
        tied = tied.take(unsorted)
        groups = np.cumsum(is_start.take(unsorted), dtype=np.uint64)
        depth = depth + width
    return starts


def _induced_sort(text: np.ndarray, s_suffixes: np.ndarray) -> np.ndarray:
    """Induce the full suffix order from the sorted S-type suffixes.

    Each byte's bucket is filled from the left by scanning the suffixes sorted so far for those preceded by that byte.
    The bucket's `s_suffixes` are appended last.
    """
    order, preceding, n_sorted = (
        np.empty(len(text), np.int64),
        np.empty(len(text), np.uint8),
        0,
    )

    def append_suffixes(starts: np.ndarray) -> int:
        order[n_sorted : n_sorted + len(starts)] = starts
        preceding[n_sorted : n_sorted + len(starts)] = text.take(starts - 1)
        return n_sorted + len(starts)

    bounds = np.searchsorted(text.take(s_suffixes), np.arange(257))
    for byte in np.flatnonzero(np.bincount(text)).tolist():
        n_scanned = 0
        while n_scanned < n_sorted:
            successors = order[n_scanned:n_sorted].compress(
                preceding[n_scanned:n_sorted] == byte
            )
            n_scanned, n_sorted = n_sorted, append_suffixes(successors - 1)
        n_sorted = append_suffixes(s_suffixes[bounds[byte] : bounds[byte + 1]])
    return order
