"""In-memory sorting and lookup of integer keys within a single task."""

from __future__ import annotations

import numpy as np


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys.

    When they fit, each key and its index are packed into one int64, which is much faster to sort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    mask = np.zeros(len(columns[0]), np.bool_)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(is_run_start(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


class HashIndex:
    """Index over sorted 64-bit hashes, bucketed by their high bits. A lookup takes about two reads."""

    def __init__(self, hashes: np.ndarray):
        n_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - n_bits)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2**n_bits
        )
        self._firsts = (np.cumsum(bucket_sizes) - bucket_sizes).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def positions(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or -1 if it is not found."""
        indices = self._firsts.take((queries >> self._shift).view(np.int64)).astype(
            np.int64
        )
        candidates = self._hashes.take(indices)
        pending = np.flatnonzero(candidates < queries)
        while pending.size:
            indices[pending] += 1
            candidates[pending] = self._hashes.take(indices[pending])
            pending = pending[candidates[pending] < queries[pending]]
        return np.where(
            (candidates == queries) & (indices < len(self._hashes) - 1), indices, -1
        )
