"""Suffix array over the word IDs of a single corpus shard."""

from __future__ import annotations

import numpy as np

from tagloom.llm.sorting import is_run_start, runs, stable_argsort


class SuffixArray:
    """Sorted suffixes of `symbols`: small non-negative integers that end in a sentinel larger than all the others."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.starts = sort_suffixes(symbols)
        self._buckets = np.append(0, np.cumsum(np.bincount(symbols)))

    def ranges(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes prefixed by each query text[start:start + length].

        The first symbol is resolved by bucket lookup. A vectorised binary search then advances all queries one symbol
        at a time, dropping those whose range is empty. Adjacent queries with a common prefix share one search.
        """
        low = self._buckets.take(text.take(starts))
        high = self._buckets[1:].take(text.take(starts))
        active = np.flatnonzero((low < high) & (lengths > 1))
        depth = 1
        while active.size:
            targets = text.take(starts.take(active) + depth)
            run_starts, run_lengths = runs(low.take(active), targets)
            targets = targets.take(run_starts)
            run_starts = active.take(run_starts)
            first = self._first_at_least(
                targets, depth, low.take(run_starts), high.take(run_starts)
            )
            is_match = (
                self.symbols[depth:].take(self.starts.take(first), mode="clip")
                == targets
            )
            end = self._first_at_least(
                targets + 1,
                depth,
                first,
                np.where(is_match, high.take(run_starts), first),
            )
            low[active], high[active] = np.repeat(first, run_lengths), np.repeat(
                end, run_lengths
            )
            depth += 1
            active = active.compress(
                np.repeat(first < end, run_lengths) & (depth < lengths.take(active))
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each target in [low, high), comparing the symbols at offset `depth`.

        Ranges are sorted widest first, so the searches that need a given step size always form a prefix.
        """
        n_steps = np.frexp(high - low)[1]
        order = stable_argsort(n_steps.max() - n_steps)
        targets = targets.take(order)
        low = low.take(order)
        high = high.take(order)
        symbols = self.symbols[depth:]
        for power, n in zip(
            range(n_steps.max() - 1, -1, -1), np.cumsum(np.bincount(n_steps)[::-1])
        ):
            probe = np.minimum(low[:n] + 2**power, high[:n])
            low[:n] += (probe - low[:n]) * (
                symbols.take(self.starts.take(probe - 1)) < targets[:n]
            )
        lower_bounds = np.empty_like(low)
        lower_bounds[order] = low
        return lower_bounds


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied groups (Larsson and Sadakane, 2007)."""
    n = len(symbols)
    order = np.arange(n, dtype=np.int32)
    rank = np.empty(n, np.int32)
    tied, keys, depth = order.copy(), symbols, 1
    while tied.size:
        permutation = stable_argsort(keys)
        suffixes = order.take(tied).take(permutation)
        is_group_start = is_run_start(keys.take(permutation))
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied.take(still_tied)
        keys = np.cumsum(is_group_start.take(still_tied)) * n + rank.take(
            suffixes.take(still_tied) + depth
        )
        depth *= 2
    return order
