"""A bidirectional FM-index (Lam et al., 2009) over the word ids of one shard.

A phrase is represented by two intervals: the sorted suffixes that start with it and the sorted prefixes that end with
it. The size of each is the phrase's occurrence count. The Burrows-Wheeler transform (BWT) gives the preceding words in
the first interval, and the BWT of the reversed text gives the following words in the second. All phrases of the same
length are extended in one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tagloom.llm.sorting import is_run_start, runs, stable_argsort
from tagloom.llm.suffix_array import sort_suffixes
from tagloom.llm.words import concatenated_ranges

BOUNDARY = 0
LEFT, RIGHT = 0, 1


class Phrases(NamedTuple):
    """A batch of phrases. `words[i]` holds each one's i-th word, and `firsts[side]` its interval start on that side."""

    words: list[np.ndarray]
    firsts: tuple[np.ndarray, np.ndarray]
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Phrases:
        return Phrases(
            [ids[rows] for ids in self.words],
            tuple(arr[rows] for arr in self.firsts),
            self.counts[rows],
        )


class BidirectionalIndex:
    """An index over sequences of positive word ids, each terminated by a `BOUNDARY` that phrases cannot cross."""

    def __init__(self, sequence: np.ndarray):
        self._word_counts = np.bincount(sequence)
        self._sides = _Transform(sequence), _Transform(np.roll(sequence[::-1], -1))

    def phrases(self, max_words: int) -> Iterator[Phrases]:
        """Yield the distinct phrases of each length from 1 to `max_words`, alternating left and right extension."""
        words = np.flatnonzero(self._word_counts[1:]) + 1
        starts = np.cumsum(self._word_counts)[words - 1]
        phrases = Phrases([words], (starts, starts), self._word_counts[words])
        yield phrases
        for step in range(max_words - 1):
            phrases = self.extended(phrases, (LEFT, RIGHT)[step % 2])
            yield phrases

    def extended(self, phrases: Phrases, side: int) -> Phrases:
        """Return all one-word extensions of `phrases` on `side` that occur in the text."""
        bwt, counts = self._sides[side], phrases.counts
        rows, parents = concatenated_ranges(phrases.firsts[side], counts), np.repeat(
            np.arange(len(counts)), counts
        )
        keys = parents * len(self._word_counts) + bwt.words.take(rows)
        order = stable_argsort(keys)
        run_starts, run_lengths = runs(keys.take(order))
        rows = rows.take(order.take(run_starts))
        valid = np.flatnonzero(bwt.words.take(rows) != BOUNDARY)
        rows, run_starts, parents = (
            rows[valid],
            run_starts[valid],
            parents.take(run_starts[valid]),
        )

        # The opposite interval is a subrange of the parent's, following the subranges of all smaller word ids.
        opposite_starts = (
            phrases.firsts[1 - side] - (np.cumsum(counts) - counts)
        ).take(parents) + run_starts
        starts = bwt.last_to_first.take(rows)
        new_words = bwt.words.take(rows)
        parent_words = [words.take(parents) for words in phrases.words]
        if side == LEFT:
            return Phrases(
                [new_words, *parent_words],
                (starts, opposite_starts),
                run_lengths[valid],
            )
        return Phrases(
            [*parent_words, new_words], (opposite_starts, starts), run_lengths[valid]
        )

    def locate(self, phrases: Phrases) -> np.ndarray:
        """Return the position in the sequence of one occurrence of each phrase."""
        return self._sides[LEFT].starts.take(phrases.firsts[LEFT])

    def sole_neighbours(self, phrases: Phrases, side: int) -> np.ndarray:
        """Return each phrase's adjacent word on `side` if all its occurrences share it, otherwise `BOUNDARY`."""
        bwt = self._sides[side]
        starts = phrases.firsts[side]
        is_single_run = bwt.run_numbers.take(starts) == bwt.run_numbers.take(
            starts + phrases.counts - 1
        )
        return np.where(is_single_run, bwt.words.take(starts), BOUNDARY)


class _Transform:
    """A Burrows-Wheeler transform (`words`) with its suffix array, LF mapping and per-row run numbers."""

    def __init__(self, sequence: np.ndarray):
        # Give each boundary a unique sentinel that sorts before all words, so comparisons stop at boundaries.
        boundaries = np.flatnonzero(sequence == BOUNDARY)
        symbols = sequence + len(boundaries)
        symbols[boundaries] = np.arange(len(boundaries))
        self.starts = sort_suffixes(symbols)
        self.words = sequence.take(self.starts - 1)
        self.last_to_first = np.empty(len(sequence), np.int32)
        self.last_to_first[stable_argsort(self.words)] = np.arange(
            len(sequence), dtype=np.int32
        )
        self.run_numbers = np.cumsum(is_run_start(self.words), dtype=np.int32)
