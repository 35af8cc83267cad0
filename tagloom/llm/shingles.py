"""Build word shingle sets, compute their similarity sketches, and compare them by exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagloom.llm.words import NON_SPACE, hashed_words, mix64, iter_slices

_EMPTY_BIN = np.iinfo(np.uint64).max
# A sketch value stores its round number in the high bits, so values from earlier rounds are always smaller.
_ROUND_BITS = 16
_PLACEMENTS_PER_STEP = 2**16
_CELLS_PER_PRODUCT = 2**22


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingles of each text, concatenated in text order, and the size of each set."""

    shingles: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles. A shorter text yields one shingle, or none if it has no words."""
    hashes, bounds = hashed_words(texts, NON_SPACE)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    positions = np.arange(len(hashes))
    n_remaining = bounds[text_idx + 1] - positions
    shingles = hashes
    for offset in range(1, width):
        shingles = np.where(
            n_remaining > offset, mix64(shingles) + np.roll(hashes, -offset), shingles
        )

    is_shingle = (n_remaining >= width) | (positions == bounds[text_idx])
    shingles = shingles[is_shingle]
    text_idx = text_idx[is_shingle]
    for start, stop in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), np.bool_)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return ShingleSets(
        shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))
    )


def fast_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every shingle to a bin and a value, and each bin keeps its minimum. After `n_bins` such rounds,
    another `n_bins` rounds target one bin each, so every bin gets filled. A set stops being processed once its bins are
    full, which takes O(size + n_bins log n_bins) work. Two sketches match in a bin with probability equal to the
    Jaccard similarity, and the number of matching bins satisfies Chernoff bounds, even for small sets.
    """
    # Set the dtype explicitly: NumPy infers `ulonglong`, and `minimum.at` is only fast when the dtypes match exactly.
    sketches = np.full((len(sets.sizes), n_bins), _EMPTY_BIN, np.uint64)
    shingles = sets.shingles
    set_idx = sets.owners
    unfilled = np.flatnonzero(sets.sizes)
    rounds_done = 0
    while unfilled.size:
        n_rounds = min(
            max(1, _PLACEMENTS_PER_STEP // len(shingles)), 2 * n_bins - rounds_done
        )
        rounds = np.arange(rounds_done, rounds_done + n_rounds, dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(shingles ^ mix64(rounds))
        bins = np.where(
            rounds < n_bins, hashes % np.uint64(n_bins), rounds % np.uint64(n_bins)
        ).astype(np.int64)
        values = (rounds << np.uint64(64 - _ROUND_BITS)) | (
            hashes >> np.uint64(_ROUND_BITS)
        )
        np.minimum.at(
            sketches.reshape(-1),
            (set_idx * n_bins + bins).reshape(-1),
            values.reshape(-1),
        )

        rounds_done += n_rounds
        unfilled = unfilled[(sketches[unfilled] == _EMPTY_BIN).any(axis=1)]
        is_active = np.isin(set_idx, unfilled, kind="table")
        shingles = shingles[is_active]
        set_idx = set_idx[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit key for each LSH band of each sketch."""
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def similar_pairs(
    texts: pa.Array, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of `texts` whose shingle sets have an exact Jaccard similarity of at least `threshold`."""
    sets = ShingleSets(
        *map(
            np.concatenate,
            zip(*(shingle_sets(texts[batch], width) for batch in iter_slices(texts))),
        )
    )
    _, columns, doc_frequencies = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies[columns] > 1
    text_idx = sets.owners[is_shared]
    columns = columns[is_shared]
    # Prune texts that share too few shingles with all other texts combined, since they cannot match any single one.
    is_candidate = (
        np.bincount(text_idx, minlength=len(texts)) * threshold.denominator
        >= sets.sizes * threshold.numerator
    )
    candidates, rows = np.unique(text_idx[is_candidate[text_idx]], return_inverse=True)
    shared_shingles, columns = np.unique(
        columns[is_candidate[text_idx]], return_inverse=True
    )

    overlaps = np.zeros((len(candidates), len(candidates)), np.int64)
    step = _CELLS_PER_PRODUCT // max(1, len(candidates))
    for start in range(0, len(shared_shingles), step):
        is_in_chunk = (columns >= start) & (columns < start + step)
        incidence = np.zeros(
            (len(candidates), min(step, len(shared_shingles) - start)), np.float32
        )
        incidence[rows[is_in_chunk], columns[is_in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    unions = sets.sizes[candidates, None] + sets.sizes[candidates] - overlaps
    left, right = np.triu(
        overlaps * threshold.denominator >= unions * threshold.numerator, 1
    ).nonzero()
    return candidates[left], candidates[right]
