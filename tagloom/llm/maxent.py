"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

P(symbol | history) = P(class | history) x P(subclass | class, history) x ..., with as many levels as needed to identify
the symbol. Each factor is a softmax over log unigram probabilities plus one hashed weight per history feature, so with
zero weights the model reduces to the unigram model.
A feature's weights for the outcomes of one softmax are stored contiguously, in the row selected by the feature's hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tagloom.llm.words import mix64

# Negative samples drawn from the unigram distribution for each true outcome during training (sampled softmax).
N_NEGATIVE_SAMPLES = 2
# Quantisation step: weights are learned as float32 and applied as int8 multiples of this value.
WEIGHT_UNIT = np.float32(1 / 24)

_TOKENS_PER_STEP = 2**12
_DRAW_BITS = 24
_MAX_STEP, _MAX_WEIGHT = 1.0, 127 * WEIGHT_UNIT


class LevelBatch(NamedTuple):
    """A batch of tokens at one tree level: token indices, softmax ids, per-feature weight rows and true outcomes."""

    tokens: np.ndarray
    softmaxes: np.ndarray
    rows: np.ndarray
    outcomes: np.ndarray


def hash_histories(
    codes: np.ndarray, positions: np.ndarray, features: Sequence[Sequence[int]]
) -> np.ndarray:
    """For each feature and token, hash the preceding tokens that the feature uses. `codes` are integer token ids.

    `positions` holds each token's zero-based position in its text. Histories reaching before the start are padded.
    """
    token_hashes = mix64(codes.astype(np.uint64)).astype(np.uint32)
    histories = np.empty((len(features), len(codes)), np.uint32)
    for i, (history, distances) in enumerate(zip(histories, features)):
        history[:], *multipliers = (
            mix64(np.array([0, *distances], np.uint64) + (i << 32)).astype(np.uint32)
            | 1
        )
        for distance, multiplier in zip(distances, multipliers):
            history[distance:] += (
                token_hashes[:-distance]
                * multiplier
                * (positions[distance:] >= distance)
            )
    return histories


def take_newton_step(
    state: np.ndarray, sums: np.ndarray, n_features: int, prior_precision: float
) -> np.ndarray:
    """Update the (weight, accumulated curvature) rows of `state` in place from the (gradient, curvature) `sums`.

    The step is damped by a Gaussian prior and the curvature of all previous batches. Returns the new weights quantised
    in units of `WEIGHT_UNIT`.
    """
    (weights, precision), (gradient, curvature) = state.T, sums.T
    # All features of a token correct the same error, so scale the curvature by `n_features` to avoid overshooting.
    weights += np.clip(
        gradient / (prior_precision + precision + n_features * curvature),
        -_MAX_STEP,
        _MAX_STEP,
    )
    np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
    precision += curvature
    return np.rint(weights / WEIGHT_UNIT).astype(np.int8)


class FactoredSoftmax:
    """A hierarchical softmax over a class tree with up to `n_classes` children per node.

    Symbols are numbered 0, 1, ... in descending order of `frequencies`. `paths[level][symbol]` is
    softmax x `n_classes` + outcome, or -1 at levels below the symbol's leaf. `unigrams[softmax]` holds the unigram
    probabilities of that softmax's outcomes.
    """

    def __init__(self, frequencies: np.ndarray, n_classes: int, min_weights: int):
        if n_classes < 2:
            raise ValueError("a tree of classes needs n_classes of 2 or more")
        self.paths, masses = _class_tree(frequencies, n_classes)
        self.unigrams = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)
        # Cumulative masses for inverse-CDF sampling, padded to a power of two for the binary search.
        cum_masses = np.cumsum(
            np.pad(
                masses, ((0, 0), (0, 2 ** (n_classes - 1).bit_length() - n_classes))
            ),
            axis=1,
        )
        self._draw_ends = (cum_masses / cum_masses[:, -1:] * 2**_DRAW_BITS).astype(
            np.int32
        )
        self._salts = (
            mix64(np.arange(len(masses), dtype=np.uint64)).astype(np.uint32) | 1
        )
        self.n_classes = n_classes
        self._n_rows = -(-min_weights // n_classes)
        self.n_weights = self._n_rows * n_classes

    def log10_lifts(
        self, symbols: np.ndarray, histories: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the log10 ratio of each token's exact model probability to its unigram probability."""
        lifts = np.zeros(len(symbols))
        weight_table = weights.reshape(-1, self.n_classes)
        for token_idx, softmaxes, rows, outcomes in self._choices(symbols, histories):
            factors = _exp_of_sum(weight_table.take(rows, axis=0))
            target_factors = factors.reshape(-1).take(
                np.arange(len(factors)) * self.n_classes + outcomes
            )
            lifts[token_idx] += np.log10(
                target_factors
                / np.einsum("ij,ij->i", factors, self.unigrams.take(softmaxes, axis=0))
            )
        return lifts

    def add_gradient(
        self,
        sums: np.ndarray,
        symbols: np.ndarray,
        histories: np.ndarray,
        seeds: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add the gradient of the sampled log-likelihood and its diagonal curvature to the columns of `sums`."""
        for token_idx, softmaxes, rows, outcomes in self._choices(symbols, histories):
            candidates = np.vstack(
                [outcomes, self.draw_rivals(softmaxes, seeds.take(token_idx))]
            )
            cells = (rows * self.n_classes)[:, None] + candidates
            probs = _exp_of_sum(weights.take(cells))
            probs /= probs.sum(axis=0)
            # Sampling can repeat an outcome, so count only the probability of candidates with a different outcome.
            complement_probs = (
                (candidates[:, None] != candidates) * probs[:, None]
            ).sum(axis=0)
            terms = np.stack([-probs, probs * complement_probs], axis=-1)
            terms[0, :, 0] += 1
            # View each (gradient, curvature) pair as a complex number so that one scatter-add updates both columns.
            for feature_cells in cells.reshape(len(rows), -1):
                np.add.at(
                    sums.reshape(-1).view(np.complex64),
                    feature_cells,
                    terms.reshape(-1).view(np.complex64),
                )

    def rows_of(self, histories: np.ndarray, softmaxes: np.ndarray) -> np.ndarray:
        """Return the weight row index for each hashed history and softmax."""
        return (histories * self._salts.take(softmaxes)).astype(
            np.int64
        ) * self._n_rows >> 32

    def draw_rivals(self, softmaxes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample `N_NEGATIVE_SAMPLES` rows of outcomes from the unigram distribution of each softmax."""
        shifts = np.arange(N_NEGATIVE_SAMPLES, dtype=np.uint64)[:, None] * np.uint64(
            _DRAW_BITS
        )
        draws = (mix64(seeds + softmaxes.astype(np.uint64)) >> shifts).astype(
            np.int32
        ) & (2**_DRAW_BITS - 1)
        step = self._draw_ends.shape[1]
        row_starts = softmaxes * step
        cells = np.tile(row_starts, (N_NEGATIVE_SAMPLES, 1))
        while step := step // 2:
            cells += (
                self._draw_ends.reshape(-1)[step - 1 :].take(cells) <= draws
            ) * step
        return cells - row_starts

    def _choices(
        self, symbols: np.ndarray, histories: np.ndarray
    ) -> Iterator[LevelBatch]:
        """Yield the tokens at each tree level, in batches small enough for their arrays to fit in the CPU cache."""
        active_idx = np.arange(len(symbols))
        for path in self.paths:
            cells = path.take(symbols.take(active_idx))
            valid_idx = np.flatnonzero(cells >= 0)
            active_idx = active_idx.take(valid_idx)
            cells = cells.take(valid_idx)
            for start in range(0, len(active_idx), _TOKENS_PER_STEP):
                token_idx = active_idx[start : start + _TOKENS_PER_STEP]
                batch_cells = cells[start : start + _TOKENS_PER_STEP]
                softmaxes = (batch_cells // self.n_classes).astype(np.int64)
                rows = self.rows_of(histories.take(token_idx, axis=1), softmaxes)
                yield LevelBatch(
                    token_idx, softmaxes, rows, batch_cells - softmaxes * self.n_classes
                )


def _exp_of_sum(weights_by_feature: np.ndarray) -> np.ndarray:
    logits = weights_by_feature.sum(axis=0, dtype=np.int16) * WEIGHT_UNIT
    return np.exp(logits, out=logits)


def _class_tree(
    frequencies: np.ndarray, fanout: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Split classes into subclasses of roughly equal total frequency until every symbol has its own leaf.

    Returns the per-level paths and the total frequency of each outcome. A path entry is softmax x `fanout` + outcome,
    or -1 at levels below the symbol's leaf.
    """
    paths, masses = [], np.zeros((0, fanout))
    symbols = np.arange(len(frequencies))
    classes = np.zeros(len(frequencies), np.int64)
    while symbols.size:
        _, starts, classes, sizes = np.unique(
            classes, return_index=True, return_inverse=True, return_counts=True
        )
        active_freqs = frequencies[symbols]
        prefix_sums = np.cumsum(active_freqs) - active_freqs
        cum_fractions = (prefix_sums - prefix_sums[starts][classes]) / np.add.reduceat(
            active_freqs, starts
        )[classes]
        buckets = (
            cum_fractions * np.minimum(fanout, np.ceil(2 * sizes / fanout))[classes]
        ).astype(np.int64)
        cells = classes * fanout + np.where(
            sizes[classes] > fanout,
            buckets,
            np.arange(len(active_freqs)) - starts[classes],
        )
        paths.append(np.full(len(frequencies), -1, np.int32))
        paths[-1][symbols] = masses.size + cells
        masses = np.vstack(
            [
                masses,
                np.bincount(cells, active_freqs, len(sizes) * fanout).reshape(
                    -1, fanout
                ),
            ]
        )
        needs_split = np.bincount(cells)[cells] > 1
        symbols = symbols[needs_split]
        classes = cells[needs_split]
    return paths, masses
