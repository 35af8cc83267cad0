"""A generative model of noisy, correlated voters (labelling functions), given a latent binary label."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_DECISIVE_VOTES = 3

_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model in which each voter depends on the label and on one parent voter.

    The first voter is the root and is its own parent. `firing[label, voter, parent_vote]` is the probability of a
    positive vote. Its difference across labels captures the voter's accuracy, and its difference across parent votes
    captures the correlation with the parent, so redundant voters are not double-counted.
    """

    prior: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(np.int64)
        ]
        log_joint = np.log(self.prior)[:, None] + np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, n_docs: np.ndarray, n_known: np.ndarray, n_iterations: int = 20
) -> LabelModel:
    """Fit the model by expectation-maximisation over the distinct rows of `votes`, with document counts `n_docs`.

    `n_known[label, row]` counts labelled documents. They anchor the meaning of the label, so the total weight of the
    unlabelled documents is capped at theirs. Unless both classes have labelled documents, the unambiguous rows serve
    as anchors: rows with no positive votes get label 0, and rows with at least `MIN_DECISIVE_VOTES` get label 1.
    """
    has_labels = n_known.sum(axis=1).all()
    weights = (
        n_docs * min(1, n_known.sum() / max(1, n_docs.sum())) if has_labels else n_docs
    )
    n_votes = votes.sum(axis=1)
    should_update = has_labels | ((0 < n_votes) & (n_votes < MIN_DECISIVE_VOTES))
    posterior = np.minimum(n_votes / 2, 1)
    for _ in range(n_iterations):
        model = _m_step(votes, n_known + weights * np.stack([1 - posterior, posterior]))
        posterior = np.where(should_update, model.posterior(votes), posterior)
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the maximum-likelihood tree, which maximises mutual information given the label (Chow and Liu, 1968).

    Ties between edges are broken by lowest parent index, then lowest child index.
    """
    n_voters = votes.shape[1]
    states = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * n_voters)
        .astype(np.float64)
    )
    # counts[label, voter i, state of i, voter j, state of j]; n_i and n_j are its marginal counts.
    counts = ((weights[:, None, :] * states.T) @ states).reshape(
        2, n_voters, 2, n_voters, 2
    ) + _PSEUDO_COUNT
    n_i = counts.sum(axis=4, keepdims=True)
    n_j = counts.sum(axis=2, keepdims=True)
    mutual_info = (
        counts * np.log(counts * n_i.sum(axis=2, keepdims=True) / (n_i * n_j))
    ).sum(axis=(0, 2, 4))

    parents = np.zeros(n_voters, np.int64)
    in_tree = np.arange(n_voters) == 0
    for _ in range(n_voters - 1):
        gains = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(gains.argmax(), gains.shape)
        parents[child], in_tree[child] = parent, True

    vote_probs = np.stack(
        [(counts / n_j)[:, voter, 1, parent] for voter, parent in enumerate(parents)],
        axis=1,
    )
    vote_probs[:, 0] = n_i[:, 0, 1, 0] / n_i[:, 0, :, 0].sum(axis=1)
    label_totals = weights.sum(axis=1) + 1
    return LabelModel(label_totals / label_totals.sum(), parents, vote_probs)
