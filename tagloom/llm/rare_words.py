"""The lowest levels of the language model's class hierarchy, for the vocabulary that is too large to broadcast.

These tokens are hash-partitioned into shards, and the shard count grows with the corpus. Each shard has a class tree
with its own weights, which gives each token a probability conditioned on its history. A task fits or applies one shard
at a time, so no process holds the full vocabulary, or even a list of the shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.bundles import unpacked
from tagloom.llm.maxent import FactoredSoftmax, take_newton_step
from tagloom.llm.sorting import HashIndex, stable_argsort
from tagloom.llm.words import mix64
from tagloom.plans.joins import look_up
from tagloom.plans.storage import stored

# Average number of training tokens per shard, and number of tokens scored per task.
SHARD_TOKENS, SCORED_TOKENS = 2**16, 2**18
SHARD_WEIGHTS_PER_TOKEN = 8

_SHARD_SCHEMA = (
    "route bigint, mass double, tokens binary, counts array<bigint>, weights binary"
)


@dataclass(frozen=True)
class RareWordModel:
    """Fits and applies the model for one shard. Token occurrences arrive in bundles whose `route` is the shard id."""

    n_classes: int
    n_features: int
    smoothing: float

    @property
    def occurrence(self) -> np.dtype:
        return np.dtype(
            [("token", np.uint64), ("history", np.uint32, (self.n_features,))]
        )

    @property
    def scored_occurrence(self) -> np.dtype:
        """The occurrence dtype extended with the `row` of the source text and the `lift` of the broadcast class."""
        return np.dtype(
            [*self.occurrence.descr, ("row", np.int64), ("lift", np.float32)]
        )

    def fit(
        self, bundles: pa.Table, n_updates: int, n_epochs: int, prior_precision: float
    ) -> pa.Table:
        """Fit a shard on all its occurrences and return one row with its tokens, counts, smoothed `mass` and weights."""
        records = unpacked(bundles["records"], self.occurrence)
        # Sort so that the order is independent of the shuffle and duplicate n-grams are spread across all batches.
        ngrams = records["token"] + records["history"] @ mix64(
            np.arange(self.n_features, dtype=np.uint64)
        )
        records = records.take(np.argsort(ngrams))
        tokens, counts = np.unique(records["token"], return_counts=True)
        softmax, ranks = self.tree(counts)
        symbols = ranks[HashIndex(tokens).positions(records["token"])]
        histories = records["history"].T.copy()
        state = np.zeros((softmax.n_weights, 2), np.float32)
        weights = np.zeros(softmax.n_weights, np.int8)
        for step in range(n_updates * n_epochs):
            batch = np.arange(step % n_updates, len(records), n_updates)
            gradient_sums = np.zeros_like(state)
            seeds = mix64(batch.astype(np.uint64) + (step << 32))
            softmax.add_gradient(
                gradient_sums,
                symbols[batch],
                histories.take(batch, axis=1),
                seeds,
                weights,
            )
            weights = take_newton_step(
                state, gradient_sums, self.n_features, prior_precision
            )
        columns = {
            "tokens": [tokens.tobytes()],
            "counts": [counts],
            "weights": [weights.tobytes()],
        }
        return pa.table(
            {"route": bundles["route"][:1], "mass": [(counts + self.smoothing).sum()]}
            | columns
        )

    def score(self, bundles: pa.Table, shard: pa.Table) -> pa.Table:
        """Return `row`, `gain` and total `lift` for each occurrence whose token is in `shard`, which may be empty."""
        records = unpacked(bundles["records"], self.scored_occurrence)
        token_idx = HashIndex(unpacked(shard["tokens"], np.uint64)).positions(
            records["token"]
        )
        records = records.compress(token_idx >= 0)
        token_idx = token_idx[token_idx >= 0]
        counts = shard["counts"].combine_chunks().flatten().to_numpy()
        lifts = records["lift"].astype(np.float64)
        if len(records):
            softmax, ranks = self.tree(counts)
            weights = unpacked(shard["weights"], np.int8)
            lifts += softmax.log10_lifts(
                ranks[token_idx], records["history"].T.copy(), weights
            )
        gains = np.log10(counts[token_idx] / self.smoothing + 1)
        return pa.table({"row": records["row"].copy(), "gain": gains, "lift": lifts})

    def tree(self, counts: np.ndarray) -> tuple[FactoredSoftmax, np.ndarray]:
        """Build a shard's class tree and return it with the symbol id of each token."""
        order = stable_argsort(counts.max() - counts)
        n_weights = SHARD_WEIGHTS_PER_TOKEN * max(
            int(counts.sum()), 4 * self.n_classes**2
        )
        return FactoredSoftmax(
            counts[order] + self.smoothing, self.n_classes, n_weights
        ), stable_argsort(order)


def fit_shards(
    occurrences_df: DataFrame,
    model: RareWordModel,
    n_updates: int,
    n_epochs: int,
    precision: float,
) -> DataFrame:
    """Fit each shard that has occurrences and return a materialized DataFrame with one row per shard."""
    by_shard = occurrences_df.groupBy("route")
    return stored(
        by_shard.applyInArrow(
            lambda bundles: model.fit(bundles, n_updates, n_epochs, precision),
            _SHARD_SCHEMA,
        )
    )


def score_in_shards(
    occurrences_df: DataFrame, model: RareWordModel, shards_df: DataFrame
) -> DataFrame:
    """Aggregate each `row`'s tokens seen in training into `n_counted`, `gain` over unseen tokens, and `rare_lift`.

    `occurrences_df` must be materialized. Skewed shards are salted across several tasks, each with a shard replica.
    """
    n_copies = F.ceil(
        F.sum(F.length("records")) / (SCORED_TOKENS * model.scored_occurrence.itemsize)
    )
    replica_counts_df = stored(
        occurrences_df.groupBy("route").agg(n_copies.alias("n_copies"))
    )
    salted_df = look_up(occurrences_df, "route", replica_counts_df).withColumn(
        "copy", F.pmod(F.xxhash64("records"), "n_copies")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    replicas_df = look_up(shards_df, "route", replica_counts_df, "inner").withColumn(
        "copy", replica_id
    )
    return (
        salted_df.groupBy("route", "copy")
        .cogroup(replicas_df.groupBy("route", "copy"))
        .applyInArrow(
            lambda bundles, shard: model.score(bundles, shard),
            "row bigint, gain double, lift double",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_counted"),
            F.sum("gain").alias("gain"),
            F.sum("lift").alias("rare_lift"),
        )
    )
