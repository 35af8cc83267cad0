"""Toxicity scoring with weak supervision.

Lexicon and pattern voters (labelling functions) are applied to the full corpus. A generative label model estimates
their accuracies and correlations from their agreement, and a linear classifier is trained on its posterior labels.
Optional manual labels anchor the label model and add voters based on word stems that indicate toxicity in this corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tokens import count_pairs, group_by_document
from tagloom.learning.descent import LBFGSState, minimize
from tagloom.llm.joins import broadcast_model
from tagloom.llm.label_model import LabelModel, fit_label_model
from tagloom.llm.voters import DENSE_SHARE, VoteResult, Voters, is_dense, tokenize
from tagloom.llm.words import (
    hash_words,
    map_texts,
    lookup_positions,
    slice_batches,
    struct_array,
    text_column,
)
from tagloom.plans.bounded import collect_bounded, arrow_to_dataframe
from tagloom.plans.joins import look_up
from tagloom.plans.storage import stored

WORD_BUCKETS = 2**18
# Exceeds the number of distinct vote patterns that the default and learned voters can produce.
MAX_VOTE_PATTERNS = 2**18

_STEM_LENGTHS = range(3, 10)
_MIN_STEM_DOCS = 3
_MIN_STEM_PRECISION = 0.8
_SURE_STEM_PRECISION = 0.95
# A toxic text contributes a support of 1 to its top-ranked stem, decayed by this factor for each subsequent stem.
# Stems below the minimum total support are dropped.
_BACKING_DECAY, _MIN_BACKING = 0.5, 1.0
# The untrained classifier assumes that a text is non-toxic, and each vote raises the log-odds of toxicity.
_INITIAL_BIAS, _INITIAL_VOTE_WEIGHT = -3.0, 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the fitted label model and the classifier weights."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the full text is toxic, using only the text and without a shuffle.

        Null or empty text is scored from the bias alone. Each text is processed in full by a single task, regardless
        of length. Duplicate rows get the same score, and empty input produces empty output.
        """
        voters = self.voters
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, columns, values = _features(voters.read(texts))
            return pa.array(
                _sigmoid(
                    np.bincount(rows, values * weights_bc.value[columns], len(texts))
                )
            )

        return docs.withColumn("score", map_texts(predict_proba, "double"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters | None = None,
    max_labelled: int = 20_000,
    max_examples: int = 5_000,
    max_example_words: int = 3_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, with optional `labels` (doc_id, toxic) for a subset of them.

    Votes are aggregated over all documents. Stems are learned from up to `max_labelled` labels sampled by hash, with
    no limit on the number of stems. The classifier is trained on a sample capped at roughly `max_examples` documents
    and `max_example_words` words. The sample is stratified by vote pattern (see `sampling_rates`) and weighted by
    inverse probability, so it includes toxic texts even when they are rare.

    Null IDs and labels are ignored, and a document with multiple labels is toxic if any of them is. With no
    documents, the classifier keeps its initial weights and predicts toxic when at least two voters fire.
    """
    voters, n_labelled = voters or Voters(), {}
    if labels is not None:
        labelled = stored(_labelled_texts(docs, labels, max_labelled))
        voters = replace(
            voters, lexicons={**voters.lexicons, **_learn_lexicons(labelled)}
        )
        label_counts = _with_votes(labelled, voters).groupBy("votes", "toxic").count()
        n_labelled = {
            (row.votes, row.toxic): row["count"] for row in label_counts.collect()
        }

    doc_votes = stored(
        _with_votes(docs.select(_row_key().alias("key"), "text"), voters).drop("text")
    )
    by_pattern = doc_votes.groupBy("votes").agg(F.count("*"), F.sum("n_words"))
    pattern_stats = collect_bounded(
        by_pattern, MAX_VOTE_PATTERNS, "the table of vote patterns"
    ).sort_by("votes")
    patterns, n_docs, n_words = (column.to_numpy() for column in pattern_stats.columns)
    anchors = np.array(
        [
            [n_labelled.get((votes, toxic), 0) for votes in patterns.tolist()]
            for toxic in (False, True)
        ]
    )
    label_model = fit_label_model(_unpack_votes(patterns, voters), n_docs, anchors)

    rates = pa.table(
        {
            "votes": patterns,
            "rate": sampling_rates(n_docs, n_words, max_examples, max_example_words),
        }
    )
    with_rates = doc_votes.join(
        F.broadcast(arrow_to_dataframe(docs.sparkSession, rates)), "votes"
    )
    is_sampled = F.shiftrightunsigned("key", 11) / 2**53 < F.col("rate")
    sampled_keys = stored(
        with_rates.filter(is_sampled).select("key", "rate").distinct()
    )
    examples = look_up(docs.select("doc_id", "text"), _row_key(), sampled_keys, "inner")
    return ToxicityModel(
        voters, label_model, _fit_classifier(examples, voters, label_model)
    )


def sampling_rates(
    n_docs: np.ndarray, n_words: np.ndarray, max_docs: int, max_words: int
) -> np.ndarray:
    """Return a sampling rate per vote pattern such that the expected sample reaches `max_docs` or `max_words`.

    Half of the sample is allocated in proportion to pattern size and half uniformly. Any allocation that small
    patterns cannot fill is redistributed.
    """
    weights = (1 / max(1, n_docs.sum()) + 1 / (len(n_docs) * n_docs)) / 2
    low = 0.0
    high = 4.0 * n_docs.sum()
    for _ in range(100):
        rates = np.minimum((low + high) / 2 * weights, 1)
        within_budget = rates @ n_docs <= max_docs and rates @ n_words <= max_words
        low, high = (
            ((low + high) / 2, high) if within_budget else (low, (low + high) / 2)
        )
    return np.minimum(low * weights, 1)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Return distinct (text, toxic) rows, so that duplicate texts count only once."""
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = stored(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = docs.select("doc_id", text_column().alias("text"))
    return look_up(texts, "doc_id", sampled_labels, "inner").drop("doc_id").distinct()


def _learn_lexicons(labelled: DataFrame) -> dict[str, str]:
    """Learn lexicons of stems (word prefixes) that are dense in toxic texts but rarely in others, in any language.

    The support that a toxic text gives a stem decays with each higher-ranked stem it contains. This filters out
    incidental words shared by near-duplicates, which would look equally toxic from the labels alone. Ranking ties are
    broken by descending stem length, then by code point.
    """

    def extract_labelled_stems(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, stems = _dense_stems(batch["text"])
            yield pa.record_batch({"stem": stems, "toxic": batch["toxic"].take(rows)})

    candidates = (
        labelled.mapInArrow(extract_labelled_stems, "stem string, toxic boolean")
        .groupBy("stem")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.avg(F.col("toxic").cast("int")).alias("precision"),
        )
        .filter(
            (F.col("n_toxic") >= _MIN_STEM_DOCS)
            & (F.col("precision") >= _MIN_STEM_PRECISION)
        )
        .orderBy(
            F.desc(F.col("n_toxic") * F.col("precision") ** 4),
            F.desc(F.length("stem")),
            "stem",
        )
        .toArrow()
    )
    candidates = candidates.take(_deduplicate_stems(candidates["stem"].to_pylist()))
    ranked_stems_bc = broadcast_model(
        labelled.sparkSession, candidates["stem"].combine_chunks()
    )

    def compute_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, stems = _dense_stems(batch["text"])
            ranks = lookup_positions(stems, ranked_stems_bc.value)
            rows, ranks, _ = count_pairs(rows[ranks >= 0], ranks[ranks >= 0])
            n_higher_ranked = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield pa.record_batch(
                {"rank": ranks, "backing": _BACKING_DECAY**n_higher_ranked}
            )

    support = (
        labelled.filter("toxic")
        .mapInArrow(compute_support, "rank int, backing double")
        .groupBy("rank")
        .sum("backing")
    )
    selected = support.filter(F.col("sum(backing)") >= _MIN_BACKING)
    lexicons = {"sure_stems": [], "likely_stems": []}
    for stem in candidates.take(selected.toArrow()["rank"].sort()).to_pylist():
        name = (
            "sure_stems"
            if stem["precision"] >= _SURE_STEM_PRECISION
            else "likely_stems"
        )
        lexicons[name].append(
            stem["stem"].rstrip() if stem["stem"].endswith(" ") else stem["stem"] + "*"
        )
    return {name: " ".join(entries) for name, entries in lexicons.items()}


def _deduplicate_stems(ranked_stems: list[str]) -> np.ndarray:
    """Return the positions of the stems that are neither a prefix nor an extension of a higher-ranked selected stem."""
    selected, seen_prefixes = {}, set()
    for position, stem in enumerate(ranked_stems):
        prefixes = {stem[:length] for length in _STEM_LENGTHS}
        if stem not in seen_prefixes and selected.keys().isdisjoint(prefixes):
            selected[stem] = position
            seen_prefixes |= prefixes
    return np.array(list(selected.values()), np.int64)


def _dense_stems(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return (row indices, stems) for the dense word prefixes of each text. A trailing space marks a whole word."""
    words = tokenize(pc.utf8_lower(texts))
    rows, codes, counts = count_pairs(words.owners, words.codes)
    terminated = pc.binary_join_element_wise(words.vocabulary, " ", "")
    lengths = pc.utf8_length(terminated).to_numpy()[codes]
    all_rows, all_stems = [], []
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terminated, 0, length).dictionary_encode()
        mask = lengths >= length
        pairs, inverse = np.unique(
            (rows[mask] << 32) | stems.indices.to_numpy()[codes[mask]],
            return_inverse=True,
        )
        dense_pairs = pairs[
            is_dense(np.bincount(inverse, counts[mask]), words.counts[pairs >> 32])
        ]
        all_rows.append(dense_pairs >> 32)
        all_stems.append(stems.dictionary.take(dense_pairs.astype(np.int32)))
    return np.concatenate(all_rows), pa.concat_arrays(all_stems)


def _with_votes(texts: DataFrame, voters: Voters) -> DataFrame:
    def summarise_votes(batch: pa.Array) -> pa.Array:
        result = voters.read(batch)
        return struct_array(
            votes=result.votes @ (1 << np.arange(len(voters.names))),
            n_words=result.words.counts,
        )

    summary = map_texts(summarise_votes, "votes bigint, n_words bigint")
    return texts.withColumns({"votes": summary["votes"], "n_words": summary["n_words"]})


def _unpack_votes(patterns: np.ndarray, voters: Voters) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(voters.names))) & 1 == 1


def _features(vote_result: VoteResult) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse (row, column, value) features: L2-normalised hashed words, a bias, votes and lexicon densities."""
    words = vote_result.words
    n_words = np.maximum(vote_result.words.counts, 1)
    word_rows, codes, counts = count_pairs(words.owners, words.codes)
    buckets = (hash_words(words.vocabulary) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    densities = np.minimum(vote_result.hits / (2 * DENSE_SHARE * n_words[:, None]), 1)
    summary = np.column_stack([np.ones(len(n_words)), vote_result.votes, densities])
    rows, columns = summary.nonzero()
    return (
        np.concatenate([word_rows, rows]),
        np.concatenate([buckets[codes], WORD_BUCKETS + columns]).astype(np.int32),
        np.concatenate(
            [np.sqrt(counts / n_words[word_rows]), summary[rows, columns]]
        ).astype(np.float32),
    )


def _fit_classifier(
    examples: DataFrame, voters: Voters, label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression on posterior labels, with a unit Gaussian prior centred on the initial weights.

    Examples are weighted by the inverse of their sampling `rate`, scaled so that toxic ones have a mean weight of 1.
    """

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            vote_result = voters.read(batch["text"])
            rows, columns, values = _features(vote_result)
            order = np.argsort(rows, kind="stable")
            features = group_by_document(
                struct_array(column=columns[order], value=values[order]),
                rows[order],
                len(batch),
            )
            posteriors = label_model.posterior(vote_result.votes)
            yield pa.record_batch(
                {"target": posteriors, "rate": batch["rate"], "cells": features}
            )

    distinct_texts = examples.select(text_column().alias("text"), "rate").distinct()
    schema = (
        "target double, rate double, cells array<struct<column: int, value: float>>"
    )
    table = distinct_texts.mapInArrow(vectorise, schema).toArrow()
    targets = table["target"].to_numpy()
    features = table["cells"].combine_chunks()
    sample_weights = 1 / table["rate"].to_numpy()
    sample_weights /= (
        sample_weights[targets >= 0.5].mean()
        if (targets >= 0.5).any()
        else sample_weights.max(initial=1)
    )
    rows = pc.list_parent_indices(features).to_numpy()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())

    vote_weights = np.full(len(voters.names), _INITIAL_VOTE_WEIGHT)
    initial = np.concatenate(
        [
            np.zeros(WORD_BUCKETS),
            [_INITIAL_BIAS],
            vote_weights,
            np.zeros(len(voters.lexicons)),
        ]
    )

    def loss_and_gradient(
        _: list[int], weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        delta = weights[:, 0] - initial
        margins = np.bincount(rows, values * weights[columns, 0], len(targets))
        loss = (
            sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            + delta @ delta / 2
        )
        errors = sample_weights * (_sigmoid(margins) - targets)
        gradient = np.bincount(columns, values * errors[rows], len(initial)) + delta
        return np.array([loss]), gradient[:, None]

    optimiser = LBFGSState(
        initial, lambda gradient: gradient / max(1, len(targets)), tolerance=1e-5
    )
    minimize([optimiser], loss_and_gradient, max_passes=300)
    return optimiser.best


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
