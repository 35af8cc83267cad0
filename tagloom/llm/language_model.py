"""Score texts with a hashed maximum-entropy language model trained on the full corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text. Tokens are identified
by a 64-bit hash. Every token keeps its own identity in a history, and every token seen in training has a
history-dependent probability. The broadcast class tree is bounded in size: it holds the most frequent tokens plus a
fixed number of classes for the rest, whose subtrees are sharded (`rare_words`). The model is normalised over all tokens
seen in training plus one unseen token, which gets its smoothed unigram probability regardless of history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.bundles import (
    BUNDLE_SCHEMA,
    as_records,
    bundle_by_route,
    pack_records,
    unpacked,
)
from tagloom.llm.joins import broadcast_model
from tagloom.llm.maxent import FactoredSoftmax, hash_histories
from tagloom.llm.rare_words import (
    SHARD_TOKENS,
    RareWordModel,
    fit_shards,
    score_in_shards,
)
from tagloom.llm.sorting import HashIndex
from tagloom.llm.weight_updates import CELLS_SCHEMA, learn_weights, nonzero_cell_batches
from tagloom.llm.words import (
    NON_SPACE,
    hashed_words,
    mix64,
    slice_batches,
    iter_slices,
    chunked_value_counts,
    text_column,
)
from tagloom.plans.storage import stored, stored_briefly

# Hash value of the end-of-text token.
END = 0
# Additive smoothing applied to every token count, including the unseen token.
SMOOTHING = 0.5
# Bigram, trigram, and skip-gram features at distances two and three.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Maximum number of tokens and of shard classes in the broadcast tree.
BROADCAST_TOKENS, RARE_CLASSES = 2**18, 256
# This many weights per training token keeps n-gram hash collisions rare. By default the weights take 1 to 8 MB.
WEIGHTS_PER_TOKEN = 16
MIN_WEIGHT_BITS = 20
MAX_WEIGHT_BITS = 23
MIN_UPDATES = 6

# A task may emit a gradient for every weight, so it needs enough input to justify that cost. Beyond two tasks per core,
# tasks get larger instead, so that the shuffle scales with the cluster size rather than the corpus size.
_TOKENS_PER_TASK = 3_000_000
_MAX_TOKENS_PER_TASK = 200_000_000
_FIRST_RARE_CODE = 2**31


class Tokens(NamedTuple):
    """The concatenated token `codes` of a batch of texts, with the token count of each text in `sizes`."""

    codes: np.ndarray
    sizes: np.ndarray

    @property
    def n_before(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return np.arange(len(self.codes)) - np.repeat(
            np.cumsum(self.sizes) - self.sizes, self.sizes
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes)


class Vocabulary(NamedTuple):
    """Training token counts. The most frequent tokens are in `head`; the rest are partitioned into `n_shards` shards.

    A head token's 32-bit code is its index in the head. A rare token's code comes from the high bits of its hash and
    also determines its shard.
    """

    head: HashIndex
    head_counts: np.ndarray
    n_shards: int
    n_rare_classes: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def encode(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the encoded tokens of `texts` and the full hashes of the tokens that are not in the head."""
        hashes, sizes = _tokenize(texts)
        codes = self.head.positions(hashes)
        rare_idx = np.flatnonzero(codes < 0)
        codes[rare_idx] = _FIRST_RARE_CODE + (hashes[rare_idx] >> np.uint64(33))
        return Tokens(codes.astype(np.uint32), sizes), hashes[rare_idx]

    def shards(self, rare_codes: np.ndarray) -> np.ndarray:
        return rare_codes % self.n_shards

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to broadcast tree leaves. Head tokens come first; rare tokens map to their shard's class."""
        leaves = codes.astype(np.int64)
        rare_idx = np.flatnonzero(codes >= _FIRST_RARE_CODE)
        leaves[rare_idx] = (
            len(self.head_counts) + self.shards(codes[rare_idx]) % self.n_rare_classes
        )
        return leaves


class ClassTree(NamedTuple):
    """Model structure shared by all tasks and fixed during training. `symbols` maps vocabulary leaves to symbols."""

    vocabulary: Vocabulary
    features: Sequence[Sequence[int]]
    symbols: np.ndarray
    softmax: FactoredSoftmax

    def symbols_of(self, codes: np.ndarray) -> np.ndarray:
        return self.symbols.take(self.vocabulary.leaves(codes))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the broadcast `ClassTree` and `weights`, and the materialised rare-word `shards`."""

    vocabulary: Vocabulary
    tree: Broadcast
    weights: Broadcast
    rare_words: RareWordModel
    shards: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        `score` is the log10 probability of the whole text under the model, and `base_score` is the same under the
        smoothed unigram baseline. A null or empty text counts as one end token. A very long text is loaded in full by
        a single task. Rows are scored independently, so duplicate rows and duplicate or null ids are safe. Empty input
        returns an empty result.
        """
        tree = self.tree
        weights = self.weights
        occurrence_dtype = self.rare_words.scored_occurrence

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in slice_batches(batches):
                yield from _score_in_tree(
                    rows, tree.value, weights.value, occurrence_dtype
                ).to_batches()

        sums_schema = "n_tokens bigint, n_rare bigint, head_sum double, lift double"
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, {sums_schema}, {BUNDLE_SCHEMA}"
        indexed_docs = docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            text_column().alias("text"),
        )
        partial_scores = stored(indexed_docs.mapInArrow(score_partition, schema))
        # Rare tokens are first scored as unseen; their shards then add a correction for those seen in training.
        rare_scores = score_in_shards(
            partial_scores.select("route", "records").dropna(),
            self.rare_words,
            self.shards,
        )
        rare_sum = F.col("n_rare") * math.log10(SMOOTHING) + F.coalesce(
            "gain", F.lit(0.0)
        )
        base_score = (
            F.col("head_sum")
            + rare_sum
            - F.col("n_tokens") * math.log10(self.vocabulary.smoothed_total)
        )
        return (
            partial_scores.dropna(subset="row")
            .join(rare_scores, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (
                    F.col("n_tokens")
                    - F.col("n_rare")
                    + F.coalesce("n_counted", F.lit(0))
                ).alias("n_known"),
                base_score.alias("base_score"),
                (
                    base_score + F.col("lift") + F.coalesce("rare_lift", F.lit(0.0))
                ).alias("score"),
            )
        )


def choose_model_capacity(n_tokens: int) -> tuple[int, int]:
    """Return the default (weight_bits, n_updates) for a corpus of `n_tokens` tokens.

    The number of weights scales with the token count, within fixed bounds. There is one update per doubling beyond a
    million tokens, and at least `MIN_UPDATES`.
    """
    log2_tokens = math.log2(max(1, n_tokens))
    weight_bits = math.ceil(log2_tokens + math.log2(WEIGHTS_PER_TOKEN))
    return min(max(weight_bits, MIN_WEIGHT_BITS), MAX_WEIGHT_BITS), max(
        MIN_UPDATES, math.ceil(log2_tokens) - 20
    )


def fit_language_model(
    docs: DataFrame,
    n_classes: int = 32,
    features: Sequence[Sequence[int]] = FEATURES,
    weight_bits: int | None = None,
    n_updates: int | None = None,
    n_epochs: int = 1,
    prior_precision: float = 4.0,
    broadcast_tokens: int = BROADCAST_TOKENS,
    rare_classes: int = RARE_CLASSES,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count the tokens in `docs`, then train on all of them for `n_epochs` epochs of `n_updates` batches each.

    Texts are encoded once and stored by batch, so each update reads only its own codes. Tasks sum the gradient and
    curvature of their documents at the broadcast weights, and `learn_weights` applies the update. Batch assignment and
    sampling are seeded by a hash of `doc_id`, so results are reproducible up to rounding. Ties in token count are
    broken by hash. If `docs` is empty, every token is unseen and scores 0. `weight_bits` and `n_updates` default to
    the values from `choose_model_capacity`.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64("doc_id").alias("seed"), text_column().alias("text"))
    vocabulary = _count_tokens(texts, broadcast_tokens, rare_classes, shard_tokens)
    default_bits, default_updates = choose_model_capacity(vocabulary.n_tokens)
    weight_bits, n_updates = weight_bits or default_bits, n_updates or default_updates
    n_tasks = _n_gradient_tasks(
        vocabulary.n_tokens / n_updates, spark.sparkContext.defaultParallelism
    )
    rare_words = RareWordModel(n_classes, len(features), SMOOTHING)
    vocabulary_bc = broadcast_model(spark, vocabulary)

    batched = _encode(texts, vocabulary_bc).withColumn(
        "batch", F.pmod("seed", F.lit(n_updates))
    )
    with stored_briefly(batched, "batch") as encoded:
        occurrences = _rare_occurrences(
            encoded, vocabulary_bc, features, rare_words.occurrence
        )
        shards = fit_shards(
            occurrences, rare_words, n_updates, n_epochs, prior_precision
        )
        tree = _build_class_tree(
            vocabulary, features, shards, n_classes, 2**weight_bits
        )
        tree_bc = broadcast_model(spark, tree)

        def compute_gradient_sums(step: int, weights: Broadcast) -> DataFrame:
            epoch, batch_id = divmod(step, n_updates)
            batch = encoded.filter(F.col("batch") == batch_id).withColumn(
                "seed", F.xxhash64("seed", F.lit(epoch))
            )
            return _gradient_sums(batch.coalesce(n_tasks), tree_bc, weights)

        n_weights = tree.softmax.n_weights
        n_steps = n_epochs * n_updates
        weights = learn_weights(
            spark,
            n_weights,
            compute_gradient_sums,
            n_steps,
            len(features),
            prior_precision,
            n_tasks,
        )
    return LanguageModel(
        vocabulary, tree_bc, spark.sparkContext.broadcast(weights), rare_words, shards
    )


def _n_gradient_tasks(n_tokens: float, n_cores: int) -> int:
    return max(
        1,
        round(
            np.clip(
                2 * n_cores,
                n_tokens / _MAX_TOKENS_PER_TASK,
                n_tokens / _TOKENS_PER_TASK,
            )
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    hashes, offsets = hashed_words(texts, NON_SPACE)
    return np.insert(hashes, offsets[1:], END), np.diff(offsets) + 1


def _count_tokens(
    texts: DataFrame, broadcast_tokens: int, rare_classes: int, shard_tokens: int
) -> Vocabulary:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, counts in chunked_value_counts(
            _tokenize(rows["text"])[0] for rows in slice_batches(batches)
        ):
            yield pa.record_batch({"token": hashes.view(np.int64), "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token bigint, n bigint"
    )
    with stored_briefly(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    ) as counts:
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        freqs = histogram["n"].to_numpy()
        n_distinct = histogram["count"].to_numpy()
        rare_threshold = int(
            freqs[np.cumsum(n_distinct) > broadcast_tokens].max(initial=0)
        )
        head = counts.filter(F.col("n") > rare_threshold).toArrow()
    hashes = head["token"].to_numpy().view(np.uint64)
    n_shards = max(
        1, math.ceil((freqs * n_distinct)[freqs <= rare_threshold].sum() / shard_tokens)
    )
    head_counts = head["n"].to_numpy()[np.argsort(hashes)]
    totals = (int(freqs @ n_distinct), int(n_distinct.sum()))
    return Vocabulary(
        HashIndex(np.sort(hashes)),
        head_counts,
        n_shards,
        min(n_shards, rare_classes),
        *totals,
    )


def _encode(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches):
            tokens, rare_hashes = vocabulary.value.encode(rows["text"])
            n_rare = tokens.per_text(tokens.codes >= _FIRST_RARE_CODE)
            yield pa.record_batch(
                {
                    "seed": rows["seed"],
                    "codes": pack_records(*tokens),
                    "rare": pack_records(rare_hashes, n_rare),
                }
            )

    return texts.mapInArrow(encode_partition, "seed bigint, codes binary, rare binary")


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["codes"])
    ):
        codes = unpacked(rows["codes"], np.uint32)
        yield rows, Tokens(
            codes, pc.binary_length(rows["codes"]).to_numpy() // codes.itemsize
        )


def _rare_occurrences(
    encoded: DataFrame,
    vocabulary: Broadcast,
    features: Sequence[Sequence[int]],
    occurrence_dtype: np.dtype,
) -> DataFrame:
    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tokens in _iter_token_batches(batches):
            rare_idx = np.flatnonzero(tokens.codes >= _FIRST_RARE_CODE)
            histories = hash_histories(tokens.codes, tokens.n_before, features).take(
                rare_idx, axis=1
            )
            records = as_records(
                occurrence_dtype,
                token=unpacked(rows["rare"], np.uint64),
                history=histories.T,
            )
            yield bundle_by_route(
                vocabulary.value.shards(tokens.codes[rare_idx]), records
            )

    return encoded.select("codes", "rare").mapInArrow(
        extract_occurrences, BUNDLE_SCHEMA
    )


def _build_class_tree(
    vocabulary: Vocabulary,
    features: Sequence[Sequence[int]],
    shards: DataFrame,
    n_classes: int,
    n_weights: int,
) -> ClassTree:
    """Build the class tree over the head tokens and the rare-token classes.

    A shard's probability within its class is fixed at its share of the training tokens, so the tree does not need to
    model individual shards.
    """
    class_totals = (
        shards.groupBy((F.col("route") % vocabulary.n_rare_classes).alias("class"))
        .sum("mass")
        .toArrow()
    )
    masses = np.bincount(
        *(column.to_numpy() for column in class_totals.columns),
        vocabulary.n_rare_classes,
    )
    frequencies = np.append(vocabulary.head_counts + SMOOTHING, masses)
    order = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    # Only unseen tokens map to an empty class. Their lift is ignored, so the symbol is arbitrary.
    symbols = np.zeros(len(frequencies), np.int64)
    symbols[order] = np.arange(len(order))
    return ClassTree(
        vocabulary,
        features,
        symbols,
        FactoredSoftmax(frequencies[order], n_classes, n_weights),
    )


def _gradient_sums(batch: DataFrame, tree: Broadcast, weights: Broadcast) -> DataFrame:
    def accumulate_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _, features, _, softmax = tree.value
        sums = np.zeros((softmax.n_weights, 2), np.float32)
        for rows, tokens in _iter_token_batches(batches):
            positions = tokens.n_before
            seeds = mix64(
                (np.repeat(rows["seed"].to_numpy(), tokens.sizes) + positions).view(
                    np.uint64
                )
            )
            histories = hash_histories(tokens.codes, positions, features)
            softmax.add_gradient(
                sums,
                tree.value.symbols_of(tokens.codes),
                histories,
                seeds,
                weights.value,
            )
        yield from nonzero_cell_batches(sums)

    return batch.select("seed", "codes").mapInArrow(accumulate_gradients, CELLS_SCHEMA)


def _score_in_tree(
    rows: pa.RecordBatch,
    tree: ClassTree,
    weights: np.ndarray,
    occurrence_dtype: np.dtype,
) -> pa.Table:
    """Return one row of head-token sums per text, followed by the rare-token records bundled by shard."""
    vocabulary, (tokens, rare_hashes) = tree.vocabulary, tree.vocabulary.encode(
        rows["text"]
    )
    is_rare = tokens.codes >= _FIRST_RARE_CODE
    rare_idx = np.flatnonzero(is_rare)
    n_rare = tokens.per_text(is_rare)
    leaves = vocabulary.leaves(tokens.codes)
    histories = hash_histories(tokens.codes, tokens.n_before, tree.features)
    lifts = tree.softmax.log10_lifts(tree.symbols.take(leaves), histories, weights)
    log_counts = np.pad(
        np.log10(vocabulary.head_counts + SMOOTHING), (0, vocabulary.n_rare_classes)
    )
    sums = {
        "n_tokens": tokens.sizes,
        "n_rare": n_rare,
        "head_sum": tokens.per_text(log_counts.take(leaves)),
        "lift": tokens.per_text(lifts * ~is_rare),
    }
    row_ids = np.repeat(rows["row"].to_numpy(), n_rare)
    records = as_records(
        occurrence_dtype,
        token=rare_hashes,
        history=histories[:, rare_idx].T,
        row=row_ids,
        lift=lifts[rare_idx],
    )
    bundles = bundle_by_route(vocabulary.shards(tokens.codes[rare_idx]), records)
    tables = [
        pa.table({"doc_id": rows["doc_id"], "row": rows["row"]} | sums),
        pa.table(bundles),
    ]
    return pa.concat_tables(tables, promote_options="default")
