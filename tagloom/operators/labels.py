"""The label dictionary and statistics over label sets.

`docs` must have a `label_set` column, as added by `with_label_set`. Unpartitioned windows in this module
only run over aggregates with one row per label or per label count, never over documents. The optional
`weight_col` names a column containing the number of documents that each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.arrays import string_array, with_total_marker
from tagloom.functions.labels import (
    decode_target,
    encode_target,
    label_code,
    label_columns,
    label_list,
    label_set,
)
from tagloom.plans.bounded import collect_bounded

# Training one classifier per label becomes impractical well below this limit.
MAX_LABELS = 50_000

# Document count thresholds below which a label is rare, medium-frequency, or lacks the support for a reliable F1.
RARE_BELOW = 80
MEDIUM_BELOW = 200
RELIABLE_SUPPORT = 10


@dataclass(frozen=True)
class LabelCounts:
    """Per-label document counts for a corpus of `n_rows` documents."""

    n_rows: int
    by_label: dict[str, int]

    @property
    def labels(self) -> list[str]:
        """The label dictionary: all labels in code point order."""
        return sorted(self.by_label)

    def including(self, labels: Sequence[str]) -> LabelCounts:
        """Return a copy with any missing `labels` added with a count of zero."""
        return LabelCounts(self.n_rows, dict.fromkeys(labels, 0) | self.by_label)


def with_label_set(corpus: DataFrame) -> DataFrame:
    """Replace the sparse label columns with a single sorted, deduplicated `label_set` array."""
    columns = label_columns(corpus.columns)
    return corpus.withColumn("label_set", label_set(columns)).drop(*columns)


def _weight(weight_col: str | None) -> Column:
    return F.col(weight_col) if weight_col else F.lit(1)


def count_labels(docs: DataFrame) -> LabelCounts:
    """Count documents per label and collect the counts to the driver, enforcing the `MAX_LABELS` limit."""
    counts = (
        docs.select(F.explode(with_total_marker(F.col("label_set"))).alias("label"))
        .groupBy("label")
        .count()
    )
    table = collect_bounded(counts, MAX_LABELS + 1, "the label dictionary").to_pydict()
    by_label = dict(zip(table["label"], table["count"]))
    return LabelCounts(by_label.pop(None, 0), by_label)


def label_targets(corpus: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Return each row's label list, its multi-hot `target` over `dictionary`, and the decoded `label_set`."""
    return (
        corpus.select(
            "row_id", label_list(label_columns(corpus.columns)).alias("labels")
        )
        .withColumn("target", encode_target(F.col("labels"), dictionary))
        .withColumn("label_set", decode_target(F.col("target"), dictionary))
    )


def label_frequency(docs: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count documents per label, with a frequency band and the expected support in a 20% validation split."""
    n_rows = F.col("n_rows")
    expected_val = F.expr("n_rows div 5")
    exploded = docs.withColumn("label", F.explode("label_set"))
    counts = exploded.groupBy("label").agg(F.sum(_weight(weight_col)).alias("n_rows"))
    return counts.select(
        "label",
        (F.row_number().over(Window.orderBy("label")) - 1).alias("label_idx"),
        label_code(F.col("label")).alias("code"),
        n_rows,
        F.when(n_rows < RARE_BELOW, "rare")
        .when(n_rows < MEDIUM_BELOW, "medium")
        .otherwise("common")
        .alias("band"),
        expected_val.alias("expected_val"),
        (expected_val < RELIABLE_SUPPORT).alias("low_support"),
    )


def label_imbalance(frequency: DataFrame) -> DataFrame:
    """Aggregate a `label_frequency` table into a single row of class imbalance statistics."""
    n_rows = F.col("n_rows")
    return frequency.agg(
        F.count("*").alias("n_labels"),
        F.min_by("label", F.struct(-n_rows, "label")).alias("commonest_label"),
        F.min_by("label", F.struct(n_rows, "label")).alias("rarest_label"),
        (F.max(n_rows) / F.min(n_rows)).alias("imbalance"),
        F.avg(n_rows).alias("mean_frequency"),
        F.count_if(n_rows < RARE_BELOW).alias("n_rare_labels"),
    )


def label_cardinality(docs: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute the histogram and cumulative distribution of the number of labels per document."""
    n_docs = F.sum("n_rows").over(Window.partitionBy())
    histogram = docs.groupBy(F.size("label_set").alias("n_labels")).agg(
        F.sum(_weight(weight_col)).alias("n_rows")
    )
    return histogram.withColumns(
        {
            "share": F.col("n_rows") / n_docs,
            "cum_share": F.sum("n_rows").over(Window.orderBy("n_labels")) / n_docs,
        }
    )


def type_distribution(docs: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Compute the document count and mean label count per document type, along with the overall mean."""
    n_rows = F.sum(_weight(weight_col))
    mean_labels = F.sum(F.size("label_set") * _weight(weight_col)) / n_rows
    return (
        docs.filter(F.col("doc_type").isNotNull())
        .groupBy("doc_type")
        .agg(n_rows.alias("n_rows"), mean_labels.alias("mean_labels"))
        .withColumn("overall_mean_labels", docs.agg(mean_labels).scalar())
    )


def _pair_counts(docs: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count documents per ordered pair of co-occurring labels, including self-pairs.

    Pairs are generated once per distinct label set, whose size is bounded by the number of label columns.
    """
    return (
        docs.groupBy("label_set")
        .agg(F.sum(_weight(weight_col)).alias("count"))
        .withColumn("label_a", F.explode_outer("label_set"))
        .withColumn("label_b", F.explode_outer("label_set"))
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("n_rows"))
        .filter(F.col("label_a").isNotNull())
    )


def label_cooccurrence(
    docs: DataFrame, dictionary: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return the full symmetric co-occurrence matrix as (label_a, label_b, n_rows), with a zero diagonal."""
    # Every label co-occurs with itself, so its diagonal entry can be exploded to zero-fill its matrix row.
    on_diagonal = F.col("label_a") == F.col("label_b")
    cells = _pair_counts(docs, weight_col).select(
        "label_a",
        F.when(on_diagonal, 0).otherwise(F.col("n_rows")).alias("n_rows"),
        F.explode(
            F.when(on_diagonal, string_array(dictionary)).otherwise(F.array("label_b"))
        ).alias("partner"),
    )
    return cells.groupBy("label_a", F.col("partner").alias("label_b")).agg(
        F.sum("n_rows").alias("n_rows")
    )


def top_label_pairs(docs: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequently co-occurring pairs of distinct labels."""
    sort_keys = [F.desc("n_rows"), "label_a", "label_b"]
    top_pairs = (
        _pair_counts(docs)
        .filter(F.col("label_a") < F.col("label_b"))
        .orderBy(*sort_keys)
        .limit(k)
    )
    return top_pairs.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        "label_a",
        "label_b",
        label_code(F.col("label_a")).alias("code_a"),
        label_code(F.col("label_b")).alias("code_b"),
        "n_rows",
    )


def split_support(docs: DataFrame) -> DataFrame:
    """Count training and validation documents per label, based on the `split` column."""
    return (
        docs.select("split", F.explode_outer("label_set").alias("label"))
        .groupBy("label")
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in ("train", "val")
            ]
        )
        .filter(F.col("label").isNotNull())
    )


def extreme_labels(docs: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent and `k` least frequent labels in the training split."""

    def rank_labels(side: str, order: Column) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(order, "label")).alias("place"),
        )

    ranks = F.array(
        rank_labels("commonest", F.desc("n_train")),
        rank_labels("rarest", F.asc("n_train")),
    )
    return (
        split_support(docs)
        .withColumn("places", ranks)
        .select(F.inline("places"), "label", "n_train", "n_val")
        .filter(F.col("place") <= k)
    )


def balanced_weights(docs: DataFrame) -> DataFrame:
    """Compute per-label class weights that give positive and negative training rows equal total weight."""
    n_train = docs.filter(F.col("split") == "train").agg(F.count("*")).scalar()
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    counts = (
        split_support(docs)
        .select("label", F.col("n_train").alias("n_pos"))
        .withColumn("n_neg", n_train - n_pos)
    )
    return counts.withColumns(
        {
            "pos_weight": F.try_divide(n_pos + n_neg, 2 * n_pos),
            "neg_weight": F.try_divide(n_pos + n_neg, 2 * n_neg),
        }
    )
