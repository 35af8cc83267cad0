"""Multi-label metrics and error analysis.

`predictions` has one row per document and grouping key, with the true `label_set` and the `predicted` labels.
The optional `keys` allow multiple runs, folds, configurations or document types to be evaluated in one pass.
Only a document's actual and predicted labels are exploded; true negatives are derived by subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant, string_array, with_total_marker
from tagloom.functions.labels import label_code
from tagloom.functions.numbers import correlation, f1_score, safe_divide, total
from tagloom.operators.labels import RELIABLE_SUPPORT, LabelCounts

METRICS = ("hamming_loss", "f1_micro", "f1_macro", "jaccard", "exact_match")
# Decimal places used when logging metrics and selecting the best candidate.
METRIC_DECIMALS = 4

# Exclusive upper F1 thresholds for the "weak" and "fair" bands.
WEAK_F1 = 0.3
FAIR_F1 = 0.6
MIN_GROUP_DOCS = 5

_COUNTS = ("tp", "fp", "fn")


def _f1(suffix: str = "") -> Column:
    return f1_score(*[F.col(name + suffix) for name in _COUNTS])


def explode_null_label(labels: Sequence[str]) -> Column:
    """Explode an aggregate row with a null `label` into one row per dictionary label; other rows keep their label.

    This ensures that labels with no occurrences still get a row, along with their group's totals.
    """
    return F.explode(
        F.when(F.isnull("label"), string_array(labels)).otherwise(F.array("label"))
    )


def _outcome_counts(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count tp, fp and fn per key and label. The null-label row contains the document-level totals."""
    n_union = F.size("touched")
    n_intersection = F.size("label_set") + F.size("predicted") - n_union
    label = F.col("label")
    is_actual = F.array_contains("label_set", label)
    is_predicted = F.array_contains("predicted", label)
    return (
        predictions.select(
            *keys,
            "label_set",
            "predicted",
            F.array_union("label_set", "predicted").alias("touched"),
        )
        .withColumns(
            {
                "jaccard": safe_divide(n_intersection, n_union),
                "is_exact": n_intersection == n_union,
            }
        )
        .withColumn("label", F.explode(with_total_marker(F.col("touched"))))
        .groupBy(*keys, "label")
        .agg(
            F.count_if(is_actual & is_predicted).alias("tp"),
            F.count_if(~is_actual & is_predicted).alias("fp"),
            F.count_if(is_actual & ~is_predicted).alias("fn"),
            F.count_if(label.isNull()).alias("n_docs"),
            F.count_if(label.isNull() & F.col("is_exact")).alias("n_exact"),
            F.sum(F.when(label.isNull(), F.col("jaccard"))).alias("jaccard"),
        )
    )


def evaluate(
    predictions: DataFrame, n_labels: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute n_docs, n_cells, n_actual, total tp, fp and fn, and the five `METRICS` per key, treating 0/0 as 0.

    Hamming loss and macro F1 are averaged over all `n_labels` dictionary labels, including those absent from a group.
    """
    totals = [
        total(name).alias(name) for name in (*_COUNTS, "n_docs", "n_exact", "jaccard")
    ]
    sums = (
        _outcome_counts(predictions, keys)
        .groupBy(*keys)
        .agg(*totals, total(_f1()).alias("f1"))
    )
    n_docs = F.col("n_docs")
    return sums.select(
        *keys,
        n_docs,
        (n_docs * n_labels).alias("n_cells"),
        (F.col("tp") + F.col("fn")).alias("n_actual"),
        *_COUNTS,
        safe_divide(F.col("fp") + F.col("fn"), n_docs * n_labels).alias("hamming_loss"),
        _f1().alias("f1_micro"),
        safe_divide(F.col("f1"), F.lit(n_labels)).alias("f1_macro"),
        safe_divide(F.col("jaccard"), n_docs).alias("jaccard"),
        safe_divide(F.col("n_exact"), n_docs).alias("exact_match"),
    )


def mark_best(results: DataFrame, tie_breaker: str) -> DataFrame:
    """Add `is_best`, flagging the row with the lowest rounded `hamming_loss`. Expects one row per candidate."""
    rank_window = Window.orderBy(
        F.bround("hamming_loss", METRIC_DECIMALS).asc_nulls_last(), tie_breaker
    )
    return results.withColumn("is_best", F.row_number().over(rank_window) == 1)


def classification_report(
    predictions: DataFrame, labels: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, F1 band and a low-support flag per key and dictionary label."""
    tp, fp, fn = map(F.col, _COUNTS)
    return (
        _outcome_counts(predictions, keys)
        .withColumn("label", explode_null_label(labels))
        .groupBy(*keys, "label")
        .agg(*[F.sum(name).alias(name) for name in (*_COUNTS, "n_docs")])
        .select(
            *keys,
            "label",
            *_COUNTS,
            (F.col("n_docs") - tp - fp - fn).alias("tn"),
            (tp + fn).alias("support"),
            safe_divide(tp, tp + fp).alias("precision"),
            safe_divide(tp, tp + fn).alias("recall"),
            _f1().alias("f1"),
            F.when(_f1() < WEAK_F1, "weak")
            .when(_f1() < FAIR_F1, "fair")
            .otherwise("good")
            .alias("band"),
            (tp + fn < RELIABLE_SUPPORT).alias("unreliable"),
        )
    )


def error_totals(report: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a `classification_report` into actual, predicted and error counts, per label and overall."""
    tp, fp, fn = map(F.col, _COUNTS)
    scopes = F.stack(
        F.lit(2), F.lit("label"), F.col("label"), F.lit("total"), F.lit("")
    )
    n_docs = F.max(tp + fp + fn + F.col("tn"))
    return (
        report.select(*keys, scopes.alias("scope", "label"), *_COUNTS, "tn")
        .groupBy(*keys, "scope", "label")
        .agg(
            F.sum(tp + fn).alias("n_actual"),
            F.sum(tp + fp).alias("n_predicted"),
            F.sum(fp).alias("fp"),
            F.sum(fn).alias("fn"),
            (F.sum(fp) / n_docs).alias("fp_per_doc"),
            (F.sum(fn) / n_docs).alias("fn_per_doc"),
        )
    )


def label_difficulty(
    report: DataFrame, corpus_counts: LabelCounts, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each label's F1, training support and validation support from a `classification_report`.

    Training support is the label's corpus count minus its support in the evaluated rows.
    """
    corpus_support = constant(corpus_counts.by_label, "map<string,bigint>")[
        F.col("label")
    ]
    train_support = (corpus_support - F.col("support")).alias("train_support")
    return report.select(
        *keys, "label", "f1", train_support, F.col("support").alias("val_support")
    )


def hardest_labels(
    difficulty: DataFrame, keys: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the `k` labels with the lowest F1 per key from a `label_difficulty` table."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("f1", "label"))
    ranked = difficulty.select(
        *keys, rank.alias("place"), "label", "f1", "train_support", "val_support"
    )
    return ranked.filter(F.col("place") <= k)


def support_f1_correlation(
    difficulty: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation between training support and F1 across labels."""
    return difficulty.groupBy(*keys).agg(
        F.count("*").alias("n_labels"),
        F.count_if(F.col("f1") == 0).alias("n_zero_f1"),
        correlation(F.col("train_support"), F.col("f1")).alias("pearson_r"),
    )


def label_count_correlation(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation between actual and predicted label counts across documents."""
    n_actual = F.size("label_set")
    n_predicted = F.size("predicted")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_docs"),
        F.avg(n_actual).alias("mean_actual"),
        F.avg(n_predicted).alias("mean_predicted"),
        correlation(n_actual, n_predicted).alias("pearson_r"),
    )


def prediction_diff(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the actual, predicted, extra and missed label codes for each document."""

    def to_codes(labels_col: str) -> Column:
        return F.sort_array(F.array_distinct(F.transform(labels_col, label_code)))

    codes = predictions.select(
        *keys,
        "row_id",
        to_codes("label_set").alias("actual"),
        to_codes("predicted").alias("predicted"),
    )
    return codes.withColumns(
        {
            "extra": F.array_except("predicted", "actual"),
            "missed": F.array_except("actual", "predicted"),
            "is_exact": F.col("actual") == F.col("predicted"),
        }
    )


def metrics_by_type(
    predictions: DataFrame,
    n_labels: int,
    keys: Sequence[str] = (),
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Run `evaluate` per non-null doc_type with at least `min_docs` documents, and add the loss over all documents."""
    window = Window.partitionBy(*keys)
    overall_loss = safe_divide(
        F.sum(F.col("fp") + F.col("fn")).over(window), F.sum("n_cells").over(window)
    )
    return (
        evaluate(predictions, n_labels, [*keys, "doc_type"])
        .withColumn("overall_loss", overall_loss)
        .withColumn("above_overall", F.col("hamming_loss") > F.col("overall_loss"))
        .filter(F.col("doc_type").isNotNull() & (F.col("n_docs") >= min_docs))
    )


def type_disparity(type_metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarize the loss gap between the best and worst document types in a `metrics_by_type` table."""
    loss = F.col("hamming_loss")
    return type_metrics.groupBy(*keys).agg(
        F.count("*").alias("n_types"),
        F.min_by("doc_type", F.struct(loss, "doc_type")).alias("best_type"),
        F.min_by("doc_type", F.struct(-loss, "doc_type")).alias("worst_type"),
        F.min(loss).alias("best_loss"),
        F.max(loss).alias("worst_loss"),
        (F.max(loss) - F.min(loss)).alias("loss_range"),
        F.try_divide(F.max(loss), F.min(loss)).alias("loss_ratio"),
        F.max("overall_loss").alias("overall_loss"),
        F.count_if("above_overall").alias("n_above"),
    )


def compare_runs(
    predictions: DataFrame, labels: Sequence[str], run_col: str = "run_name"
) -> DataFrame:
    """Compare per-label errors and F1 for each pair of runs, on the documents scored by both.

    Documents are pre-aggregated by pattern: which runs scored them, which of those predicted the label, and
    whether it is a true label. Runs are then paired over this small set of patterns instead of per document.
    """
    label = F.col("label")
    positive_predictions = F.filter(
        "verdicts", lambda prediction: F.array_contains(prediction["predicted"], label)
    )
    pattern_counts = (
        predictions.groupBy("row_id")
        .agg(
            F.first("label_set").alias("label_set"),
            F.sort_array(
                F.collect_list(F.struct(F.col(run_col).alias("run"), "predicted"))
            ).alias("verdicts"),
        )
        .withColumn(
            "label",
            F.explode(
                with_total_marker(
                    F.array_union("label_set", F.flatten("verdicts.predicted"))
                )
            ),
        )
        .select(
            label,
            F.array_contains("label_set", label).alias("held"),
            F.col("verdicts.run").alias("runs"),
            positive_predictions["run"].alias("givers"),
        )
        .groupBy("label", "held", "runs", "givers")
        .count()
    )

    def count_docs_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    is_actual = F.col("held")
    agg_exprs = [count_docs_where(is_actual).alias("support")]
    for suffix in ("a", "b"):
        is_predicted = F.array_contains("givers", F.col(f"run_{suffix}"))
        outcomes = (
            is_actual & is_predicted,
            ~is_actual & is_predicted,
            is_actual & ~is_predicted,
        )
        agg_exprs += [
            count_docs_where(outcome).alias(f"{name}_{suffix}")
            for name, outcome in zip(_COUNTS, outcomes)
        ]
    return (
        pattern_counts.withColumn("run_a", F.explode_outer("runs"))
        .withColumn(
            "run_b", F.explode(F.filter("runs", lambda run: run > F.col("run_a")))
        )
        .withColumn("label", explode_null_label(labels))
        .groupBy("run_a", "run_b", "label")
        .agg(*agg_exprs)
        .withColumns(
            {"f1_a": _f1("_a"), "f1_b": _f1("_b"), "f1_delta": _f1("_b") - _f1("_a")}
        )
        .drop("tp_a", "tp_b")
    )


def error_analysis(
    predictions: DataFrame, corpus_counts: LabelCounts, keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build reports that break down a model's errors by label, document type and document."""
    report = classification_report(predictions, corpus_counts.labels, keys)
    return {
        "label_report": report,
        "type_report": metrics_by_type(predictions, len(corpus_counts.labels), keys),
        "hardest_labels": hardest_labels(
            label_difficulty(report, corpus_counts, keys), keys
        ),
        "prediction_diff": prediction_diff(predictions, keys),
    }
