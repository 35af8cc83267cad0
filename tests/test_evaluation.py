"""Test metrics, threshold tuning and distribution summaries against small hand-computed examples."""

import random

import pytest
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant
from tagloom.functions.decisions import exclusive_threshold
from tagloom.operators import evaluation, scores, thresholds
from tagloom.operators.distributions import describe, histograms
from tests.helpers import rows_of

LABELS = ["A", "B", "C"]
SCORED_SCHEMA = "row_id long, label_set array<string>, scores array<struct<label: string, score: double>>"


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (["A", "B"], (0.9, 0.2, -0.8)),
        (["A"], (0.4, -0.3, -0.6)),
        (["B"], (-0.2, -0.1, -0.9)),
        (["A"], (0.0, 0.2, -1.5)),
        ([], (-0.7, -0.7, -1.2)),
        (["B"], (0.1, 0.6, -0.4)),
    ]
    documents = [
        (row_id, label_set, list(zip(LABELS, values)))
        for row_id, (label_set, values) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(documents, SCORED_SCHEMA)


def decided(scored_df, label_thresholds, fallback=False):
    return scores.predict_labels(
        scored_df, constant(label_thresholds, "map<string,double>"), fallback
    )


def metrics(predictions_df):
    return rows_of(
        evaluation.evaluate(predictions_df, len(LABELS)).select(*evaluation.METRICS)
    )[0]


def test_default_threshold_and_fallback(scored):
    default_thresholds = dict.fromkeys(LABELS, exclusive_threshold(0.0))
    assert metrics(decided(scored, default_thresholds)) == pytest.approx(
        (4 / 18, 2 / 3, 4 / 9, 5 / 12, 1 / 2)
    )
    fallback_df = (
        decided(scored, default_thresholds, fallback=True)
        .filter("used_fallback")
        .select("row_id", "predicted")
    )
    assert rows_of(fallback_df) == [(3, ["B"]), (5, ["A"])]


@pytest.mark.parametrize(
    "objective, grid_indices, expected",
    [
        ("hamming", [20, 18, 15], (2 / 18, 6 / 7, 4 / 7, 2 / 3, 2 / 3)),
        ("f1", [20, 18, 0], (6 / 18, 2 / 3, 4 / 7, 5 / 12, 1 / 6)),
    ],
)
def test_tuning_breaks_ties_by_lowest_threshold(
    scored, objective, grid_indices, expected
):
    tuned = rows_of(
        thresholds.tune_thresholds(scored, LABELS, objective).select(
            "label", "grid_idx", "threshold"
        )
    )
    assert [grid_idx for _, grid_idx, _ in tuned] == grid_indices
    assert metrics(
        decided(scored, {label: threshold for label, _, threshold in tuned})
    ) == pytest.approx(expected)


def test_candidate_thresholds_are_inclusive_lower_bounds(spark):
    grid = thresholds.build_threshold_grid()
    rows = [(n, ["A"], [("A", value)]) for n, value in enumerate(grid)]
    rows += [
        (100 + n, [], [("A", -exclusive_threshold(-value))])
        for n, value in enumerate(grid)
    ]
    confusion_df = thresholds.evaluate_thresholds(
        spark.createDataFrame(rows, SCORED_SCHEMA), ["A"]
    )
    assert rows_of(confusion_df.select("grid_idx", "tp", "fp", "fn")) == [
        (n, 50 - n, 49 - n, n) for n in range(50)
    ]


def test_mark_best_rounds_half_even_to_four_decimals(spark):
    losses = [("a", 0.03135), ("b", 0.03125), ("c", 0.03116)]
    results_df = spark.createDataFrame(losses, "name string, hamming_loss double")
    assert rows_of(
        evaluation.mark_best(results_df, "name").filter("is_best").select("name")
    ) == [("b",)]


def test_histogram_edges_are_exact_and_constant_column_has_unit_range(spark):
    values_df = spark.createDataFrame([(1,), (9,), (10,), (100,), (1_000,)], "n int")
    bins_df = histograms(
        values_df, {"log": F.col("n"), "constant": F.lit(7)}, logarithmic=["log"]
    )
    assert rows_of(
        bins_df.filter("n_rows > 0").select("measure", "bin_no", "bin_low", "n_rows")
    ) == [
        ("constant", 30, 7.0, 5),
        *[
            ("log", bin_no, pytest.approx(bin_no / 20), 1)
            for bin_no in (0, 19, 20, 40, 59)
        ],
    ]


def test_describe_handles_single_row_and_empty_input(spark):
    assert rows_of(describe(spark.range(5, 6), F.col("id"))) == [
        (1, 5.0, None, 5, 5.0, 5.0, 5.0, 5)
    ]
    assert rows_of(describe(spark.range(0), F.col("id"))) == [(0, *[None] * 7)]
