"""Tests for splits, folds and samples, checked against an in-memory sort by salted hash."""

from collections import Counter
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tagloom.operators import sampling
from tests.helpers import physical_plan, rows_of


def sort_by_salted_hash(ids, salt):
    return sorted(
        ids, key=lambda row_id: (md5(f"{salt}:{row_id}".encode()).hexdigest(), row_id)
    )


def make_id_df(spark, ids):
    return spark.createDataFrame([(row_id,) for row_id in ids], "row_id long")


@pytest.mark.parametrize(
    "n, share, n_val",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (7, 0, 0), (7, 1, 7)],
)
def test_split_sizes_are_exact_for_any_fraction_and_seed(spark, n, share, n_val):
    ids = [(i - 3) * 2**33 for i in range(n)]
    split = dict(
        rows_of(
            sampling.with_split(make_id_df(spark, ids).repartition(3), share, seed=7)
        )
    )
    assert [split[row_id] for row_id in sort_by_salted_hash(ids, 7)] == [
        "val"
    ] * n_val + ["train"] * (n - n_val)


def test_fold_boundaries_are_exact_with_multiple_histogram_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_HISTOGRAM_CELLS", 16)
    folds_df = sampling.with_fold(spark.range(5_003).toDF("row_id"), 5)
    folds = dict(rows_of(folds_df))
    assert [folds[row_id] for row_id in sort_by_salted_hash(folds, 42)] == sorted(
        [1, 2, 3] + [1, 2, 3, 4, 5] * 1_000
    )
    assert "Exchange" not in physical_plan(folds_df)


def test_more_folds_than_rows(spark):
    assert sorted(
        fold for _, fold in rows_of(sampling.with_fold(make_id_df(spark, [1, 2]), 5))
    ) == [1, 2]


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.with_split(make_id_df(spark, [1] * 10))


def test_sample_sizes_are_clamped_between_min_rows_and_table_size(spark):
    rows = rows_of(
        sampling.with_draws(spark.range(40).toDF("row_id"), [10, 50, 100], min_rows=10)
    )
    for pct, size in {10: 10, 50: 20, 100: 40}.items():
        assert {row_id for row_id, samples in rows if pct in samples} == set(
            sort_by_salted_hash(range(40), f"42:{pct}")[:size]
        )
    assert all(
        samples == [10]
        for _, samples in rows_of(
            sampling.with_draws(spark.range(40).toDF("row_id"), [10])
        )
    )


def test_stratified_folds_balance_each_class_per_label(spark):
    row_id = F.col("id")
    target = F.array(row_id < 3, row_id < 52, F.lit(False)).cast("array<int>")
    docs_df = spark.range(203).select(row_id.alias("row_id"), target.alias("target"))
    rows = rows_of(sampling.with_stratified_folds(docs_df, n_labels=3, k=5))
    sizes = Counter(
        (label, targets[label], folds[label])
        for _, targets, folds in rows
        for label in range(3)
    )
    for label in range(3):
        for target_class in (0, 1):
            fold_sizes = [sizes[label, target_class, fold] for fold in range(1, 6)]
            assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sum(sizes.values()) == 3 * 203 and {fold for *_, fold in sizes} == {
        1,
        2,
        3,
        4,
        5,
    }


def test_oversampling_respects_rare_label_threshold_and_factor(spark):
    label_sets = [["rare", "rarer"], ["edge"], ["edge"], []] + [["common"]] * 6
    docs_df = spark.createDataFrame(
        list(enumerate(label_sets)), "row_id long, label_set array<string>"
    )
    train_df = sampling.with_oversampling_counts(docs_df, rare_share=0.2, factor=3)
    assert rows_of(sampling.oversampling_report(train_df)) == [
        ("common", 6, 6),
        ("edge", 2, 2),
        ("rare", 1, 3),
        ("rarer", 1, 3),
        (None, 10, 12),
    ]
