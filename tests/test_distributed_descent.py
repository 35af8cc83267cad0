"""Test that large fits run optimizer steps on executors, so data collected to the driver does not grow per pass."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tagloom.features.vectors import FeatureShape
from tagloom.learning import distributed_descent, linear
from tagloom.learning.base import TrainingSet
from tagloom.learning.calibration import CalibratedSVM
from tagloom.learning.linear import LinearSVM, Logistic
from tagloom.plans import blocks


def generate_rows(spark, n_rows, n_sparse):
    """Build a training set with one sparse and one dense value per row. Two labels vary; the third is always 0."""
    row_id = F.col("row_id")
    term_idx = row_id % n_sparse
    dense_value = F.sin(row_id)
    columns = {
        "indices": F.array(term_idx.cast("int")),
        "weights": F.array(1 + F.cos(row_id) / 2),
        "dense": F.array(dense_value),
        "target": F.array(
            term_idx % 3 + dense_value > 1, row_id % 7 == 0, F.lit(False)
        ).cast("array<int>"),
        "row_weight": 1.0 + row_id % 2,
    }
    return TrainingSet(
        spark.range(0, n_rows, 1, 4).toDF("row_id").withColumns(columns),
        FeatureShape(n_sparse, 1),
        3,
    )


def force_distributed_fit(monkeypatch):
    monkeypatch.setattr(linear, "FEW_ROWS", 0)
    monkeypatch.setattr(linear, "FEW_WEIGHTS", 0)
    monkeypatch.setattr(distributed_descent, "WEIGHTS_PER_GROUP", 20)
    monkeypatch.setattr(distributed_descent, "PASSES_PER_CHECKPOINT", 2)


def test_bytes_collected_to_driver_do_not_grow_with_pass_count(spark, monkeypatch):
    training = generate_rows(spark, 24_000, 10_000)
    collect = RDD.collect
    collected_bytes = []

    def spy_collect(rdd):
        items = collect(rdd)
        collected_bytes[-1] += len(pickle.dumps(items))
        return items

    monkeypatch.setattr(RDD, "collect", spy_collect)
    coefficients = []
    for n_passes in (2, 5):
        collected_bytes.append(0)
        coefficients.append(Logistic(max_iter=n_passes).fit(training).coefficients)
    assert not np.array_equal(*coefficients)
    assert collected_bytes[1] - collected_bytes[0] < coefficients[0].nbytes / 100


@pytest.mark.parametrize(
    "learner",
    [
        LinearSVM(c=0.1, balanced=True),
        Logistic(max_iter=0),
        CalibratedSVM(n_folds=2, max_iter=3),
    ],
)
def test_distributed_fit_matches_driver_fit(spark, monkeypatch, learner):
    training = generate_rows(spark, 120, 10)
    expected = learner.fit(training).coefficients
    force_distributed_fit(monkeypatch)
    np.testing.assert_allclose(
        learner.fit(training).coefficients, expected, rtol=0, atol=1e-6
    )


def test_multilevel_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    training = generate_rows(spark, 120, 10)
    training = replace(training, rows=training.rows.filter("row_id >= 30"))
    expected = Logistic(max_iter=3).fit(training).coefficients
    force_distributed_fit(monkeypatch)
    np.testing.assert_allclose(
        Logistic(max_iter=3).fit(training).coefficients, expected, rtol=0, atol=1e-6
    )


def test_fit_recovers_from_cache_eviction_and_unpersists_all_rdds(spark, monkeypatch):
    training = generate_rows(spark, 120, 10)
    persist = RDD.persist
    sliced_total = blocks.Blocks.sliced_total
    cached_rdds = []
    expected = Logistic(max_iter=4).fit(training).coefficients

    def spy_persist(rdd, storage_level):
        cached_rdds.append(rdd)
        return persist(rdd, storage_level)

    def evict_and_aggregate(*args):
        for rdd in cached_rdds:
            if rdd.is_cached:
                persist(rdd.unpersist(blocking=True))
        return sliced_total(*args)

    force_distributed_fit(monkeypatch)
    monkeypatch.setattr(RDD, "persist", spy_persist)
    monkeypatch.setattr(blocks.Blocks, "sliced_total", evict_and_aggregate)
    np.testing.assert_allclose(
        Logistic(max_iter=4).fit(training).coefficients, expected, rtol=0, atol=1e-6
    )
    assert sum(rdd.isCheckpointed() for rdd in cached_rdds) == 2 and not any(
        rdd.is_cached for rdd in cached_rdds
    )
