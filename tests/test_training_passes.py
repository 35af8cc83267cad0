"""Tests for driver and executor resource usage during a pass over the training set."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from tagloom.features.vectors import FeatureShape, backward, to_feature_block
from tagloom.learning import linear
from tagloom.learning.base import TrainingSet
from tagloom.plans import blocks, storage


@pytest.fixture
def traced_memory():
    tracemalloc.start()
    yield tracemalloc.get_traced_memory
    tracemalloc.stop()


def test_driver_receives_single_aggregate_regardless_of_task_count(
    spark, monkeypatch, traced_memory
):
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 10)

    def compute_partial_sums(ids, n_weights):
        return np.arange(n_weights) * ids.sum(), np.array([len(ids)])

    with blocks.Blocks(
        spark.range(120), lambda batch: batch["id"].to_numpy()
    ) as dataset:
        tracemalloc.clear_traces()
        gradient, [n_rows] = dataset.total(compute_partial_sums, 500_001)
        _, peak_bytes = traced_memory()
    assert n_rows == 120 and np.array_equal(
        gradient, np.arange(500_001) * sum(range(120))
    )
    assert peak_bytes < 4 * gradient.nbytes


def test_empty_partitions_do_not_affect_total(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    with blocks.Blocks(spark.range(0, 80, 1, 8).filter("id >= 65"), len) as dataset:
        [total] = dataset.total(lambda n_rows, _: (np.full((3, 2), n_rows),))
    assert total.tolist() == [[15, 15]] * 3


def test_large_blocks_round_trip_through_small_checkpoint_rows(spark, monkeypatch):
    max_row_sizes = []

    def checkpoint_spy(df):
        checkpointed_df = storage.checkpoint(df)
        max_row_sizes.append(checkpointed_df.agg(F.max(F.length("value"))).first()[0])
        return checkpointed_df

    monkeypatch.setattr(blocks, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    with blocks.Blocks(
        spark.range(0, 50_000, 1, 2), lambda batch: np.arange(300_001) * len(batch)
    ) as dataset:
        total, [n_blocks] = dataset.total(lambda block, _: (block, np.ones(1)))
    assert n_blocks > 2 and np.array_equal(total, np.arange(300_001) * 50_000)
    assert max(max_row_sizes) < 2**18


def test_blocks_are_persisted_to_disk_and_loaded_once(spark, monkeypatch):
    original_persist = RDD.persist
    storage_levels = []
    n_reads = spark.sparkContext.accumulator(0)

    def persist_spy(rdd, level):
        storage_levels.append(level)
        return original_persist(rdd, level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    monkeypatch.setattr(blocks, "return_freed_memory", lambda: n_reads.add(1))
    with blocks.Blocks(
        spark.range(0, 10, 1, 2), lambda batch: np.array([len(batch)])
    ) as dataset:
        n_reads.value = 0
        totals = [dataset.total(lambda block, _: (block,)) for _ in range(2)]
        dataset.update(lambda block: block * 3)
        totals.append(dataset.total(lambda block, _: (block,)))
    assert [total.item() for (total,) in totals] == [10, 10, 30] and n_reads.value == 2
    assert [(level.useMemory, level.useDisk) for level in storage_levels] == [
        (False, True)
    ] * 2


def test_task_count_is_rounded_up_to_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(blocks, "MAX_ROWS_PER_TASK", 10)
    n_cores = spark.sparkContext.defaultParallelism
    with blocks.Blocks(spark.range(0, 10 * n_cores + 1, 1, 1), len) as dataset:
        [total] = dataset.total(lambda n_rows, _: (np.array([n_rows, 1]),))
    assert total.tolist() == [10 * n_cores + 1, 2 * n_cores]


def test_training_features_are_cast_to_float32_before_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(linear, "Blocks", lambda df, _: df)
    train_df = (
        spark.range(1)
        .toDF("row_id")
        .withColumns({"weights": F.array(F.lit(0.1)), "dense": F.array(F.lit(0.7))})
    )
    result_df = linear.build_training_blocks(
        TrainingSet(train_df, FeatureShape(1, 1), 0)
    )
    assert result_df.dtypes == [("weights", "array<float>"), ("dense", "array<float>")]
    assert tuple(result_df.first()) == (
        [float(np.float32(0.1))],
        [float(np.float32(0.7))],
    )


def test_block_gradient_is_computed_without_copying(traced_memory):
    batch = pa.record_batch(
        {
            "indices": [[0, 7], [7]],
            "weights": [[1.0, 2.0], [3.0]],
            "dense": [[4.0], [5.0]],
        }
    )
    block = to_feature_block(batch, 20_000, 1)
    tracemalloc.clear_traces()
    gradient = backward(block, np.ones((2, 50), np.float32))
    assert traced_memory()[1] < 1.5 * gradient.nbytes
    assert (
        gradient[[0, 7, -2, -1], 0].tolist() == [1, 5, 9, 2]
        and np.count_nonzero(gradient) == 4 * 50
    )


def test_workers_release_memory_after_building_and_reading_blocks(spark, monkeypatch):
    n_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(blocks, "return_freed_memory", lambda: n_calls.add(1))
    with blocks.Blocks(spark.range(0, 10, 1, 2), len) as dataset:
        assert n_calls.value == 2
        dataset.total(lambda n_rows, _: (np.array([n_rows]),))
    assert n_calls.value == 4
