"""Scalability tests: bounded collects, hot-key skew handling and efficient query plans."""

import os
import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagloom.jobs import audit, labels, profile
from tagloom.jobs.inputs import Inputs
from tagloom.operators.scores import apply_thresholds
from tagloom.plans import bounded, joins, storage
from tagloom.plans.parallel import repartition_small_scan
from tagloom.plans.running import running_totals
from tagloom.session import bind_to_session, clone_session
from tests.helpers import physical_plan, rows_of


def test_running_totals_split_hot_key_across_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = [
        ("hot" if n % 4 else [None, "a", "z"][n % 3], n, n % 7) for n in range(4_000)
    ]
    df = session.createDataFrame(rows, "key string, n int, amount int")
    totals_df = running_totals(
        df,
        ["key"],
        [F.desc("n")],
        {"total": F.col("amount"), "task": F.spark_partition_id()},
    )
    result = rows_of(totals_df.select("n", "key", "total", "task"))[::-1]
    for key in ("hot", None, "a", "z"):
        expected = accumulate(
            amount for row_key, _, amount in reversed(rows) if row_key == key
        )
        assert [total for _, row_key, total, _ in result if row_key == key] == list(
            expected
        )
    assert physical_plan(totals_df).count("Exchange shufflepartitionidpassthrough") == 1
    partition_id_sums = [id_sum for _, row_key, _, id_sum in result if row_key == "hot"]
    assert (
        len(
            {
                curr - prev
                for prev, curr in zip(partition_id_sums, partition_id_sums[1:])
            }
        )
        > 1
    )


def test_apply_thresholds_avoids_skew_above_broadcast_limit(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = clone_session(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 16}
    )
    run = (
        F.when(F.col("id") % 10 > 2, "hot")
        .when(F.col("id") % 10 == 1, "cold")
        .when(F.col("id") % 10 == 2, "lost")
    )
    label_score = F.struct(
        F.lit("A").alias("label"), (F.col("id") % 7 / 7).alias("score")
    )
    scored_df = session.range(0, 4_000, 1, 16).withColumns(
        {"run_name": run, "scores": F.array(label_score)}
    )
    thresholds = [("hot", "A", 0.5), ("cold", "A", 0.2), (None, "A", 0.0)]
    thresholds_df = session.createDataFrame(
        thresholds, "run_name string, label string, threshold double"
    )
    broadcast_df, joined_df = (
        apply_thresholds(scored_df, thresholds_df, ["run_name"], max_broadcast_rows=n)
        for n in (3, 1)
    )
    assert rows_of(joined_df) == rows_of(broadcast_df) and joined_df.count() == 3_200
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 1_400
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") > 0, F.col("id").cast("int"))
    )
    lookup_df = spark.range(0, 20_000, 20).select(
        F.when(F.col("id") > 0, F.col("id")).alias("key")
    )
    candidate_ids = {
        row.id for row in joins.bloom_prefilter(df, "key", lookup_df, 1_000).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 1_400

    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 32)
    candidate_ids = {
        row.id for row in joins.bloom_prefilter(df, "key", lookup_df, 1_000).collect()
    }
    assert candidate_ids >= set(range(0, 20_000, 20)) and len(candidate_ids) < 11_000
    assert joins.bloom_prefilter(df, "key", lookup_df, 2_000) is df


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, how
):
    keys = ["hot"] * 50 + [None, "cold", "unknown"]
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(list(values.items()), "key string, value int")
    expected = [
        (n, key, values.get(key))
        for n, key in enumerate(keys)
        if how == "left" or key in values
    ]
    assert rows_of(joins.look_up(df, "key", lookup_df, how)) == expected
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert rows_of(joins.look_up(df, "key", lookup_df, how)) == expected


def test_collect_and_broadcast_respect_row_limits(spark):
    assert bounded.collect_bounded(spark.range(3), 3, "three").num_rows == 3
    with pytest.raises(bounded.TooLargeError, match="four has more than 3 rows"):
        bounded.collect_bounded(spark.range(4), 3, "four")
    large_df = spark.range(4)
    assert bounded.broadcast_if_small(large_df, 3) is large_df
    assert rows_of(bounded.broadcast_if_small(large_df, 4)) == rows_of(large_df)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert os.path.dirname(storage.new_temp_path(spark, "scratch")) == checkpoint_dir
    assert rows_of(storage.checkpoint(spark.range(2))) == [(0,), (1,)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(storage.files, "default_scratch", lambda _: "file:/scratch")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism).toDF("row_id")
    assert repartition_small_scan(df) is df and "Exchange" in physical_plan(
        repartition_small_scan(df.coalesce(1))
    )


def test_tagging_avoids_shuffle_and_strips_html_once(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    model = inputs.saved_model()
    for result_df in (model.tag(inputs.unlabelled), model.explain(inputs.unlabelled)):
        plan = physical_plan(result_df)
        assert "Exchange" not in plan and plan.count("(script|style)") == 1


def test_profiling_jobs_scan_corpus_once(spark, tiny_dir):
    for job in (
        profile.text_length_stats,
        profile.length_histograms,
        profile.top_terms_weighted,
    ):
        assert physical_plan(job(spark, tiny_dir)).count("FileScan") == 1


def test_temp_table_cleanup_deletes_only_its_own_files(spark):
    other_df = storage.stored(spark.range(3))
    with storage.stored_briefly(
        spark.range(4).withColumn("part", F.col("id") % 2), "part"
    ) as temp_df:
        assert rows_of(temp_df.filter("part = 1")) == [(1, 1), (3, 1)]
        paths = [path.removeprefix("file://") for path in temp_df.inputFiles()]
        assert all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths)) and other_df.count() == 3


def test_bind_to_session_uses_target_config_and_preserves_cache(spark):
    with storage.cached(spark.range(5)) as df:
        session = clone_session(
            spark,
            {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False},
        )
        bound_df = bind_to_session(df, session)
        assert bound_df.repartition("id").rdd.getNumPartitions() == 3 and rows_of(
            bound_df
        ) == rows_of(df)
        assert "InMemoryTableScan" in physical_plan(bound_df)
