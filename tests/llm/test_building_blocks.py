"""Tests for tokenisation, salted joins and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagloom.cli import all_jobs, build_parser
from tagloom.llm import jobs
from tagloom.llm.blocks import BLOCK_BYTES, compute_num_blocks
from tagloom.llm.bundles import bundle_by_route, unpacked
from tagloom.llm.components import EDGE_SCHEMA, connected_components
from tagloom.llm.sorting import HashIndex, stable_argsort
from tagloom.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    count_words,
    hashed_words,
    iter_slices,
    split_words,
)
from tagloom.plans.joins import look_up, salted_look_up
from tagloom.session import clone_session
from tests.llm.corpora import (
    alphanumeric_words,
    sort_rows,
    min_component_ids,
    spaced_words,
    write_tables,
)

ALL_JOBS = all_jobs([jobs])


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aZ9é漢_ \t\n.\x85", max_size=12), min_size=1),
    st.integers(1, 30),
)
def test_tokenisation_matches_regex_reference(texts, max_bytes):
    array = pa.array(texts, pa.string())
    for char_class, reference_tokeniser in (
        (NON_SPACE, spaced_words),
        (ALPHANUMERIC, alphanumeric_words),
    ):
        actual = []
        for chunk in iter_slices(array, max_bytes):
            words = split_words(array[chunk], char_class)
            tokens = words.vocabulary.take(words.codes).to_pylist()
            actual += [
                tokens[start:stop]
                for start, stop in zip(words.bounds, words.bounds[1:])
            ]
        assert actual == list(map(reference_tokeniser, texts))
        assert count_words(array, char_class).tolist() == list(map(len, actual))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAb \x00é", "x" * 6, "y" * 31])).map("".join)
        | st.none(),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hashed_words(pa.array(texts, pa.string()), NON_SPACE)
    words = [word for text in texts for word in spaced_words(text)]
    assert np.diff(offsets).tolist() == [len(spaced_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_key_sorting_lookup_and_bundling(keys, probe_keys):
    array = np.array(keys, np.int64)
    distinct_keys = sorted(set(keys))
    assert stable_argsort(array).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
    positions = HashIndex(np.array(distinct_keys, np.uint64)).positions(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        distinct_keys.index(key) if key in distinct_keys else -1
        for key in keys + probe_keys
    ]
    bundles = bundle_by_route(array, np.arange(len(keys)))
    assert bundles["route"].to_pylist() == distinct_keys
    assert (
        unpacked(bundles["records"], np.int64).tolist()
        == stable_argsort(array).tolist()
    )


def test_block_size_grows_only_when_hot_hash_shuffle_would_exceed_it():
    assert compute_num_blocks(10**5 * BLOCK_BYTES, BLOCK_BYTES) == 10**5
    assert compute_num_blocks(10**14, BLOCK_BYTES) == 2_500_000


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = clone_session(
        spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 16}
    )
    skewed_df = session.range(0, 6_000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 2 == 1, F.col("id").cast("int"))
    )
    lookup_df = session.createDataFrame(
        [(None, "hot"), (1, "one"), (2, "unused")], "key bigint, name string"
    )
    joined_df = salted_look_up(skewed_df, "key", lookup_df)
    assert sort_rows(joined_df.collect()) == sort_rows(
        look_up(skewed_df, "key", lookup_df).collect()
    )
    assert joined_df.filter("name = 'hot'").count() == 3_000
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 1_500
    )


def test_components_spanning_many_tasks_match_brute_force(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 160)],
        (170, 171),
        (171, 170),
        (180, 180),
    ]
    roots = min_component_ids(list(range(200)), edges)
    components_df = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=60
    )
    assert sorted(components_df.collect()) == [
        (node, roots[node]) for node in sorted({*sum(edges, ())})
    ]


def test_cli_lists_all_thirteen_jobs():
    assert len(ALL_JOBS) == 13 and set(ALL_JOBS) <= set(
        build_parser([jobs]).format_help().split()
    )


@pytest.mark.parametrize("job", ALL_JOBS.values())
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
