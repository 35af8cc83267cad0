"""Tests of benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import joins
from tagloom.llm.decontamination import find_contamination, remove_contaminated
from tagloom.llm.jobs import find_benchmark_overlap, read_table
from tagloom.llm.suffix_array import SuffixArray
from tagloom.llm.words import map_shards
from tagloom.session import clone_session
from tests.helpers import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    alphanumeric_words,
    sort_rows,
    random_words,
    read_rows,
    write_tables,
)


def expected_rows(documents, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if words := alphanumeric_words(text):
            for start in range(max(1, len(words) - 9)):
                items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text, *_ in documents:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_items = set()
        for length in {len(ngram) for ngram in items_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_items))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_items
        ), digest, bool(matched_positions)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert SuffixArray(np.array(symbols)).starts.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_overlap_matches_brute_force(spark, tmp_path, tiny_dir):
    rng = random.Random(6)
    documents = [(1_000 + n, " ".join(random_words(rng, n, 2))) for n in range(80)]
    documents += [*EDGE_CASE_DOCUMENTS, *read_rows(tiny_dir, "documents")]
    benchmark = [
        (95 + n, ", ".join(random_words(rng, rng.choice([7, 10, 30]), 2)).upper())
        for n in range(10)
    ]
    benchmark += [
        (200, None),
        (201, "?"),
        (202, "and again " * 20_000),
        (None, "row twice"),
    ]
    benchmark += [benchmark[0], (95, "12 34"), *read_rows(tiny_dir, "benchmark")]
    actual = find_benchmark_overlap(
        spark, write_tables(tmp_path, documents=documents, benchmark=benchmark)
    )
    assert sort_rows(row[:6] for row in actual.collect()) == sort_rows(
        expected_rows(documents, benchmark)
    )


def test_longest_matches_and_offsets_are_independent_of_shard_and_block_size(
    spark, tmp_path
):
    words = [f"w{n}" for n in range(40)]
    texts = [["x", *words[5:30], "y", *words[:10]], words[:5], words[5:14]]
    documents = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[(7, " ".join(words)), (8, "w29 y"), (9, "z")],
    )
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    for sizes in ({}, {"shard_bytes": 1, "block_bytes": 80}):
        rows = find_contamination(docs, benchmark, **sizes).orderBy("doc_id").collect()
        assert [row.matches for row in rows] == [
            [(1, 25, 7, 5), (25, 2, 8, 0), (27, 10, 7, 0)],
            [],
            [],
        ]
        clean_docs = remove_contaminated(docs, benchmark, **sizes)
        assert sort_rows(clean_docs.collect()) == sort_rows(
            docs.filter("doc_id > 0").collect()
        )


def test_finds_longest_match_when_item_repeats_a_passage(spark, tmp_path):
    repeated, suffix = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("r", 30), ("b", 50))
    )
    documents = [(0, f"{repeated} {suffix}"), (1, f"a {repeated} {suffix}")]
    data_dir = write_tables(
        tmp_path,
        documents=documents,
        benchmark=[(7, f"a {repeated} x {repeated} {suffix}")],
    )
    assert [
        row.longest_match for row in find_benchmark_overlap(spark, data_dir).collect()
    ] == [80, 80]


def test_contamination_in_repetitive_texts_matches_brute_force(spark):
    rng = random.Random(7)
    texts, items = (
        [random_words(rng, size, 2) for size in sizes]
        for sizes in (range(60), (4, 8, 20, 50, 90))
    )
    docs = spark.createDataFrame(
        list(enumerate(map(" ".join, texts))), "doc_id int, text string"
    )
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id int, text string"
    )
    for row in find_contamination(docs, benchmark, window=4).collect():
        text, expected = texts[row.doc_id], []
        for item_id, item in enumerate(map("".join, items)):
            previous_end = 0
            for start in range(len(text)):
                end = max(
                    stop
                    for stop in range(start, len(text) + 1)
                    if "".join(text[start:stop]) in item
                )
                if end > previous_end and end - start >= 4:
                    expected.append(
                        (
                            start,
                            end - start,
                            item_id,
                            item.index("".join(text[start:end])) // 2,
                        )
                    )
                previous_end = end
        assert row.matches == sorted(expected)


def test_corpus_is_searched_once_without_shuffle(spark, tiny_dir):
    docs, benchmark = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for operator in (find_contamination, remove_contaminated):
        plan = physical_plan(operator(docs, benchmark))
        assert "Exchange" not in plan and plan.count("apply(") == 1


def test_shard_can_span_multiple_arrow_batches(spark):
    df = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}
    ).range(0, 200, 1, 1)
    texts = df.selectExpr("rpad(id, 100000, 'x') AS text")
    sizes = texts.select(
        map_shards(lambda shard: pa.repeat(len(shard), len(shard)), "bigint", 9_000_000)
    ).collect()
    assert [size for (size,) in sizes] == [80] * 160 + [40] * 40


def test_only_matches_are_materialized_between_benchmark_blocks(
    spark, tiny_dir, monkeypatch
):
    stored_columns, original_stored = [], joins.stored
    monkeypatch.setattr(
        joins,
        "stored",
        lambda df: stored_columns.extend(df.columns) or original_stored(df),
    )
    docs, benchmark = (
        spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    n_bytes = sum(len(text) for _, text in read_rows(tiny_dir, "benchmark"))
    multi_block_df = find_contamination(docs, benchmark, block_bytes=n_bytes // 2)
    assert sorted(multi_block_df.collect()) == sorted(
        find_contamination(docs, benchmark).collect()
    )
    assert (
        stored_columns
        and "text" not in stored_columns
        and "ExistingRDD" not in physical_plan(multi_block_df)
    )
