"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tagloom.llm import near_duplicates
from tagloom.llm.jobs import group_near_duplicates, read_table
from tagloom.llm.near_duplicates import NearDuplicates
from tagloom.llm.prefix_filter import build_candidate_pools
from tagloom.llm.shingles import ShingleSets, band_keys, fast_sketches
from tagloom.plans import joins
from tests.helpers import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    random_words,
    read_rows,
    min_component_ids,
    spaced_words,
    write_tables,
)


def shingle_sets_and_edges(documents, shingle_size):
    texts = [spaced_words(text) for _, text, *_ in documents]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    return shingle_sets, [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]


def expected_rows(documents, shingle_size):
    shingle_sets, edges = shingle_sets_and_edges(documents, shingle_size)
    ids = [doc_id for doc_id, *_ in documents]
    min_ids = min_component_ids(ids, edges)
    return sort_rows(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    )


@pytest.fixture(scope="module")
def documents():
    """Return edited copies above and below the threshold, a transitive chain, a shared passage and an exact tie."""
    rng = random.Random(8)
    base = random_words(rng, 100)
    chain_words = random_words(rng, 250)
    passage = random_words(rng, 60)
    texts = [
        [rng.choice("xyz") if rng.random() < n / 900 else word for word in base]
        for n in range(70)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 150, 8)]
    texts += [passage + random_words(rng, rng.randint(4, 30)) for _ in range(40)]
    texts += [list("abcdef"), list("abcde"), ["One"], ["one"], ["two"], base, base]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_DOCUMENTS,
        (None, "two"),
        (9_008, ""),
    ]


@pytest.mark.parametrize("size", [5, 50, 2_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    n_pairs = 300
    shingles = (
        np.random.default_rng(size)
        .integers(0, 2**63, (n_pairs, size))
        .astype(np.uint64)
    )
    full_sketches, subset_sketches = (
        fast_sketches(
            ShingleSets(shingles[:, :n].reshape(-1), np.full(n_pairs, n)), 240
        )
        for n in (size, size * 4 // 5)
    )
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < 2**63
    assert (
        agreement.mean() == pytest.approx(0.8, abs=0.006)
        and agreement.std() < 1.1 * (0.8 * 0.2 / 240) ** 0.5
    )
    assert (
        band_keys(full_sketches, 40) == band_keys(subset_sketches, 40)
    ).mean() == pytest.approx(0.8**6, abs=0.02)


def test_sketches_preserve_dtype_and_leave_bins_unfilled_for_empty_set():
    sketches = fast_sketches(
        ShingleSets(np.array([0, 2**63, 2**64 - 1], np.uint64), np.array([0, 3])), 12
    )
    assert sketches.dtype.type is np.uint64
    assert sketches[0].min() == 2**64 - 1 and sketches[1].max() < 2**63


def test_groups_match_brute_force(spark, tmp_path, tiny_dir, documents):
    documents = documents + [
        (doc_id + 1_000, text) for doc_id, text, *_ in read_rows(tiny_dir, "documents")
    ]
    actual = group_near_duplicates(spark, write_tables(tmp_path, documents=documents))
    assert sort_rows(actual.collect()) == expected_rows(documents, 2)


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(
    spark, tmp_path, documents, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = read_table(spark, write_tables(tmp_path, documents=documents), "documents")
    assert sort_rows(NearDuplicates(tile_docs=5).find(docs).collect()) == expected_rows(
        documents, 5
    )


def test_prefix_filter_puts_every_similar_pair_in_shared_pool_with_host(spark):
    rng = random.Random(23)
    documents = [
        (n, " ".join(rng.sample("abcdefghijklm", rng.randint(1, 11))))
        for n in range(300)
    ]
    schema = "node long, root long, n_bytes int, text string"
    texts = spark.createDataFrame(
        [(node, node, len(text), text) for node, text in documents], schema
    )
    pools = defaultdict(dict)
    for row in build_candidate_pools(texts, 1, Fraction(4, 5)).collect():
        pools[row.node][row.pool] = row.is_host
    edges = shingle_sets_and_edges(documents, 1)[1]
    assert len(edges) > 300
    assert all(
        any(pools[i][pool] or pools[j][pool] for pool in pools[i].keys() & pools[j])
        for i, j in edges
    )


def test_templated_texts_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(24)
    tile_row_counts = []
    original_links = NearDuplicates._links
    page_template = random_words(rng, 100)
    star_template = random_words(rng, 100)

    def links_spy(self, placed, texts):
        tile_row_counts[-1] += placed.count()
        return original_links(self, placed, texts)

    monkeypatch.setattr(NearDuplicates, "_links", links_spy)
    for n_texts in (500, 2_000):
        # Pages have Jaccard similarity 0.66, and some have a near-duplicate. Star variants match only their template.
        pages = [page_template + random_words(rng, 25) for _ in range(n_texts)]
        texts = [
            *pages,
            *(text[:-1] for text in pages[:20]),
            star_template,
            *(star_template + random_words(rng, 20) for _ in range(n_texts)),
        ]
        docs = spark.createDataFrame(
            list(enumerate(map(" ".join, texts))), "doc_id long, text string"
        )
        tile_row_counts.append(0)
        component_ids = [
            row.component_id
            for row in sorted(
                NearDuplicates(shingle_words=2, tile_docs=50).find(docs).collect()
            )
        ]
        assert component_ids == [
            *range(n_texts),
            *range(20),
            *[n_texts + 20] * (n_texts + 1),
        ]
    assert tile_row_counts[1] <= 4.5 * tile_row_counts[0]


def test_joins_skip_singleton_buckets_and_texts_outside_oversized_buckets(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(25)
    join_row_counts = []
    text_counts = []
    original_links = NearDuplicates._links

    def join_spy(df, *args):
        join_row_counts.append(df.count())
        return joins.salted_look_up(df, *args)

    def links_spy(self, placed, texts):
        text_counts.append(texts.count())
        return original_links(self, placed, texts)

    monkeypatch.setattr(near_duplicates, "salted_look_up", join_spy)
    monkeypatch.setattr(NearDuplicates, "_links", links_spy)
    template = random_words(rng, 100)
    unrelated = [random_words(rng, 50) for _ in range(400)]
    cluster = [template, *(template + random_words(rng, 20) for _ in range(40))]
    near_copies = [text[:-1] for text in unrelated[:10]]
    documents = [
        *enumerate(map(" ".join, cluster + unrelated + near_copies)),
        *EDGE_CASE_DOCUMENTS,
    ]
    deduplicator = NearDuplicates(shingle_words=2, tile_docs=10)
    actual = deduplicator.find(
        read_table(spark, write_tables(tmp_path, documents=documents), "documents")
    )
    assert sort_rows(actual.collect()) == expected_rows(documents, 2)
    assert join_row_counts[0] < 0.2 * deduplicator.n_bands * len(documents)
    assert max(text_counts[1:]) <= len(cluster) < text_counts[0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_preserves_rows_without_bucket_collisions(spark, tmp_path, rows):
    actual = group_near_duplicates(spark, write_tables(tmp_path, documents=rows))
    assert sort_rows(actual.collect()) == expected_rows(rows, 2)


def test_remove_keeps_one_unchanged_row_per_group(spark, tmp_path, documents):
    docs = read_table(spark, write_tables(tmp_path, documents=documents), "documents")
    kept_ids = {
        doc_id for doc_id, *_, is_kept in expected_rows(documents, 5) if is_kept
    }
    expected = {
        row
        for row in docs.collect()
        if row.doc_id in kept_ids and row[:2] != (None, "two")
    }
    assert sort_rows(NearDuplicates().remove(docs).collect()) == sort_rows(expected)


def test_remove_scans_corpus_once_without_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    text = " ".join(random_words(random.Random(3), 100))
    documents = [
        (4, text),
        (2, f"{text} more"),
        (3, text),
        (5, "alone"),
        (6, None),
        (7, "twin"),
        (8, "twin"),
    ]
    deduplicated = NearDuplicates().remove(
        read_table(spark, write_tables(tmp_path, documents=documents), "documents")
    )
    assert (
        sum(
            "FileScan" in line and "text#" in line
            for line in physical_plan(deduplicated).splitlines()
        )
        == 1
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [2, 5, 6, 7]
