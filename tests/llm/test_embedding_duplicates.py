"""Tests of near-duplicate embedding grouping against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import shard_search
from tagloom.llm.embedding_duplicates import group_embeddings
from tagloom.llm.hnsw import HnswGraph
from tagloom.llm.jobs import group_similar_embeddings, read_table
from tagloom.llm.shard_search import ShardSearch
from tests.llm.corpora import sort_rows, min_component_ids, write_tables


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_rows(vectors):
    similarities = unit(vectors.astype(np.float64)) @ unit(vectors.astype(np.float64)).T
    is_link = (similarities >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    group_ids = min_component_ids(
        list(range(len(vectors))), np.argwhere(is_link).tolist()
    )
    return [
        (i, int(is_link[i].sum()), group_id, i == group_id)
        for i, group_id in enumerate(group_ids)
    ]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, neighbours above and below the threshold, exact duplicates, and a third in one dense cluster."""
    rng = np.random.default_rng(9)
    base = rng.normal(size=(700, 24))
    neighbours = 3 * (base[:250] + rng.normal(size=(250, 24)) * 0.45)
    cluster = base[-1] + rng.normal(size=(500, 24)) * 0.28
    return rng.permutation(
        np.vstack([base, neighbours, cluster, base[:30], cluster[:5]])
    ).astype(np.float32)


def test_hnsw_finds_nearest_neighbours():
    rng = np.random.default_rng(10)
    points, queries = (
        unit(rng.normal(size=(n, 16))).astype(np.float32) for n in (3_000, 200)
    )
    graph = HnswGraph.build(points, degree=8, beam=32)
    found = set(zip(*graph.search(queries, 32, -1)))
    nearest = np.argsort(-queries @ points.T, axis=1)[:, :5]
    assert [len(layer) for layer in graph.layers] == [3_000, 375, 46, 5]
    assert (
        np.mean(
            [
                (query, node) in found
                for query, nodes in enumerate(nearest)
                for node in nodes
            ]
        )
        > 0.9
    )


def test_groups_and_link_counts_match_brute_force(spark, tmp_path, vectors):
    data_dir = write_tables(tmp_path, embeddings=list(enumerate(vectors)))
    assert sorted(
        row[:4] for row in group_similar_embeddings(spark, data_dir).collect()
    ) == expected_rows(vectors)


def test_beam_widens_until_recall_audit_passes(spark, tmp_path, vectors):
    embeddings = read_table(
        spark, write_tables(tmp_path, embeddings=list(enumerate(vectors))), "embeddings"
    )
    groups = group_embeddings(
        embeddings, ShardSearch(degree=3, beam=2), shard_bytes=60_000
    )
    audit = groups.audit.first()
    rows = sorted(groups.vectors.collect())
    expected = expected_rows(vectors)
    assert audit.max_beam > 2 and audit.recall >= 0.98
    assert all(row.n_links <= n_links for row, (_, n_links, *_) in zip(rows, expected))
    assert (
        np.mean(
            [
                row.n_links / n_links
                for row, (_, n_links, *_) in zip(rows, expected)
                if n_links
            ]
        )
        >= 0.9
    )


@pytest.fixture(scope="module")
def scattered_pairs():
    rng = np.random.default_rng(11)
    base = rng.normal(size=(4_000, 32))
    return np.vstack([base, base[:12] + rng.normal(size=(12, 32)) * 0.3]).astype(
        np.float32
    )


def test_hnsw_finds_sparse_links_without_full_scan(spark, tmp_path, scattered_pairs):
    data_dir = write_tables(tmp_path, embeddings=list(enumerate(scattered_pairs)))
    groups = group_embeddings(
        read_table(spark, data_dir, "embeddings"), ShardSearch(degree=6, beam=12)
    )
    audit = groups.audit.first()
    assert sorted(groups.vectors.collect()) == expected_rows(scattered_pairs)
    assert (
        audit.n_scanned == 0
        and audit.n_audited >= 400
        and audit.recall >= 0.98
        and 12 < audit.max_beam < 500
    )


def test_finds_no_links_when_hnsw_search_returns_nothing(scattered_pairs, monkeypatch):
    search, ids = ShardSearch(), np.arange(300)
    vectors = np.vstack([scattered_pairs[:288], scattered_pairs[-12:]])
    rows = pa.table(
        {
            "order": ids,
            "node": ids,
            "n_rows": np.ones_like(ids),
            "vector": list(vectors),
        }
    )
    shard = shard_search.Shard(search.build(rows), search.degree)
    assert (
        len(search.compare(shard, shard))
        == sum(n_links > 0 for _, n_links, *_ in expected_rows(vectors))
        > 20
    )
    monkeypatch.setattr(HnswGraph, "search", lambda *_: (ids[:0], ids[:0]))
    assert len(search.compare(shard, shard)) == 0


def test_audit_recall_estimate_is_conservative_for_pairs_at_threshold():
    rng = np.random.default_rng(12)
    points = unit(rng.normal(size=(4_000, 32)))
    directions = rng.normal(size=(1_000, 32))
    directions = unit(
        directions
        - points[:1_000] * (directions * points[:1_000]).sum(axis=1, keepdims=True)
    )
    neighbours = (0.9 * points[:1_000] + math.sqrt(0.19) * directions).astype(
        np.float32
    )
    graph = HnswGraph.build(points.astype(np.float32), degree=6, beam=16)
    recalls = []
    for beam in (4, 16, 128):
        recalls.append(
            np.equal(*graph.search(neighbours, beam, 0.89)).sum() / len(neighbours)
        )
        assert (
            recalls[-1] - 0.15 < ShardSearch().audit(graph, beam) < recalls[-1] + 0.03
        )
    assert recalls[0] < 0.8 and recalls[-1] > 0.98


def test_dense_cluster_does_not_widen_beam_for_other_vectors():
    rng = np.random.default_rng(14)
    ids = np.arange(3_000)
    vectors = rng.normal(size=(3_000, 32))
    vectors[::3] = vectors[0] + rng.normal(size=(1_000, 32)) * 0.1
    rows = pa.table(
        {
            "order": ids,
            "node": ids,
            "n_rows": np.ones_like(ids),
            "vector": list(vectors),
        }
    )
    shard = shard_search.Shard(ShardSearch().build(rows), ShardSearch.degree)
    matches = ShardSearch().compare(shard, shard)
    assert shard.beam == ShardSearch.beam and shard.recall >= 0.98
    assert matches["node"].to_pylist() == ids[::3].tolist() and set(
        matches["n_links"].to_pylist()
    ) == {999}


@pytest.mark.parametrize("n_shards", [12, 15])
def test_compares_each_shard_pair_once_and_finds_all_cross_cluster_links(
    spark, tmp_path, n_shards
):
    rng = np.random.default_rng(13)
    centroids = np.pad([[1, 0], [0.92, math.sqrt(1 - 0.92**2)]], ((0, 0), (0, 6)))
    vectors = (
        np.repeat(centroids, 300, axis=0) + rng.normal(size=(600, 8)) * 0.002
    ).astype(np.float32)
    embeddings = read_table(
        spark, write_tables(tmp_path, embeddings=list(enumerate(vectors))), "embeddings"
    )
    groups = group_embeddings(
        embeddings, ShardSearch(degree=4, beam=8), shard_bytes=600 * 64 // n_shards + 1
    )
    assert sorted(groups.vectors.collect()) == [(i, 599, 0, i == 0) for i in range(600)]


def test_failed_audit_falls_back_to_full_scan_and_reports_it(
    spark, tmp_path, scattered_pairs
):
    embeddings = read_table(
        spark,
        write_tables(tmp_path, embeddings=list(enumerate(scattered_pairs))),
        "embeddings",
    )
    groups = group_embeddings(embeddings, ShardSearch(degree=3, beam=2, max_beam=4))
    audit = groups.audit.first()
    assert sorted(groups.vectors.collect()) == expected_rows(scattered_pairs)
    assert audit.recall < 0.9 and audit.n_scanned >= len(scattered_pairs)


def test_invalid_vectors_have_no_links_and_threshold_is_inclusive(spark, tmp_path):
    invalid = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ] * 2
    valid = [
        (20, [1, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
        (21, [9, 3, 3, 1]),
        (22, [1, 0]),
        (None, [2, 0]),
        (23, [-1, 0]),
    ]
    rows = group_similar_embeddings(
        spark, write_tables(tmp_path, embeddings=[*enumerate(invalid), *valid])
    ).collect()
    linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 1, 22, True),
        (None, 1, 22, False),
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        [*[(n, 0, n, True) for n in [*range(12), 23]], *linked]
    )
