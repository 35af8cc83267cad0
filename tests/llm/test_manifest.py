"""Tests of the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tagloom.llm.jobs import prove_membership
from tagloom.llm.manifest import build_manifest
from tagloom.plans import joins
from tagloom.session import clone_session
from tests.helpers import physical_plan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_rows, write_tables

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def tree(nodes, fanout):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (parent, slot) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append((slot, chunks[parent][:slot] + chunks[parent][slot + 1 :]))
        nodes, positions = list(map(sha256, chunks)), [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def expected_proofs(rows, fanout=8):
    """Yield (row, leaf, subroot, root, proof) for each row. Rows must follow SCHEMA."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(group) for _, group in groupby(rows, lambda row: row[2])]
    subtrees = [tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    for group, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, leaf_of(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group, proofs)
        )


def assert_proofs(manifest, rows, fanout):
    actual = [
        (*row[:4], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *rest) for row, *rest in expected_proofs(rows, fanout)
    )


@pytest.mark.parametrize("fanout", [3, 8])
def test_proofs_match_reference_tree_across_group_sizes(spark, fanout):
    sizes = {
        "lone": 1,
        "": 2,
        "full": 8,
        "Über": 9,
        "\N{REPLACEMENT CHARACTER}": 27,
        "😀": 64,
        "z": 65,
        "y": 1,
        "Z": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 211 - 50, "web", lang, None, f"text {i}")
        for i, lang in enumerate(langs)
    ]
    rows += [
        (doc_id, source, lang, 7, text)
        for doc_id, text, lang, source in EDGE_CASE_DOCUMENTS
    ]
    rows += [(9005, "-", "en", 0, "same id, other text")]
    # Disable AQE partition coalescing so that a group's rows are numbered across several range partitions.
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    docs = session.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["hash", "group", "position"], F.lit(1))
    )
    assert_proofs(build_manifest(docs, fanout=fanout), rows, fanout)


def test_single_row_root_equals_leaf_hash(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    leaf = sha256("1:1----")
    assert build_manifest(docs).verify(docs).collect() == [
        (1, leaf, leaf, leaf, [], leaf, True)
    ]


def test_only_unchanged_rows_are_verified(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (doc_id, "web", "en", 4, f"row {n}")
        for n, doc_id in enumerate([*range(10), 3, None, None])
    ]
    changed = [
        (1, "web", "de", 4, "row 1"),
        (2, "web", "en", 4, None),
        (3, "we", "ben", 4, "row 3"),
        (None,) * 5,
    ]
    received = spark.createDataFrame(
        [*rows, rows[0], *changed, (77, "web", "en", 4, "new")], SCHEMA
    )
    results = (
        build_manifest(spark.createDataFrame(rows, SCHEMA)).verify(received).collect()
    )
    assert sort_rows([row.doc_id] for row in results if not row.verified) == sort_rows(
        [[1], [2], [3], [None], [77]]
    )
    assert sorted(row.leaf for row in results if row.verified) == sorted(
        map(leaf_of, [*rows, rows[0]])
    )
    assert [row.doc_id for row in results if row.folded_root is None] == [77]


def test_job_verifies_copy_without_python_workers(spark, tmp_path_factory):
    original = write_tables(
        tmp_path_factory.mktemp("original"), documents=EDGE_CASE_DOCUMENTS
    )
    copy = write_tables(
        tmp_path_factory.mktemp("copy"),
        documents=[(9001, "", "en", "web"), *EDGE_CASE_DOCUMENTS[1:]],
    )
    results = prove_membership(spark, original, copy)
    assert [row.doc_id for row in results.collect() if not row.verified] == [9001]
    assert not any(
        marker in physical_plan(results)
        for marker in ("Python", "Arrow", "SinglePartition", "text#")
    )
