"""Test source mixing against exact targets computed with rational arithmetic."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tagloom.llm.jobs import plan_source_mixture, read_table
from tagloom.llm.mixing import mix_sources, named_weights, plan_mixture, cyclic_weights
from tagloom.plans import joins
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, sort_rows, spaced_words, write_tables


def expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(names)}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        scale = Fraction(
            remaining_budget, sum(weights[name] for name in names if name not in capped)
        )
        targets = {
            name: 3 * sizes[name] if name in capped else scale * weights[name]
            for name in names
        }
        if not (
            over_cap := {name for name in names if targets[name] > 3 * sizes[name]}
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(7)
    sources = rng.choices(
        ["Zeta", "alpha", "src10", "src2", None], [40, 1, 9, 20, 5], k=3_000
    )
    return [
        (doc_id, "w " * rng.randint(0, 200), "en", source)
        for doc_id, source in enumerate(sources)
    ] + EDGE_CASE_DOCUMENTS


def test_targets_match_reference_and_mixture_is_within_tolerance(
    spark, tmp_path, documents
):
    source_by_id = {doc_id: name for doc_id, _, _, name in documents}
    sizes = Counter()
    for _, text, _, name in documents:
        sizes[name] += len(spaced_words(text))
    rows = plan_source_mixture(
        spark, write_tables(tmp_path, documents=documents)
    ).collect()
    expected = [
        (doc_id, len(spaced_words(text)), sizes[name])
        for doc_id, text, _, name in documents
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    for name, target in expected_targets(sizes).items():
        source_rows = [row for row in rows if source_by_id[row.doc_id] == name]
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert all(abs(row.n_copies - target / sizes[name]) < 1 for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * math.hypot(
            *(row.size for row in source_rows)
        )


def test_copies_match_plan_after_repartition_without_broadcast(
    spark, tmp_path, documents, monkeypatch
):
    docs = read_table(
        spark, write_tables(tmp_path, documents=documents[:300]), "documents"
    )
    n_copies = dict(
        plan_mixture(docs, cyclic_weights()).select("doc_id", "n_copies").collect()
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    mixed = mix_sources(docs.repartition(3), cyclic_weights())
    assert mixed.columns == [*docs.columns, "copy_"]
    expected = [
        (*row, copy) for row in docs.collect() for copy in range(n_copies[row.doc_id])
    ]
    assert sort_rows(mixed.collect()) == sort_rows(expected)


def test_named_weights_with_custom_size_column_and_infeasible_budget(spark):
    rows = [(1, "", "a", 10), (2, "", "b", 90), (3, "", "c", None)]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, source string, tokens int"
    )
    plan = plan_mixture(docs, named_weights({"a": 1, "c": 1}), size=F.col("tokens"))
    assert sort_rows(plan.select("doc_id", "target", "n_copies").collect()) == [
        (1, 30, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]
    with pytest.raises(ValueError, match="weight"):
        plan_mixture(docs, named_weights({"a": -1}))
