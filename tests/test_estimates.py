"""Test sketch-based estimates against exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tagloom.operators import sketches
from tests.helpers import rows_of


def test_sketches_stay_within_error_bounds_when_over_capacity(spark):
    token = (
        F.when(F.col("id") % 3 == 0, F.floor(F.sqrt("id") / 2))
        .otherwise(-F.col("id"))
        .cast("string")
    )
    docs = spark.range(0, 450_000, 1, 4).withColumns(
        {"token": token, "unique_id": F.col("id"), "text": F.lit("")}
    )
    counts = Counter(docs.toArrow()["token"].to_pylist())
    assert_frequent_tokens(
        sketches.estimate_frequent_tokens(docs, F.array("token")).toArrow().to_pylist(),
        counts,
    )
    sizes = sketches.estimate_corpus_size(docs, F.array("token"))
    assert rows_of(sizes) == [
        (
            450_000,
            pytest.approx(450_000, rel=0.03),
            1,
            pytest.approx(len(counts), rel=0.03),
        )
    ]
    quartiles = sketches.estimate_quantiles(docs, F.col("unique_id"), [], [25, 75])
    assert rows_of(quartiles) == [
        (450_000, pct, pytest.approx(4_500 * pct, abs=900)) for pct in (25, 75)
    ]


def assert_frequent_tokens(estimates, counts):
    total = counts.total()
    assert (
        {row["term"] for row in estimates}
        >= {term for term, n in counts.items() if n >= 0.001 * total}
        != set()
    )
    for row in estimates:
        assert row["total_tokens"] == total
        assert (
            counts[row["term"]] >= 0.0005 * total
            and abs(row["n"] - counts[row["term"]]) <= 0.0002 * total
        )
