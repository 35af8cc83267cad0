"""Fixed-memory approximate aggregations for corpora where exact counts are too expensive.

Each task builds one mergeable sketch per group, so only sketches are shuffled. They are merged in two
stages, first within buckets and then across buckets, so that no single task reads every task's sketches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.numbers import total

_N_SKETCH_BUCKETS = 512
# 2^15 registers give a standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15
# A KLL quantile sketch of this size has a rank error below 0.1%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4_000
# The frequent-items sketch's error is bounded by this factor times the total count, divided by its capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def _lane() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_N_SKETCH_BUCKETS)).alias("_lane")


def _hash(value: Column) -> Column:
    """Hash a non-null value to a compact key. This also lets HyperLogLog count empty strings, which it would skip."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def estimate_corpus_size(docs_df: DataFrame, tokens: Column) -> DataFrame:
    """Return one row with the exact document count and approximate distinct counts of ids, texts and tokens."""
    is_first_doc_row = F.coalesce("position", F.lit(0)) == 0
    sketch_inputs = {
        "n_ids": F.when(is_first_doc_row, F.col("id")),
        "n_texts": F.when(is_first_doc_row, F.col("text")),
        "n_terms": _hash(F.col("token")),
    }
    sketches = [
        F.hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return (
        docs_df.select(
            _hash(F.col("unique_id")).alias("id"),
            _hash(F.col("text")).alias("text"),
            tokens.alias("tokens"),
        )
        .select("id", "text", F.posexplode_outer("tokens").alias("position", "token"))
        .groupBy(_lane())
        .agg(F.count_if(is_first_doc_row).alias("n_rows"), *sketches)
        .agg(total("n_rows").alias("n_rows"), *estimates)
    )


def estimate_quantiles(
    df: DataFrame, value: Column, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the group size and approximate quantile `value` (an observed integer) per group and percentile `pct`."""
    sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([pct / 100 for pct in percentiles])
    )
    return (
        df.groupBy(*keys, _lane())
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(*keys, "n_rows", F.explode("quantiles").alias("pct", "value"))
    )


def estimate_frequent_tokens(
    docs_df: DataFrame,
    tokens: Column,
    min_share: float = 0.001,
    max_error: float = 0.0002,
) -> DataFrame:
    """Return (term, n, total_tokens) for every token with at least `min_share` of all occurrences.

    The count error is at most `max_error` of all occurrences, so tokens with a share as low as
    `min_share - 2 * max_error` may also be returned.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    n_candidates = math.ceil(1 / (min_share - 2 * max_error))
    capacity = max(n_candidates, math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {n_candidates})"
    )
    return (
        docs_df.select(F.explode(tokens).alias("term"))
        .groupBy(_lane())
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
            F.count("*").alias("n_tokens"),
        )
        # Group by a constant so that a corpus with no tokens returns no rows instead of merging zero sketches.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n_tokens").alias("total_tokens"))
        .select(F.inline("top").alias("term", "n"), "total_tokens")
        .filter(F.col("n") >= (min_share - max_error) * F.col("total_tokens"))
    )
