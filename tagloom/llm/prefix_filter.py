"""Lossless prefix, position and length filters for a Jaccard join (Xiao, Wang, Lin and Yu, 2008).

All texts sort their shingles in the same global order, rarest first. The number of shingles remaining after the first
shared one bounds the overlap of two texts. Each shingle of a text therefore has a `reach`: the largest set size the text
can match through it. Boilerplate sorts last, where the reach is too small, so texts that share only a template never
become candidates.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.blocks import Blocks
from tagloom.llm.bundles import as_records, encode_messages, decode_messages, unpacked
from tagloom.llm.shingles import ShingleSets, shingle_sets
from tagloom.llm.sorting import HashIndex, stable_argsort
from tagloom.llm.words import concatenated_ranges
from tagloom.plans.joins import look_up
from tagloom.plans.storage import stored

_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", np.uint64), ("n", np.uint32)])
_ENTRY_SCHEMA = (
    "shingle bigint, node bigint, root bigint, n_bytes int, size bigint, reach bigint"
)


def build_candidate_pools(
    texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Materialize candidate pools (pool, node, n_bytes, is_host) from materialized `texts_df` (node, root, n_bytes, text).

    Any two texts with different `root` values that meet `threshold` share a pool, where the smaller has `is_host` set.
    """
    entries_df = stored(_prefix_entries(texts_df, width, threshold))
    is_host = F.bool_or(F.col("size") <= F.col("reach")).alias("is_host")
    shingle_stats_df = entries_df.groupBy("shingle").agg(
        F.min("node").alias("pool"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        (is_host & (F.min("root") < F.max("root"))).alias("may_link"),
    )
    joined_df = look_up(
        entries_df, "shingle", stored(shingle_stats_df.filter("may_link")), "inner"
    )
    candidates_df = joined_df.filter(
        (F.col("min_size") <= F.col("reach")) & (F.col("size") <= F.col("max_reach"))
    )
    return stored(candidates_df.groupBy("pool", "node", "n_bytes").agg(is_host))


def _prefix_entries(texts_df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the shared shingles in each text's prefix. Blocks exchange partial counts to get exact frequencies."""
    blocks = Blocks(texts_df)
    n_blocks = blocks.n_blocks

    def build_sets(block: pa.Table) -> ShingleSets:
        return shingle_sets(block["text"].combine_chunks(), width)

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(build_sets(block).shingles, return_counts=True)
        return encode_messages(
            block,
            shingles % np.uint64(n_blocks),
            as_records(_SHINGLE_COUNT_DTYPE, shingle=shingles, n=counts),
        )

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        senders, counts = decode_messages(messages, _SHINGLE_COUNT_DTYPE)
        codes = (
            pa.array(counts["shingle"].copy()).dictionary_encode().indices.to_numpy()
        )
        counts["n"] = np.minimum(np.bincount(codes, counts["n"]), 2**31)[codes]
        return encode_messages(
            messages, senders[counts["n"] > 1], counts.compress(counts["n"] > 1)
        )

    def extract_prefixes(block: pa.Table, messages: pa.Table) -> pa.Table:
        sets = build_sets(block)
        totals = unpacked(messages["records"], _SHINGLE_COUNT_DTYPE)
        totals = totals.take(np.argsort(totals["shingle"]))
        text_idx = sets.owners
        frequencies = np.append(totals["n"], 1)[
            HashIndex(totals["shingle"].copy()).positions(sets.shingles)
        ]
        # Each set's shingles are already sorted, so a stable sort breaks frequency ties the same way in every text.
        order = stable_argsort(text_idx * (frequencies.max() + 1) + frequencies)
        sizes = sets.sizes[text_idx]
        n_remaining = sizes - concatenated_ranges(0, sets.sizes)
        max_match_size = (
            n_remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - sizes
        )
        is_in_prefix = (
            n_remaining * threshold.denominator >= sizes * threshold.numerator
        )
        selected = np.flatnonzero(is_in_prefix & (frequencies[order] > 1))
        metadata = {
            name: block[name].take(text_idx[selected])
            for name in ("node", "root", "n_bytes")
        }
        shingles = sets.shingles[order[selected]].view(np.int64)
        return pa.table(
            {
                "shingle": shingles,
                **metadata,
                "size": sizes[selected],
                "reach": max_match_size[selected],
            }
        )

    return blocks.revisit(
        blocks.answer(blocks.visit(count_shingles), aggregate_counts),
        extract_prefixes,
        _ENTRY_SCHEMA,
    )
