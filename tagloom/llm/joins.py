"""Helpers for broadcasting models and joining tables to a corpus without shuffling its texts."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.bounded import MAX_BROADCAST_ROWS, MAX_WEIGHT_BYTES, TooLargeError
from tagloom.plans.joins import look_up, salted_look_up
from tagloom.plans.storage import stored


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash to use as a grouping or join key, which avoids shuffling full texts or vectors."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Check a model's size and broadcast it along with its class, so executors do not need the class installed."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_WEIGHT_BYTES:
        raise TooLargeError(f"the model has more than {MAX_WEIGHT_BYTES:,} bytes")
    return spark.sparkContext.broadcast(_PickledByValue(pickled))


def search_in_blocks(
    docs: DataFrame,
    table: DataFrame,
    row_bytes: Column,
    block_bytes: int,
    find_matches: Callable[[pa.Table], Column],
    output_col: str,
) -> tuple[DataFrame, pa.Table]:
    """Match every text against a table that may be too large to broadcast, one block at a time.

    The distinct rows of `table` are hash-partitioned into blocks of about `block_bytes`. For each block except the
    last, the texts are scanned and only the matches in the array `find_matches(block)` are materialised. Returns
    `docs` with those matches in `output_col` (null if there are none), and the last block, which the caller applies
    while computing its own result.
    """
    n_blocks = max(
        1, math.ceil((table.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes)
    )
    if n_blocks == 1:
        return docs.withColumn(output_col, F.lit(None)), table.toArrow()
    block_id = F.pmod(F.xxhash64(*table.columns), F.lit(n_blocks))
    digest = fingerprint(F.col("text").cast("string"))
    blocks = (table.filter(block_id == i).toArrow() for i in range(n_blocks))
    matches = [
        stored(
            docs.select(
                digest.alias("digest"), F.explode(find_matches(block)).alias("find")
            ).distinct()
        )
        for block in islice(blocks, n_blocks - 1)
    ]
    lookup_df = stored(
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(F.collect_list("find").alias(output_col))
    )
    join_fn = (
        look_up
        if sum(df.count() for df in matches) <= MAX_BROADCAST_ROWS
        else salted_look_up
    )
    return join_fn(docs, digest, lookup_df), next(blocks)


class _PickledByValue:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
