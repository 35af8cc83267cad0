"""Partition texts into blocks once, then exchange data between blocks by message passing.

Each block sends lookup requests to the routes (partition keys) that own its hashes and receives the responses on
the next pass. This avoids a broadcast table, which would grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagloom.llm.bundles import MESSAGE_SCHEMA

BLOCK_BYTES = 6 * 2**20

_BLOCKS_PER_TASK = 16
_ROW_BYTES = 32
_RECORD_BYTES = 16


def compute_num_blocks(n_bytes: int, block_bytes: int) -> int:
    """Return the block count, capped so that a hot hash key's records (one per block) never exceed the block size."""
    return min(math.ceil(n_bytes / block_bytes), math.isqrt(n_bytes // _RECORD_BYTES))


class Blocks:
    """A corpus partitioned into `n_blocks` blocks of about `block_bytes` of `text`, with one message route per block.

    Rows are hash-partitioned on all columns, which spreads duplicate texts across blocks. Within a query, Spark
    reuses this shuffle for every pass.
    """

    def __init__(self, texts: DataFrame, block_bytes: int = BLOCK_BYTES):
        n_bytes = (
            texts.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
            ).first()[0]
            or 0
        )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self.n_blocks = max(parallelism, compute_num_blocks(n_bytes, block_bytes))
        self._n_tasks = max(
            min(self.n_blocks, 8 * parallelism), self.n_blocks // _BLOCKS_PER_TASK
        )
        self._blocks = self._routed(
            texts.withColumn("route", F.pmod(F.xxhash64("*"), F.lit(self.n_blocks)))
        )

    def visit(self, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
        """Apply `func` to each block and return the messages it emits."""
        return self._blocks.applyInArrow(lambda block: func(block), MESSAGE_SCHEMA)

    def answer(
        self, messages: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Group `messages` by route, apply `func` to each group and return the responses."""
        return self._routed(messages).applyInArrow(
            lambda group: func(group), MESSAGE_SCHEMA
        )

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply `func`. Row order within a block may vary between passes."""
        return self._blocks.cogroup(self._routed(messages)).applyInArrow(
            lambda block, group: func(block, group), schema
        )

    def _routed(self, df: DataFrame) -> GroupedData:
        keyed_df = df.withColumn("route", F.col("route").cast("int"))
        return keyed_df.repartitionById(self._n_tasks, "route").groupBy("route")
