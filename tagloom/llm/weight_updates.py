"""Distributed updates of a hashed weight table.

The table is split into shards, identified by the `part` column. Tasks send each shard only their non-zero entries. The
task that owns a shard aggregates them, applies the update and persists the new state, so the driver collects only the
weights, at one byte each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.maxent import take_newton_step
from tagloom.plans.storage import stored_briefly

# `touched` is a bitmap over the shard's cells, and `pairs` holds two values per set bit. Shard state uses float32.
# Per-task sums keep only the upper 16 bits (bfloat16), as the rounding error is smaller than their noise.
CELLS_SCHEMA = "part int, touched binary, pairs binary"
PART_WEIGHTS = 2**16

_MAX_PARTS_PER_TASK = 16


def nonzero_cell_batches(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero pairs in `sums` as `CELLS_SCHEMA` record batches."""
    for shard_id, offset in enumerate(range(0, len(sums), PART_WEIGHTS)):
        if (shard_sums := sums[offset : offset + PART_WEIGHTS]).any():
            rounded = ((shard_sums.view(np.uint32) + 2**15) >> 16).astype(np.uint16)
            yield pa.record_batch(_encode_sparse(shard_id, rounded.view(np.uint32)))


def learn_weights(
    spark: SparkSession,
    n_weights: int,
    compute_sums: Callable[[int, Broadcast], DataFrame],
    n_steps: int,
    n_features: int,
    prior_precision: float,
    n_map_tasks: int = 1,
) -> np.ndarray:
    """Return the weights after `n_steps` Newton steps, starting from zero.

    `compute_sums(step, weights)` returns the `nonzero_cell_batches` output of `n_map_tasks` tasks. The number of
    reduce tasks grows with `n_map_tasks`.
    """

    def update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["part"] not in shards:
                shards[row["part"]] = np.zeros((2, PART_WEIGHTS), np.complex64)
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["touched"], np.uint8)).view(np.bool_)
            )
            pairs = (
                row["pairs"]
                if row["is_state"]
                else np.frombuffer(row["pairs"], np.uint16).astype(np.uint32) << 16
            )
            shards[row["part"]][int(row["is_state"])][indices] += np.frombuffer(
                pairs, np.complex64
            )
        for shard_id, totals in shards.items():
            sums, state = totals.view(np.float32).reshape(2, -1, 2)
            updated = take_newton_step(state, sums, n_features, prior_precision)
            yield pa.record_batch(
                _encode_sparse(shard_id, state.view(np.uint64))
                | {"weights": [updated.tobytes()]}
            )

    n_shards, state = math.ceil(n_weights / PART_WEIGHTS), None
    weights = np.zeros((n_shards, PART_WEIGHTS), np.int8)
    n_tasks = min(
        n_shards,
        max(
            spark.sparkContext.defaultParallelism,
            n_map_tasks,
            n_shards // _MAX_PARTS_PER_TASK,
        ),
    )
    with ExitStack() as stack:
        for step in range(n_steps):
            weights_bc = spark.sparkContext.broadcast(weights.reshape(-1)[:n_weights])
            cells = compute_sums(step, weights_bc).withColumn("is_state", F.lit(False))
            if state is not None:
                cells = cells.union(
                    state.drop("weights").withColumn("is_state", F.lit(True))
                )
            updated = cells.repartitionById(n_tasks, "part").mapInArrow(
                update_shards, f"{CELLS_SCHEMA}, weights binary"
            )
            # Release the previous state only after the new state is materialised.
            with stack.pop_all():
                state = stack.enter_context(stored_briefly(updated))
            for row in state.select("part", "weights").collect():
                weights[row.part] = np.frombuffer(row.weights, np.int8)
            weights_bc.destroy()
    return weights.reshape(-1)[:n_weights]


def _encode_sparse(shard_id: int, cells: np.ndarray) -> dict[str, object]:
    is_nonzero = cells.reshape(-1) != 0
    return {
        "part": pa.array([shard_id], pa.int32()),
        "touched": [np.packbits(is_nonzero).tobytes()],
        "pairs": [cells.compress(is_nonzero).tobytes()],
    }
