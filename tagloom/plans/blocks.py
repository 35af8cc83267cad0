"""Repeated aggregation over a training set, for iterative model fitting.

Rows are persisted on executor disks as blocks of NumPy arrays. Each pass broadcasts the current parameters, and
each task sums its blocks' contributions. These partial sums are split into slices and tree-reduced on the
executors, so the driver receives one model-sized sum regardless of the task count. Passes run on an RDD to avoid
query planning and converting every block on each iteration. For fits with many iterations, `sliced_total`
keeps both the parameters and the sums on the executors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from operator import itemgetter
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tagloom.plans.parallel import return_freed_memory
from tagloom.plans.storage import checkpoint

Block = SimpleNamespace
Sums = tuple[np.ndarray, ...]
# A slice of each array in a partial sum, keyed by (source partition id, slice id).
_Slice = tuple[tuple[int, int], Sums]

# Each task returns a model-sized sum, so it needs enough rows to amortise that cost.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000
# Each block also produces a model-sized sum, so Arrow batches are coalesced until they reach this size.
BLOCK_BYTES = 12 * 2**20
# Blocks are chunked because a task buffers up to 100 checkpoint rows on the heap, outside Spark's memory accounting.
CHUNK_BYTES = 2**17
# Maximum number of partial sums merged by one task.
FAN_IN = 16

# Spark checks the size of a growing cache entry only every 16 blocks, so a large training set would exhaust the heap.
# The OS page cache keeps these files in memory when space is available.
_CACHE_LEVEL = StorageLevel.DISK_ONLY
_MIN_TASKS = 2
_MAX_SLICES = 4


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= n_bytes:
            combined = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield from combined.to_batches()
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _pieces(block: Block) -> Iterator[pa.RecordBatch]:
    payload = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
    for start in range(0, len(payload), CHUNK_BYTES):
        end = start + CHUNK_BYTES
        yield pa.record_batch(
            {
                "value": pa.array([payload[start:end]], pa.binary()),
                "is_last": [end >= len(payload)],
            }
        )


def _assemble_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    buffer = []
    for chunk, is_last in pieces:
        buffer.append(chunk)
        if is_last:
            block, buffer = pickle.loads(b"".join(buffer)), []
            yield block
    return_freed_memory()


def _add(partial_sums: Iterator[Sums]) -> Sums | None:
    totals = next(partial_sums, None)
    for partial_sum in partial_sums:
        for total, addend in zip(totals, partial_sum):
            total += addend
    return totals


def _split_sums(
    partition_id: int, sums: Sums | None, n_slices: int
) -> Iterator[_Slice]:
    for slice_id, arrays in enumerate(
        zip(*(np.array_split(array, n_slices) for array in sums or ()))
    ):
        yield (partition_id, slice_id), arrays


def _merge(slices: Iterable[_Slice], fan_in: int) -> Iterator[_Slice]:
    """Sum one slice across a group of source partitions, in partition order so that rounding is deterministic."""
    if sorted_slices := sorted(slices, key=itemgetter(0)):
        partition_id, slice_id = sorted_slices[0][0]
        yield (partition_id // fan_in, slice_id), _add(
            arrays for _, arrays in sorted_slices
        )


def _merged(slices: RDD, n_groups: int, n_slices: int, fan_in: int) -> RDD:
    partitioned_rdd = slices.partitionBy(
        n_groups * n_slices, lambda key: key[0] // fan_in * n_slices + key[1]
    )
    return partitioned_rdd.mapPartitions(partial(_merge, fan_in=fan_in))


class Blocks:
    """DataFrame rows packed into blocks of bounded size. Use as a context manager to keep the blocks cached."""

    def __init__(self, rows: DataFrame, pack: Callable[[pa.RecordBatch], Block]):
        self.n_rows = rows.count()
        if self.n_rows == 0:
            raise ValueError("there are no training rows")
        self._context = rows.sparkSession.sparkContext
        parallelism = min(
            self._context.defaultParallelism, math.ceil(self.n_rows / MIN_ROWS_PER_TASK)
        )
        # Use a multiple of the parallelism, because a partial last wave of tasks would leave cores idle in every pass.
        self._n_tasks = max(
            _MIN_TASKS,
            parallelism * math.ceil(self.n_rows / (parallelism * MAX_ROWS_PER_TASK)),
        )
        # Coalescing avoids a shuffle, but only repartitioning can keep every task within its row limit.
        partitioned_df = (
            rows.repartition(self._n_tasks)
            if self.n_rows > MAX_ROWS_PER_TASK
            else rows.coalesce(self._n_tasks)
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from chain.from_iterable(
                map(_pieces, map(pack, _coalesce_batches(batches, BLOCK_BYTES)))
            )
            # Workers are reused across stages, so otherwise they would all end up retaining the memory used for packing.
            return_freed_memory()

        # Checkpoint so that a lost executor's blocks are reloaded instead of being cleaned and vectorised again.
        chunks_df = checkpoint(
            partitioned_df.mapInArrow(pack_partition, "value binary, is_last boolean")
        )
        self._frame = chunks_df.rdd.mapPartitions(_assemble_blocks)

    def __enter__(self) -> Blocks:
        self._frame.persist(_CACHE_LEVEL)
        return self

    def __exit__(self, *_: object) -> None:
        self._frame.unpersist()

    def total(
        self, contribution: Callable[[Block, Any], Sums], parameters: object = None
    ) -> Sums:
        """Return the element-wise sum of `contribution(block, parameters)` over all blocks."""
        broadcast_params = self._context.broadcast(parameters)
        n_slices = min(_MAX_SLICES, self._n_tasks // _MIN_TASKS)

        def sum_partition(
            partition_id: int, blocks: Iterator[Block]
        ) -> Iterator[_Slice]:
            return _split_sums(
                partition_id,
                _add(contribution(block, broadcast_params.value) for block in blocks),
                n_slices,
            )

        slices = self._frame.mapPartitionsWithIndex(sum_partition)
        n_sums = self._n_tasks
        # Skip the shuffle for the smallest training sets, which have only two partial sums.
        while n_sums > 1 and self._n_tasks > _MIN_TASKS:
            n_sums = math.ceil(n_sums / FAN_IN)
            slices = _merged(slices, n_sums, n_slices, FAN_IN)
        try:
            collected = slices.collect()
        finally:
            broadcast_params.destroy()
            slices.cleanShuffleDependencies()
        totals = [
            _add(arrays for key, arrays in collected if key[1] == slice_id)
            for slice_id in range(n_slices)
        ]
        return tuple(map(np.concatenate, zip(*totals)))

    def per_slice(self, items: Sequence) -> RDD:
        """Return an RDD of (slice id, item) pairs, co-partitioned with the result of `sliced_total`."""
        return self._context.parallelize(
            list(enumerate(items)), len(items)
        ).partitionBy(len(items))

    def sliced_total(
        self, contribution: Callable[[Block, Any], Sums], params_rdd: RDD, n_slices: int
    ) -> RDD:
        """Aggregate like `total`, but keep the (slice id, sums) pairs on the executors, at most one per partition.

        `params_rdd` has one partition with one pair: the slice id of each column of the sums, and the parameters.
        """

        def sum_partition(
            partition_id: int, pairs: Iterator[tuple[Block, tuple]]
        ) -> Iterator[_Slice]:
            if first := next(pairs, None):
                slice_ids, parameters = first[1]
                sums = _add(
                    contribution(block, parameters)
                    for block, _ in chain([first], pairs)
                )
                for slice_id in np.unique(slice_ids).tolist():
                    yield (partition_id, slice_id), tuple(
                        array[..., slice_ids == slice_id] for array in sums
                    )

        def merge_partial_sums(
            pairs: Iterator[tuple[int, _Slice]],
        ) -> Iterator[tuple[int, Sums]]:
            return (
                (key[1], sums)
                for key, sums in _merge(map(itemgetter(1), pairs), FAN_IN)
            )

        # Keep the cached blocks on the left for data locality, so only `params_rdd` is sent over the network.
        slices = self._frame.cartesian(params_rdd).mapPartitionsWithIndex(sum_partition)
        n_sums = self._n_tasks
        while n_sums > FAN_IN:
            n_sums = math.ceil(n_sums / FAN_IN)
            slices = _merged(slices, n_sums, n_slices, FAN_IN)
        partitioned_rdd = slices.keyBy(lambda pair: pair[0][1]).partitionBy(n_slices)
        return partitioned_rdd.mapPartitions(
            merge_partial_sums, preservesPartitioning=True
        )

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Replace each block with `transform(block)` and checkpoint the result to truncate its lineage."""
        previous_rdd, self._frame = self._frame, self._frame.map(transform).persist(
            _CACHE_LEVEL
        )
        self._frame.checkpoint()
        self._frame.count()
        previous_rdd.unpersist()
