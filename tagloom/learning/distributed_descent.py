"""Batched L-BFGS with optimizer state kept on the executors.

Larger datasets need more passes, so optimizing on the driver means collecting ever more gradients. Here the
optimizers are split into groups of bounded size, one per partition. Each pass shuffles gradients to their group
and the next trial points back to the data partitions. The driver collects one count per pass and the final solutions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel

from tagloom.learning.descent import LBFGSState, log_convergence
from tagloom.plans.blocks import Block, Blocks, Sums
from tagloom.plans.parallel import return_freed_memory

# Optimizers keyed by their index in the input sequence.
_OptimizerGroup = dict[int, LBFGSState]
_FinalizeFn = Callable[[np.ndarray, np.ndarray, np.ndarray], Sums]

# A group of this size takes about 22 MB, including L-BFGS history.
WEIGHTS_PER_GROUP = 2**18
# Limits lineage length, and therefore how many passes are recomputed after executor loss.
PASSES_PER_CHECKPOINT = 25


def minimize_on_executors(
    optimizers: Sequence[LBFGSState],
    blocks: Blocks,
    contribution: Callable[[Block, tuple[list[int], np.ndarray]], Sums],
    finish: _FinalizeFn,
    max_passes: int,
) -> list[np.ndarray]:
    """Run the same steps as `minimize` and return each optimizer's best point, without mutating `optimizers`.

    `contribution(block, (indices, points))` takes one column per active optimizer and returns the block's partial
    objective values and gradients. `finish(points, values, gradients)` adds the data-independent terms.
    """
    n_groups = min(
        len(optimizers),
        math.ceil(
            sum(optimizer.best.size for optimizer in optimizers) / WEIGHTS_PER_GROUP
        ),
    )
    indexed = list(enumerate(optimizers))
    groups, request = _cache_with_request(
        blocks.per_slice(
            [dict(indexed[offset::n_groups]) for offset in range(n_groups)]
        )
    )
    cached_rdds = [groups, request]
    try:
        n_active, n_passes = _count_active(request), 0
        while n_active and n_passes < max_passes:
            n_passes += 1
            sums = blocks.sliced_total(contribution, request, n_groups).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            cached_rdds.append(sums)
            # Materialize now: aggregating inside the update tasks would need a second Python worker per core.
            sums.count()
            # Both RDDs are co-partitioned, so the L-BFGS history is not shuffled.
            groups_and_sums = groups.union(sums).partitionBy(n_groups)
            groups, request = _cache_with_request(
                groups_and_sums.mapPartitions(
                    partial(_step_groups, finish), preservesPartitioning=True
                )
            )
            cached_rdds += [groups, request]
            if n_passes % PASSES_PER_CHECKPOINT == 0:
                groups.checkpoint()
            n_active = _count_active(request)
            # Shuffle cleanup walks the lineage up to cached RDDs, so run it before unpersisting the previous pass.
            sums.cleanShuffleDependencies()
            request.cleanShuffleDependencies()
            while cached_rdds[0] is not groups:
                cached_rdds.pop(0).unpersist()
        log_convergence(len(optimizers), n_active, n_passes)
        best_points = groups.values().mapPartitions(_get_best_points).collectAsMap()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return [best_points[index] for index in range(len(optimizers))]


def _cache_with_request(groups: RDD) -> tuple[RDD, RDD]:
    """Cache and return the optimizer groups and their evaluation request for the next pass."""
    request = (
        groups.persist(StorageLevel.MEMORY_AND_DISK)
        .flatMap(_get_trial_points)
        .repartition(1)
        .mapPartitions(_build_request)
    )
    return groups, request.persist(StorageLevel.MEMORY_AND_DISK)


def _get_trial_points(
    numbered: tuple[int, _OptimizerGroup],
) -> list[tuple[int, int, np.ndarray]]:
    group_id, group = numbered
    return [
        (index, group_id, optimizer.trial)
        for index, optimizer in group.items()
        if not optimizer.is_done
    ]


def _build_request(trials: Iterable[tuple[int, int, np.ndarray]]) -> Iterator[tuple]:
    if sorted_trials := sorted(trials, key=itemgetter(0)):
        indices, group_ids, points = zip(*sorted_trials)
        yield np.array(group_ids), (list(indices), _as_columns(points))


def _count_active(request: RDD) -> int:
    return request.keys().map(len).sum()


def _step_groups(
    finish: _FinalizeFn, pairs: Iterable[tuple[int, _OptimizerGroup | Sums]]
) -> Iterable[tuple[int, _OptimizerGroup]]:
    """Advance each group by one step. Fully converged groups receive no sums and are returned unchanged."""
    groups, sums = {}, {}
    for group_id, item in pairs:
        (groups if isinstance(item, dict) else sums)[group_id] = item
    for group_id, totals in sums.items():
        active = [
            optimizer
            for optimizer in groups[group_id].values()
            if not optimizer.is_done
        ]
        values, gradients = finish(
            _as_columns([optimizer.trial for optimizer in active]), *totals
        )
        for optimizer, value, gradient in zip(
            active, values.tolist(), gradients.T, strict=True
        ):
            optimizer.advance(value, gradient.copy())
    return groups.items()


def _get_best_points(groups: Iterable[_OptimizerGroup]) -> list[tuple[int, np.ndarray]]:
    points = [
        (index, optimizer.best)
        for group in groups
        for index, optimizer in group.items()
    ]
    # Idle workers would otherwise retain the memory allocated for L-BFGS history.
    return_freed_memory()
    return points


def _as_columns(points: Sequence[np.ndarray]) -> np.ndarray:
    return np.ascontiguousarray(np.array(points).T)
