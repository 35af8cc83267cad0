"""Per-label gradient-boosted trees, trained by aggregating full gradient histograms in Spark.

For each level of each tree, tasks sum the current gradients of their rows by label, node, feature and bin. Spark
reduces the histograms by label, the executors find the best splits, and only those are collected to the driver.
Labels are independent but share each pass: 300 trees of depth 5 take 1,500 passes for any number of labels, whereas
Spark's GBTClassifier takes that many per label. The passes use the RDD API to avoid planning a query for each one.
If the data fits in one shard, no aggregation is needed and each task trains all trees for its labels in one pass.

Large training sets use histogram subtraction: only one child's histogram is built per split, and its sibling's is
derived from the parent's (Ke et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagloom.learning.base import TrainingSet, log_odds, sigmoid
from tagloom.plans.bounded import broadcast_weights
from tagloom.plans.matrices import to_lists, to_matrix
from tagloom.plans.storage import get_shared_folder

ROWS_PER_TASK = 100_000
LABELS_PER_TASK = 16
# Below this row count, skip histogram subtraction and build both children's histograms directly.
MIN_ROWS_TO_SUBTRACT = 10_000

# Bin edges extend this many standard deviations from the feature mean and are densest near the mean.
_BIN_EDGE_RANGE = 4.0
# Tasks recompute current margins from the most recent trees; margins are checkpointed after this many trees.
_TREES_PER_CHECKPOINT = 20
# Process two features at once when their joint histogram averages at least this many rows per cell.
_ROWS_PER_JOINT_CELL = 2
# Bin and leaf indices must fit in one byte.
_BIN_LIMIT, _DEPTH_LIMIT = 256, 8


class _Tree(NamedTuple):
    """Splits (in heap order) and leaf values for one boosting round, with one row per label."""

    features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    def of(self, labels: range) -> _Tree:
        return _Tree(*(array[labels.start : labels.stop] for array in self))

    def deepened(
        self, features: np.ndarray, cuts: np.ndarray, leaf_values: np.ndarray
    ) -> _Tree:
        return _Tree(
            np.hstack([self.features, features]),
            np.hstack([self.cuts, cuts]),
            leaf_values,
        )


class _Tile(NamedTuple):
    """A shard of training rows, stored one per column, with targets and cached margins for a group of labels."""

    labels: range
    n_bins: int
    bins: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    margins: np.ndarray


class _TreeParams(NamedTuple):
    """Tree growth parameters. Setting `unit` quantizes gradients to that step and enables histogram subtraction."""

    n_trees: int
    depth: int
    choose: Callable[[np.ndarray], tuple[np.ndarray, ...]]
    unit: float | None


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Complete binary trees in heap order, indexed by (tree, label, node). Scores are probabilities.

    A row goes to the right child if its value for the split feature exceeds `edges[feature, cut]`.
    """

    base_margins: np.ndarray
    edges: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    leaf_values: np.ndarray

    boundary = 0.5

    def score(self, features: DataFrame) -> DataFrame:
        arrays = (
            self.base_margins,
            self.edges,
            self.features.astype(int),
            self.cuts.astype(np.uint8),
            self.leaf_values,
        )
        broadcast_model = broadcast_weights(features.sparkSession, *arrays)

        def score_batch(dense: pa.Array) -> pa.Array:
            base_margins, edges, *trees = broadcast_model.value
            bins = _bin_features(to_matrix(dense, len(dense[0])), edges)
            return to_lists(
                sigmoid(_add_trees(base_margins[:, None], bins, list(zip(*trees)))).T
            )

        return features.withColumn(
            "score_vector", F.arrow_udf(score_batch, "array<double>")("dense")
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Boosting with the log loss on dense features, each cut into `n_bins` bins. Leaves take Newton steps."""

    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    n_bins: int = 32
    l2_penalty: float = 1.0
    min_leaf_curvature: float = 0.001

    def fit(self, training: TrainingSet) -> TreeEnsemble:
        if training.shape.n_sparse:
            raise ValueError(
                "trees need dense features, such as latent coordinates or embeddings"
            )
        if (
            self.n_trees < 1
            or not 1 <= self.max_depth <= _DEPTH_LIMIT
            or not 2 <= self.n_bins <= _BIN_LIMIT
        ):
            raise ValueError(
                f"there must be a tree, of depth 1 to {_DEPTH_LIMIT} and on 2 to {_BIN_LIMIT} bins"
            )
        n_rows, edges, class_weights = self._survey(training)
        base_margins = log_odds(*class_weights)
        n_shards = math.ceil(n_rows / ROWS_PER_TASK)
        quant_step = (
            _quantization_step(class_weights.sum(axis=0).max(initial=0))
            if n_rows >= MIN_ROWS_TO_SUBTRACT
            else None
        )
        find_splits = partial(
            _find_best_splits,
            l2_penalty=self.l2_penalty,
            min_curvature=self.min_leaf_curvature,
            rate=self.learning_rate,
        )
        growth = _TreeParams(
            self.n_trees,
            self.max_depth if training.n_labels else 0,
            find_splits,
            quant_step,
        )
        tiles = _build_tiles(training, n_shards, edges, base_margins)
        if n_shards > 1:
            return TreeEnsemble(
                base_margins,
                edges,
                *_boost_across_shards(tiles, training.n_labels, growth),
            )
        trees_by_group = tiles.map(partial(_boost_tile, growth=growth)).collect()
        return TreeEnsemble(base_margins, edges, *map(np.hstack, zip(*trees_by_group)))

    def _survey(self, training: TrainingSet) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the row count, upper bin edges per feature, and total positive and negative weight per label."""
        # If there are no features, substitute a constant one, which yields no splits.
        dense = array_to_vector(
            F.col("dense") if training.shape.n_dense else F.array(F.lit(0.0))
        )
        targets = F.col("target").cast("array<double>")
        classes = array_to_vector(
            F.concat(
                targets, F.transform(targets, lambda y: 1 - y), F.array(F.lit(0.0))
            )
        )
        if training.rows.isEmpty():
            raise ValueError("there are no training rows")
        n_rows, moments, class_weights = training.rows.agg(
            F.count("*"),
            Summarizer.metrics("mean", "std").summary(dense),
            Summarizer.sum(classes, F.col("row_weight")),
        ).first()
        z_scores = np.sinh(
            np.linspace(-1, 1, self.n_bins - 1) * np.arcsinh(_BIN_EDGE_RANGE)
        )
        thresholds = moments.mean.toArray()[:, None] + np.outer(
            moments.std.toArray(), z_scores
        )
        edges = np.pad(thresholds, [(0, 0), (0, 1)], constant_values=np.inf)
        return n_rows, edges, class_weights.toArray()[:-1].reshape(2, training.n_labels)


def _boost_tile(tile: _Tile, growth: _TreeParams) -> tuple[np.ndarray, ...]:
    """Train all trees for a tile's labels locally. The tile must contain every training row."""
    trees = []
    for _ in range(growth.n_trees):
        tree = _init_tree(len(tile.labels))
        grad_hess = _compute_grad_hess(tile, growth.unit)
        histograms = None
        for _ in range(growth.depth):
            parents = histograms if growth.unit else None
            histograms = _derive_sibling_histograms(
                _build_histograms(tile, grad_hess, tree, parents is not None),
                parents,
                tree,
            )
            tree = tree.deepened(*growth.choose(histograms))
        trees.append(tree)
        tile = tile._replace(margins=_add_trees(tile.margins, tile.bins, [tree]))
    return tuple(map(np.stack, zip(*trees)))


def _boost_across_shards(
    tiles: RDD, n_labels: int, growth: _TreeParams
) -> tuple[np.ndarray, ...]:
    tiles, trees = _cache_and_checkpoint(tiles), []
    while len(trees) < growth.n_trees:
        recent_trees = []
        for _ in range(min(_TREES_PER_CHECKPOINT, growth.n_trees - len(trees))):
            recent_trees.append(
                _grow_tree(tiles, tuple(recent_trees), n_labels, growth)
            )
        previous_tiles = tiles
        tiles = _cache_and_checkpoint(
            tiles.map(partial(_update_margins, trees=recent_trees))
        )
        previous_tiles.unpersist()
        trees += recent_trees
    tiles.unpersist()
    return tuple(map(np.stack, zip(*trees)))


def _grow_tree(
    tiles: RDD, recent_trees: Sequence[_Tree], n_labels: int, growth: _TreeParams
) -> _Tree:
    """Grow one tree per label in one pass per level, caching parent histograms on the executors for the next level."""
    tree, levels = _init_tree(n_labels), []
    for depth in range(growth.depth):
        histograms = _aggregate_level_histograms(
            tiles,
            recent_trees,
            tree,
            levels[-1] if levels and growth.unit else None,
            growth.unit,
        )
        levels.append(
            histograms.persist(StorageLevel.MEMORY_AND_DISK)
            if depth + 1 < growth.depth
            else histograms
        )
        splits_by_label = [
            splits
            for _, splits in sorted(histograms.mapValues(growth.choose).collect())
        ]
        tree = tree.deepened(*map(np.concatenate, zip(*splits_by_label)))
    for histograms in levels:
        histograms.unpersist().cleanShuffleDependencies()
    return tree


def _aggregate_level_histograms(
    tiles: RDD,
    recent_trees: Sequence[_Tree],
    tree: _Tree,
    parents: RDD | None,
    quant_step: float | None,
) -> RDD:
    """Aggregate the current level's histograms across all shards, keyed by label."""
    has_parents = parents is not None
    n_partitions = min(len(tree.cuts), tiles.context.defaultParallelism)

    def build_tile_histograms(tile: _Tile) -> Iterator[tuple[int, np.ndarray]]:
        histograms = _build_histograms(
            tile,
            _compute_grad_hess(_update_margins(tile, recent_trees), quant_step),
            tree.of(tile.labels),
            has_parents,
        )
        return zip(tile.labels, histograms[:, None])

    def derive_siblings(joined: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (label, _derive_sibling_histograms(*pair, tree.of(range(label, label + 1))))
            for label, pair in joined
        )

    totals = tiles.flatMap(build_tile_histograms).reduceByKey(np.add, n_partitions)
    return (
        totals.join(parents, n_partitions).mapPartitions(
            derive_siblings, preservesPartitioning=True
        )
        if has_parents
        else totals
    )


def _build_tiles(
    training: TrainingSet, n_shards: int, edges: np.ndarray, base_margins: np.ndarray
) -> RDD:
    """Build a tile RDD with one partition per (row shard, label group), using enough groups to keep all cores busy."""
    n_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    n_labels = training.n_labels
    group_size = max(1, min(LABELS_PER_TASK, math.ceil(n_labels * n_shards / n_cores)))
    n_groups = max(1, math.ceil(n_labels / group_size))

    def bin_rows(dense: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, _bin_features(to_matrix(dense, len(dense[0])), edges).T.copy()),
            pa.binary(),
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for binned, weights, targets in (batch.columns for batch in batches):
            bins = (
                np.frombuffer(b"".join(binned.to_pylist()), np.uint8)
                .reshape(-1, len(edges))
                .T
            )
            is_positive = to_matrix(targets, n_labels).T != 0
            arrays = {
                "bins": bins,
                "weights": weights.to_numpy().astype(np.float64),
                "targets": is_positive,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def build_tile(tile_id: int, batches: Iterator[Row]) -> Iterator[_Tile]:
        labels = range(n_labels)[tile_id % n_groups * group_size :][:group_size]
        chunks = []
        for batch in batches:
            weights = np.frombuffer(batch.weights)
            targets = np.frombuffer(batch.targets, np.bool_).reshape(
                n_labels, len(weights)
            )[labels]
            chunks.append(
                (
                    np.frombuffer(batch.bins, np.uint8).reshape(-1, len(weights)),
                    weights,
                    targets,
                )
            )
        if chunks:
            bins, weights, targets = map(np.hstack, zip(*chunks))
            margins = np.repeat(base_margins[labels, None], len(weights), axis=1)
            yield _Tile(labels, edges.shape[1], bins, weights, targets, margins)

    first_tile_id = F.pmod(F.xxhash64("row_id"), F.lit(n_shards)).cast("int") * n_groups
    # Rows are replicated per label group, so bin them first to shuffle only one byte per feature.
    binned_df = training.rows.withColumn(
        "bins", F.arrow_udf(bin_rows, "binary")("dense")
    )
    replicated_df = binned_df.withColumn(
        "tile_no", F.explode(F.sequence(first_tile_id, first_tile_id + n_groups - 1))
    )
    partitioned_df = replicated_df.repartitionById(
        n_shards * n_groups, "tile_no"
    ).select("bins", "row_weight", "target")
    get_shared_folder(partitioned_df.sparkSession)
    return partitioned_df.mapInArrow(
        serialize_batches, "bins binary, weights binary, targets binary"
    ).rdd.mapPartitionsWithIndex(build_tile)


def _cache_and_checkpoint(tiles: RDD) -> RDD:
    """Cache the tiles and checkpoint them to the shared folder so they survive executor loss."""
    tiles.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    tiles.count()
    return tiles


def _update_margins(tile: _Tile, trees: Sequence[_Tree]) -> _Tile:
    return tile._replace(
        margins=_add_trees(
            tile.margins, tile.bins, [tree.of(tile.labels) for tree in trees]
        )
    )


def _init_tree(n_labels: int) -> _Tree:
    return _Tree(
        np.zeros((n_labels, 0), np.int32),
        np.zeros((n_labels, 0), np.uint8),
        np.zeros((n_labels, 1)),
    )


def _quantization_step(total_weight: float) -> float:
    """Return a power of two whose multiples sum exactly, so histogram subtraction leaves empty bins at zero."""
    return 2 * math.ulp(max(total_weight, 1))


def _compute_grad_hess(tile: _Tile, quant_step: float | None) -> np.ndarray:
    """Return a complex array of gradients (real part) and Hessians (imaginary part), indexed by (label, row)."""
    probabilities = sigmoid(tile.margins)
    grad_hess = tile.weights * (
        probabilities - tile.targets + 1j * probabilities * (1 - probabilities)
    )
    return np.rint(grad_hess / quant_step) * quant_step if quant_step else grad_hess


def _outer_children(tree: _Tree, n_bins: int) -> np.ndarray:
    """For each label and last-level split, return the child farther from the feature mean, usually the smaller one."""
    n_parents = tree.leaf_values.shape[1] // 2
    return 2 * np.arange(n_parents) + (tree.cuts[:, -n_parents:] >= (n_bins - 1) // 2)


def _build_histograms(
    tile: _Tile, grad_hess: np.ndarray, tree: _Tree, outer_only: bool
) -> np.ndarray:
    """Build cumulative gradient and Hessian histograms, indexed by (label, node, feature, cut).

    Covers all current leaves, or only the outer children if `outer_only` is set.
    """
    (n_labels, n_nodes), n_bins = tree.leaf_values.shape, tile.n_bins
    nodes, labels, rows = (
        _find_leaf_indices(tile.bins, tree.features, tree.cuts),
        np.arange(n_labels)[:, None],
        None,
    )
    if outer_only:
        labels, rows = np.nonzero(
            np.take_along_axis(_outer_children(tree, n_bins), nodes // 2, axis=1)
            == nodes
        )
        nodes, grad_hess, n_nodes = (
            nodes[labels, rows] // 2,
            grad_hess[labels, rows],
            n_nodes // 2,
        )
    node_ids, grad_hess, total_nodes = (
        labels * n_nodes + nodes,
        grad_hess.ravel(),
        n_labels * n_nodes,
    )

    def scatter_add(cells: np.ndarray, offsets: np.ndarray, *shape: int) -> np.ndarray:
        histogram = np.zeros(total_nodes * math.prod(shape), np.complex128)
        np.add.at(
            histogram,
            (offsets + (cells if rows is None else cells.take(rows))).ravel(),
            grad_hess,
        )
        return histogram.reshape(total_nodes, *shape)

    histograms = np.empty((total_nodes, len(tile.bins), n_bins), np.complex128)
    n_paired = (
        len(tile.bins) // 2 * 2
        if len(grad_hess) >= _ROWS_PER_JOINT_CELL * total_nodes * n_bins**2
        else 0
    )
    offsets = node_ids * n_bins
    joint_offsets = node_ids * n_bins**2
    for first in range(0, n_paired, 2):
        joint = scatter_add(
            tile.bins[first] * np.uint16(n_bins) + tile.bins[first + 1],
            joint_offsets,
            n_bins,
            n_bins,
        )
        histograms[:, first], histograms[:, first + 1] = joint.sum(axis=2), joint.sum(
            axis=1
        )
    for feature in range(n_paired, len(tile.bins)):
        histograms[:, feature] = scatter_add(tile.bins[feature], offsets, n_bins)
    return np.cumsum(histograms, axis=2, out=histograms).reshape(
        n_labels, n_nodes, -1, n_bins
    )


def _derive_sibling_histograms(
    child_histograms: np.ndarray, parents: np.ndarray | None, tree: _Tree
) -> np.ndarray:
    """Return histograms for the whole level, subtracting each outer child from its parent to get its sibling.

    If `parents` is None, `child_histograms` already covers every node and is returned unchanged.
    """
    if parents is None:
        return child_histograms
    n_labels, n_parents, n_features, n_bins = parents.shape
    labels = np.arange(n_labels)[:, None]
    children = _outer_children(tree, n_bins)
    histograms = np.empty((n_labels, 2 * n_parents, n_features, n_bins), np.complex128)
    histograms[labels, children], histograms[labels, children ^ 1] = (
        child_histograms,
        parents - child_histograms,
    )
    return histograms


def _find_best_splits(
    sums: np.ndarray, l2_penalty: float, min_curvature: float, rate: float
) -> tuple[np.ndarray, ...]:
    """Return the highest-gain feature and cut per label and node, and both children's Newton steps scaled by `rate`.

    Ties go to the first feature and cut. If no split has positive gain, all rows go to the left child.
    """

    def leaf_gain(grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess.real**2 / (grad_hess.imag + l2_penalty)

    def find_best_cut(left: np.ndarray) -> int:
        total = left[n_bins - 1 : n_bins]
        right = total - left
        gains = (leaf_gain(left) + leaf_gain(right) - leaf_gain(total)) * (
            np.minimum(left.imag, right.imag) >= min_curvature
        )
        return gains.argmax() if gains.max() > 0 else n_bins - 1

    n_labels, n_nodes, _, n_bins = sums.shape
    left_sums = sums.reshape(n_labels * n_nodes, -1)
    best_indices = np.array([find_best_cut(left) for left in left_sums])
    left = left_sums[np.arange(len(left_sums)), best_indices]
    children = np.column_stack([left, left_sums[:, n_bins - 1] - left]).reshape(
        n_labels, 2 * n_nodes
    )
    features, cuts = np.divmod(best_indices.reshape(n_labels, n_nodes), n_bins)
    return (
        features.astype(np.int32),
        cuts.astype(np.uint8),
        rate * (-children.real / (children.imag + l2_penalty)),
    )


def _level_slice(depth: int) -> slice:
    return slice(2**depth - 1, 2 ** (depth + 1) - 1)


def _bin_features(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a uint8 bin index per feature and document, such that `bin > cut` means `value > edges[feature, cut]`."""
    columns = values.T if values.shape[1] else np.zeros((1, len(values)))
    return np.array([np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8)


def _find_leaf_indices(
    bins: np.ndarray, features: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return the leaf index, counted from the left, for each label and document.

    Evaluating every split and selecting bottom-up needs only sequential byte operations, which is
    several times faster than traversing the tree for each document.
    """
    n_labels, n_splits = features.shape
    if n_splits == 0:
        return np.zeros((n_labels, bins.shape[1]), np.uint8)
    goes_right = (bins[features] > cuts[..., None]).view(np.uint8)
    last_level = n_splits.bit_length() - 1
    leaves = goes_right[:, _level_slice(last_level)]
    for depth in reversed(range(last_level)):
        left = leaves[:, 0::2]
        right = leaves[:, 1::2] + 2 ** (last_level - depth)
        leaves = left + goes_right[:, _level_slice(depth)] * (right - left)
    return leaves[:, 0]


def _add_trees(
    margins: np.ndarray, bins: np.ndarray, trees: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    for features, cuts, leaf_values in trees:
        n_labels, n_leaves = leaf_values.shape
        margins = margins + leaf_values.take(
            np.arange(n_labels)[:, None] * n_leaves
            + _find_leaf_indices(bins, features, cuts)
        )
    return margins
