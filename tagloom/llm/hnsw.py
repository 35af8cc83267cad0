"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Insertions and searches are batched, so each step is a single vectorized NumPy operation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 256
_MAX_INSERTIONS = 1_024
# Beam entries pack the distance, node id and expanded flag into an int64, so they sort by distance.
_UNUSED_ENTRY = np.iinfo(np.int64).max


class DenseRegionCriteria(NamedTuple):
    """A vector is in a dense region if more than `size` other vectors have at least this `similarity` to it."""

    similarity: float = np.inf
    size: int = 0


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph, where `layers[level][node]` is a node's adjacency list.

    Each layer contains a prefix of the nodes in the layer below. Node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        degree: int,
        beam: int,
        density: DenseRegionCriteria = DenseRegionCriteria(),
    ) -> HnswGraph:
        """Build a graph from randomly ordered float32 unit vectors, inserting each with `degree` edges per layer.

        A dense region of near-duplicates, as defined by `density`, would saturate the beam of any nearby search,
        so its later members are skipped.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(layer_sizes) - 1)
        graph = cls(
            vectors,
            [
                np.full(shape, NO_NODE, np.int32)
                for shape in zip(layer_sizes, max_degrees)
            ],
        )
        n_processed = 1
        for level in reversed(range(len(layer_sizes))):
            while n_processed < layer_sizes[level]:
                nodes = np.arange(
                    n_processed,
                    min(
                        2 * n_processed,
                        n_processed + _MAX_INSERTIONS,
                        layer_sizes[level],
                    ),
                )
                graph._insert(nodes, level, degree, beam, density)
                n_processed += len(nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, min_similarity: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) pairs among each query's top `beam` results that meet `min_similarity`."""
        pairs = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes, similarities = self._search_layer(
                batch, self._descend(batch, 0), 0, beam
            )
            rows, ranks = (similarities >= min_similarity).nonzero()
            pairs.append(np.stack([start + rows, nodes[rows, ranks]]).astype(np.int32))
        return tuple(np.hstack(pairs))

    @property
    def members(self) -> np.ndarray:
        """The indexed nodes, excluding those skipped during insertion."""
        return np.union1d([0], np.flatnonzero(self.layers[0][:, 0] != NO_NODE))

    @cached_property
    def _is_seen(self) -> np.ndarray:
        """A reusable visited mask with one row per query in a batch.

        Each search resets only the flags it set, so its cost does not depend on the size of the mask.
        """
        visited = np.zeros((_BATCH_SIZE, len(self.vectors) + 1), np.bool_)
        visited[:, 0] = True
        return visited

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._search_layer(queries, entry_points, upper_level, 1)
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, nodes: np.ndarray, level: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from the entry `nodes` until every node in each query's beam is expanded."""
        if len(queries) > _BATCH_SIZE:
            batches = [
                slice(start, start + _BATCH_SIZE)
                for start in range(0, len(queries), _BATCH_SIZE)
            ]
            results = [
                self._search_layer(queries[batch], nodes[batch], level, beam)
                for batch in batches
            ]
            return tuple(map(np.vstack, zip(*results)))
        neighbours = self.layers[level]
        visited = self._is_seen.reshape(-1)
        visited_indices = []
        beams = np.full((len(queries), beam), _UNUSED_ENTRY)
        active = np.arange(len(queries))
        while active.size:
            distances = (
                2
                - (self.vectors.take(nodes, axis=0) @ queries[active, :, None])[:, :, 0]
            )
            flat_indices = (active * self._is_seen.shape[1] - NO_NODE)[:, None] + nodes
            is_new = ~visited.take(flat_indices)
            entries = np.where(
                is_new,
                (distances.view(np.int32).astype(np.int64) << 32) | (nodes << 1),
                _UNUSED_ENTRY,
            )
            visited_indices.append(flat_indices.compress(is_new.reshape(-1)))
            visited[visited_indices[-1]] = True

            best = np.sort(np.hstack([beams[active], entries]), axis=1)[:, :beam]
            nearest_index = np.arange(len(active)), (best & 1).argmin(axis=1)
            nearest = best[nearest_index]
            best[nearest_index] |= 1
            beams[active] = best
            is_unexpanded = nearest & 1 == 0
            active, nodes = (
                active[is_unexpanded],
                neighbours[(nearest[is_unexpanded] & 0xFFFFFFFF) >> 1],
            )
        visited[np.concatenate(visited_indices)] = False
        is_used = beams != _UNUSED_ENTRY
        similarities = 2 - (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(is_used, (beams & 0xFFFFFFFF) >> 1, NO_NODE), np.where(
            is_used, similarities, -np.inf
        )

    def _insert(
        self,
        nodes: np.ndarray,
        top_level: int,
        degree: int,
        beam: int,
        density: DenseRegionCriteria,
    ) -> None:
        queries = self.vectors[nodes]
        candidates_by_level = {}
        candidates = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates, similarities = self._search_layer(
                queries, candidates, level, beam
            )
            candidates_by_level[level] = candidates
        # Nodes in this batch are not in the graph yet, so compare them with each other directly.
        pairwise_sims = queries @ queries.T
        is_similar = np.hstack(
            [
                similarities >= density.similarity,
                np.tril(pairwise_sims >= density.similarity, -1),
            ]
        )
        to_insert = np.flatnonzero(is_similar.sum(axis=1) <= density.size)
        nodes = nodes[to_insert]
        batch_neighbours = nodes[
            np.argsort(-pairwise_sims[to_insert][:, to_insert], axis=1)[:, : degree + 1]
        ]
        for level, candidates in candidates_by_level.items():
            selected = self._diverse(
                nodes, np.hstack([candidates[to_insert], batch_neighbours]), degree
            )
            self.layers[level][nodes, : selected.shape[1]] = selected
            rows, ranks = (selected != NO_NODE).nonzero()
            self._link_back(self.layers[level], selected[rows, ranks], nodes[rows])

    def _link_back(
        self, neighbours: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add edges from `sources` to `targets`, and prune adjacency lists that exceed their capacity."""
        capacity = neighbours.shape[1]
        order = np.flatnonzero((neighbours[sources] != targets[:, None]).all(axis=1))
        order = order[np.argsort(sources[order], kind="stable")]
        updated, starts, rows = np.unique(
            sources[order], return_index=True, return_inverse=True
        )
        slots = (
            (neighbours[updated] != NO_NODE).sum(axis=1)[rows]
            + np.arange(len(rows))
            - starts[rows]
        )

        candidates = np.pad(
            neighbours[updated], ((0, 0), (0, capacity // 2)), constant_values=NO_NODE
        )
        in_bounds = slots < candidates.shape[1]
        candidates[rows[in_bounds], slots[in_bounds]] = targets[order][in_bounds]
        has_overflow = candidates[:, capacity] != NO_NODE
        candidates[has_overflow, :capacity] = self._diverse(
            updated[has_overflow], candidates[has_overflow], capacity
        )
        neighbours[updated] = candidates[:, :capacity]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select each node's nearest candidates that are closer to it than to any already selected neighbour.

        This heuristic preserves edges out of a dense cluster, whose nearest neighbours all lie within the cluster.
        """
        selected = np.full((len(nodes), limit), NO_NODE)
        for start in range(0, len(nodes), _BATCH_SIZE):
            node_ids = nodes[start : start + _BATCH_SIZE]
            candidate_ids = candidates[start : start + _BATCH_SIZE]
            sims = (self.vectors[candidate_ids] @ self.vectors[node_ids, :, None])[
                :, :, 0
            ]
            sims[(candidate_ids == NO_NODE) | (candidate_ids == node_ids[:, None])] = (
                -np.inf
            )
            order = np.argsort(-sims, axis=1)
            candidate_ids = np.take_along_axis(candidate_ids, order, 1)
            sims = np.take_along_axis(sims, order, 1)

            vectors = self.vectors[candidate_ids]
            is_diverse = vectors @ vectors.transpose(0, 2, 1) < sims[:, None, :]
            is_selected = np.isfinite(sims)
            for rank in range(candidate_ids.shape[1] - 1):
                is_selected[:, rank + 1 :] &= (
                    is_diverse[:, rank, rank + 1 :] | ~is_selected[:, rank, None]
                )
            slots = is_selected.cumsum(axis=1) - 1
            rows, ranks = (is_selected & (slots < limit)).nonzero()
            selected[start + rows, slots[rows, ranks]] = candidate_ids[rows, ranks]
        return selected
