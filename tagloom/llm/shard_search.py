"""Build a shard's HNSW graph, estimate its recall, and search two shards against each other's graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.functions.tokens import group_by_document
from tagloom.llm.components import local_connected_components
from tagloom.llm.hnsw import DenseRegionCriteria, HnswGraph

GRAPH_COLUMNS = "position int, links array<int>, beam int, recall double"
SEARCH_RESULT_SCHEMA = "node bigint, root bigint, n_links bigint, is_scanned boolean"

# The graphs use single precision, so searches also return candidates slightly below the threshold.
_SEARCH_MARGIN = 1e-4
_BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class ShardSearch:
    """Finds pairs with cosine similarity of at least `threshold`, using graphs with `degree` links per node and layer.

    Estimating recall does not require any matches in the data. It generates `n_probes` synthetic queries, each exactly
    at the threshold from a sampled node (the hardest case), and doubles `beam` until recall reaches `min_recall`.

    The beam width must not cap a vector's matches. A vector whose results fill a quarter of the beam therefore falls
    back to a brute-force scan of the shard, as does one excluded from its own graph for that reason. If recall is still
    too low at `max_beam`, every vector is scanned against that shard.
    """

    threshold: float = 0.9
    degree: int = 16
    beam: int = 64
    max_beam: int = 2_048
    min_recall: float = 0.98
    n_probes: int = 400

    def build(self, rows: pa.Table) -> pa.Table:
        """Index one shard and return its rows sorted by `order`, with links and recall statistics in `GRAPH_COLUMNS`."""
        rows = rows.sort_by("order")
        graph = HnswGraph.build(
            _l2_normalize(_to_matrix(rows)),
            self.degree,
            self.beam,
            self._crowd(self.beam),
        )
        beam = self.beam
        while (
            recall := self.audit(graph, beam)
        ) < self.min_recall and beam < self.max_beam:
            beam *= 2
        # Each row stores its neighbours from all of its layers, bottom layer first.
        row_idx = np.concatenate(
            [np.repeat(np.arange(len(layer)), layer.shape[1]) for layer in graph.layers]
        )
        order = np.argsort(row_idx, kind="stable")
        graph_columns = {
            "position": np.arange(len(rows), dtype=np.int32),
            "links": group_by_document(
                np.concatenate(graph.layers, axis=None)[order],
                row_idx[order],
                len(rows),
            ),
            "beam": np.full(len(rows), beam, np.int32),
            "recall": np.full(len(rows), recall),
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | graph_columns)

    def audit(self, graph: HnswGraph, beam: int) -> float:
        """Estimate recall at this beam width as the fraction of new synthetic probes matched to their target node."""
        rng = np.random.default_rng(beam)
        targets, others = rng.choice(graph.members, (2, self.n_probes))
        # Perturb each probe towards another vector in the shard to mimic a real neighbour; pure noise is an easier case.
        base = graph.vectors[targets]
        direction = graph.vectors[others] + 1e-3 * rng.normal(
            size=graph.vectors[others].shape
        )
        direction -= base * np.einsum("ij,ij->i", base, direction)[:, None]
        direction /= np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1e-9)
        probes = self.threshold * base + math.sqrt(1 - self.threshold**2) * direction
        probe_idx, nodes, is_found = self._search(
            graph, probes.astype(np.float32), beam
        )
        is_found[probe_idx[nodes == targets[probe_idx]]] = True
        return float(is_found.mean())

    def compare(self, left_shard: Shard, right_shard: Shard) -> pa.RecordBatch:
        """Return `SEARCH_RESULT_SCHEMA` rows for the matched or scanned vectors of two shards, which may be the same."""
        links = _Links(left_shard, right_shard, self.threshold)
        sides = [
            (left_shard, right_shard, 0, links.first_guest),
            (right_shard, left_shard, links.first_guest, 0),
        ][: 2 - (left_shard is right_shard)]
        candidate_pairs = [np.empty((2, 0), np.int64)]
        is_scanned = np.ones(len(links.nodes), np.bool_)
        for source, target, source_offset, target_offset in sides:
            if target.recall >= self.min_recall:
                queries = source.graph.members
                query_idx, neighbours, is_saturated = self._search(
                    target.graph, source.graph.vectors[queries], target.beam
                )
                is_scanned[source_offset + queries] = is_saturated
                candidate_pairs.append(
                    np.sort(
                        [
                            source_offset + queries[query_idx],
                            target_offset + neighbours,
                        ],
                        axis=0,
                    )
                )
        left, right = np.unique(np.hstack(candidate_pairs), axis=1)
        needs_verification = (left < right) & ~is_scanned[left] & ~is_scanned[right]
        links.verify_pairs(left[needs_verification], right[needs_verification])

        left_rows = np.arange(len(left_shard.nodes))
        right_rows = np.arange(links.first_guest, len(links.nodes))
        links.scan(left_rows[is_scanned[left_rows]], right_rows)
        links.scan(
            left_rows[~is_scanned[left_rows]], right_rows[is_scanned[right_rows]]
        )
        columns = {
            "node": links.nodes,
            "root": links.nodes[links.roots],
            "n_links": links.n_links,
        }
        return pa.record_batch(columns | {"is_scanned": is_scanned}).filter(
            (links.n_links > 0) | is_scanned
        )

    def _search(
        self, graph: HnswGraph, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs, and a mask of the queries omitted because they saturate the beam."""
        query_idx, nodes = graph.search(queries, beam, self.threshold - _SEARCH_MARGIN)
        is_saturated = (
            np.bincount(query_idx, minlength=len(queries)) > self._crowd(beam).size
        )
        return (
            query_idx[~is_saturated[query_idx]],
            nodes[~is_saturated[query_idx]],
            is_saturated,
        )

    def _crowd(self, beam: int) -> DenseRegionCriteria:
        return DenseRegionCriteria(self.threshold, max(min(2, beam - 1), beam // 4))


class Shard:
    """A searchable shard loaded from the output of `ShardSearch.build`, which must be sorted by position."""

    def __init__(self, rows: pa.Table, degree: int):
        self.nodes = rows["node"].to_numpy()
        self.n_rows = rows["n_rows"].to_numpy()
        self.vectors = _to_matrix(rows)
        self.beam = rows["beam"][0].as_py()
        self.recall = rows["recall"][0].as_py()
        lengths = pc.list_value_length(rows["links"]).to_numpy()
        links = pc.list_flatten(rows["links"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        chunks = links.reshape(-1, degree)
        upper_layers = [
            chunks[(starts[lengths > offset] + offset) // degree]
            for offset in range(2 * degree, lengths[0], degree)
        ]
        bottom_layer = np.hstack(
            [chunks[starts // degree], chunks[starts // degree + 1]]
        )
        self.graph = HnswGraph(
            _l2_normalize(self.vectors), [bottom_layer, *upper_layers]
        )


class _Links:
    """Verified matches between two shards, as counts and component `roots`. Right-shard rows follow left-shard rows."""

    def __init__(self, left_shard: Shard, right_shard: Shard, threshold: float):
        shards = (
            [left_shard] if left_shard is right_shard else [left_shard, right_shard]
        )
        self.nodes, self._n_rows = np.hstack(
            [(shard.nodes, shard.n_rows) for shard in shards]
        )
        self.first_guest = len(self.nodes) - len(right_shard.nodes)
        self.roots, self.n_links = np.arange(len(self.nodes)), np.zeros(
            len(self.nodes), np.int64
        )
        self._host = left_shard
        self._guest = right_shard
        self._threshold = threshold

    def verify_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        is_match = np.zeros(len(left), np.bool_)
        for block in _blocks(np.arange(len(left))):
            (left_vecs, left_norms), (right_vecs, right_norms) = self._exact(
                left[block], right[block]
            )
            is_match[block] = (
                np.einsum("ij,ij->i", left_vecs, right_vecs)
                / (left_norms * right_norms)
                >= self._threshold
            )
        self._add(left[is_match], right[is_match])

    def scan(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        for left in _blocks(left_rows):
            for right in _blocks(right_rows):
                (left_vecs, left_norms), (right_vecs, right_norms) = self._exact(
                    left, right
                )
                cosines = left_vecs @ right_vecs.T / np.outer(left_norms, right_norms)
                is_match = (cosines >= self._threshold) & (left[:, None] < right)
                left_idx, right_idx = is_match.nonzero()
                self._add(left[left_idx], right[right_idx])

    def _exact(
        self, left: np.ndarray, right: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        sides = _rescale_vectors(self._host.vectors[left]), _rescale_vectors(
            self._guest.vectors[right - self.first_guest]
        )
        return [(vectors, np.linalg.norm(vectors, axis=1)) for vectors in sides]

    def _add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.n_links, left, self._n_rows[right])
        np.add.at(self.n_links, right, self._n_rows[left])
        if (self.roots[left] != self.roots[right]).any():
            self.roots = local_connected_components(
                len(self.roots), self.roots[left], self.roots[right]
            )[self.roots]


def _blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two so that squaring cannot overflow. Cosines stay bit-identical."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = map(_rescale_vectors, _blocks(vectors))
    return np.vstack(
        [
            (block / np.linalg.norm(block, axis=1, keepdims=True)).astype(np.float32)
            for block in scaled
        ]
    )
