"""Connected components of a graph given as an edge DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.plans.joins import salted_look_up
from tagloom.plans.storage import stored

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one (node, root) row per node in `edges`, where root is the smallest node in its component.

    `edges` must be a materialized DataFrame of (node, root). Each task first contracts its own partition, like a
    map-side combiner. Hooking and pointer jumping then merge components across partitions, so long chains converge
    in few iterations. Each iteration is materialized, and no task holds more than about `links_per_task` edges,
    regardless of component size.
    """
    while True:
        n_tasks = max(1, math.ceil(edges.count() / links_per_task))
        edges = stored(
            edges.select("node", "root")
            .repartition(n_tasks)
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        # Contraction gives each root a self-loop, so the algorithm has converged once no node has two roots.
        roots = stored(
            edges.groupBy("node").agg(
                F.min("root").alias("lowest"), F.max("root").alias("highest")
            )
        )
        if roots.filter(F.col("lowest") != F.col("highest")).isEmpty():
            return roots.select("node", F.col("lowest").alias("root"))
        edges = stored(_hook_and_jump(edges, roots.drop("highest")))


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node 0 to `n_nodes` - 1, computed in memory."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, local_ids = np.unique(np.hstack(endpoints), return_inverse=True)
        root = local_connected_components(len(nodes), *local_ids.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _hook_and_jump(edges: DataFrame, min_roots: DataFrame) -> DataFrame:
    """Hook each node's other roots to its minimum root, then redirect every edge to its root's minimum root."""
    hooked = salted_look_up(edges, "node", min_roots).select(
        F.when(F.col("root") == F.col("lowest"), F.col("node"))
        .otherwise(F.col("root"))
        .alias("node"),
        F.col("lowest").alias("root"),
    )
    return salted_look_up(stored(hooked.distinct()), "root", min_roots).select(
        "node", F.col("lowest").alias("root")
    )
