"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into shards, which also splits dense
clusters. Each graph's beam is widened until it passes a recall audit with synthetic probes. A task then loads one
shard and streams other shards against it. The search runs in both directions, so every vector queries every shard and
each pair is evaluated in a single task. Candidate matches are verified in double precision. Tasks return counts and a
spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.components import connected_components
from tagloom.llm.joins import fingerprint
from tagloom.llm.shard_search import (
    SEARCH_RESULT_SCHEMA,
    GRAPH_COLUMNS,
    Shard,
    ShardSearch,
)
from tagloom.llm.sorting import runs
from tagloom.plans.joins import look_up
from tagloom.plans.storage import stored

# Cost scales with rows x shards, so use the largest size at which two shards fit in task memory with 2x headroom.
SHARD_BYTES = 64 * 2**20
# Caps the shards streamed per task, to limit recomputation when a task fails.
MAX_GUESTS_PER_TASK = 32


class VectorGroups(NamedTuple):
    """Result of `group_embeddings`. `vectors` has (vec_id, n_links, component_id, kept) per input row.

    `audit` has one row: `n_audited` (number of probes), `recall` (probe recall), `max_beam` (largest beam width
    needed) and `n_scanned` (number of times a vector was compared with a whole shard by brute force).
    """

    vectors: DataFrame
    audit: DataFrame


def group_embeddings(
    embeddings: DataFrame,
    search: ShardSearch = ShardSearch(),
    shard_bytes: int = SHARD_BYTES,
) -> VectorGroups:
    """Cluster the (vec_id, embedding) rows matched by `search`, and label each component with its smallest id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match. Neither do vectors of
    different dimensions. Duplicate rows match each other. Rows that share a `vec_id` are evaluated independently,
    and null ids sort last. Empty input produces no vector rows and an audit with a null recall.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    rows = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        F.when(is_valid, fingerprint(vector)).alias("digest"),
    )
    nodes = stored(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.first("vector").alias("vector"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("vector")}
        )
    )
    row_bytes = (4 if is_float32 else 8) * F.col("width") + 8 * search.degree
    graphs = _build_shard_graphs(nodes, search, row_bytes / shard_bytes)
    search_results = _search_all_shards(graphs, search)

    component_id = F.coalesce("component_id", "vec_id")
    vectors = look_up(
        rows.drop("vector"), "digest", _groups(nodes, search_results)
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    shard_audits = graphs.filter(F.col("position") == 0).select("beam", "recall")
    audit = shard_audits.unionByName(
        search_results.select("is_scanned"), allowMissingColumns=True
    ).agg(
        (F.count("recall") * search.n_probes).alias("n_audited"),
        F.avg("recall").alias("recall"),
        F.max("beam").alias("max_beam"),
        F.count_if("is_scanned").alias("n_scanned"),
    )
    return VectorGroups(vectors, audit)


def _build_shard_graphs(
    nodes: DataFrame, search: ShardSearch, shard_fraction: Column
) -> DataFrame:
    """Partition the nodes of each vector width into `n_shards` shards, and build and materialize a graph per shard."""
    # Use enough shards to give each core about one shard pair.
    min_shards = math.isqrt(2 * nodes.sparkSession.sparkContext.defaultParallelism)
    n_shards = F.greatest(F.ceil(F.sum(shard_fraction)), F.lit(min_shards)).cast("int")
    widths = stored(nodes.groupBy("width").agg(n_shards.alias("n_shards")))
    shard = F.pmod("digest.high", "n_shards").cast("int").alias("shard")
    order = F.col("digest.low").alias("order")
    sharded = look_up(nodes, "width", widths).select(
        "width", "n_shards", shard, order, "node", "n_rows", "vector"
    )
    schema = f"{sharded.schema.toNullable().toDDL()}, {GRAPH_COLUMNS}"
    by_shard = sharded.repartitionById(
        widths.agg(F.max("n_shards")).first()[0] or 1, "shard"
    ).groupBy("width", "shard")
    return stored(
        by_shard.applyInArrow(lambda table: search.build(table), schema).drop("order")
    )


def _search_all_shards(graphs: DataFrame, search: ShardSearch) -> DataFrame:
    """Compare all pairs of shards with the same vector width.

    Uses a ring schedule: each shard is compared with itself, then with each shard in the next half of the ring.
    """
    max_shards = graphs.agg(F.max("n_shards")).first()[0] or 1
    cores = graphs.sparkSession.sparkContext.defaultParallelism
    pairs_per_task = min(MAX_GUESTS_PER_TASK, max(1, max_shards**2 // (8 * cores)))
    tasks_per_shard = max_shards // 2 // pairs_per_task + 1

    shard = F.col("shard")
    n_shards = F.col("n_shards")
    step = F.col("turn")
    half = F.shiftright(n_shards, 1)
    # Each negative step identifies a task that keeps this shard in memory as the build side.
    steps = F.sequence(-1 - F.floor(half / pairs_per_task), half)
    task = F.when(step < 0, shard * tasks_per_shard - step - 1).otherwise(
        F.pmod(shard - step, n_shards) * tasks_per_shard
        + F.floor(step / pairs_per_task)
    )
    replicas = graphs.withColumn("turn", F.explode(steps)).filter(
        (step != 0) & ((2 * step < n_shards) | (shard < half))
    )

    def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, task_id), task_shards in groupby(
            _iter_shards(batches, search.degree), itemgetter(0, 1)
        ):
            _, _, first_step, build_shard = next(task_shards)
            if first_step < 0:
                if task_id % tasks_per_shard == 0:
                    yield search.compare(build_shard, build_shard)
                yield from (
                    search.compare(build_shard, streamed_shard)
                    for *_, streamed_shard in task_shards
                )

    partitioned = replicas.withColumn("task", task.cast("int")).repartitionById(
        max_shards * tasks_per_shard, "task"
    )
    sorted_rows = partitioned.sortWithinPartitions("width", "task", "turn", "position")
    return stored(sorted_rows.mapInArrow(compare_shards, SEARCH_RESULT_SCHEMA))


def _iter_shards(
    batches: Iterator[pa.RecordBatch], degree: int
) -> Iterator[tuple[int, int, int, Shard]]:
    """Lazily yield (width, task, turn, shard) from batches sorted by width, task and turn."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in ("width", "task", "turn")]
            for start, size in zip(*runs(*keys)):
                yield tuple(key[start] for key in keys), batch.slice(start, size)

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield *key, Shard(
            pa.Table.from_batches(batch_slice for _, batch_slice in group), degree
        )


def _groups(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    """Return (digest, n_links, component_id) for each distinct vector with an exact or near duplicate."""
    components = connected_components(
        search_results.filter(F.col("node") != F.col("root"))
    )
    n_links = F.col("n_rows") - 1 + F.coalesce("n_links", F.lit(0))
    matched_nodes = stored(
        nodes.join(
            search_results.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    component_ids = stored(
        matched_nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return stored(
        look_up(matched_nodes, "root", component_ids).select(
            "digest", "n_links", "component_id"
        )
    )
