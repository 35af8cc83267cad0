"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Exact duplicates are collapsed into one node. Each node is sketched and assigned to one bucket per band.
2. Overlapping buckets are merged into candidate pools, so a pair that shares many buckets is compared once.
3. Each pool is split into tiles of bounded size. A task compares the full shingle sets in a tile and returns only a
   spanning forest, never the pairs. In an oversized pool (one that needs several tiles), each node is assigned to two
   small random tiles, which connects a duplicate group of any size with linear work.
4. Texts in oversized pools then go through the lossless filters in `prefix_filter`, which separate texts that only
   share a template. Pairs that are still unconnected are compared tile by tile, so no candidate is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from tagloom.llm.joins import fingerprint
from tagloom.llm.prefix_filter import build_candidate_pools
from tagloom.llm.shingles import band_keys, fast_sketches, shingle_sets, similar_pairs
from tagloom.llm.words import map_texts, struct_array, text_column
from tagloom.plans.joins import (
    look_up,
    bloom_prefilter,
    salted_look_up,
    temp_column_name,
)
from tagloom.plans.storage import stored

# Random tiles only need to connect duplicates, so they are smaller than regular tiles by this factor.
_RANDOM_TILES_PER_BLOCK = 5
# Bit flags for a node's role in a pool. Two nodes must be compared unless they share a flag.
_IS_GUEST, _IS_IN_LARGEST, _N_ROLES = 1, 2, 4


@dataclass(frozen=True)
class NearDuplicates:
    """Groups texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A pair with similarity s shares no bucket with a
    probability of about (1 - s ** band_rows) ** n_bands: by default 5 in a million at 0.8, and 1e-13 at 0.9.
    A tile holds about `tile_docs` texts or `tile_bytes` of text, and twice that in the last step.

    A text with too few words forms a single shingle. Null and blank texts never match, not even each other.
    Repeated rows count as duplicates. Rows that share a `doc_id` are evaluated independently by text, and null IDs
    sort last. Each task loads the texts it compares in full, however long they are. Empty input gives an empty result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_rows: int = 6
    tile_docs: int = 250
    tile_bytes: int = 3 * 2**20

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest ID in its component) and `kept` flag."""
        rows = self._sketch(docs)
        groups = self._groups(docs, rows).select(
            "digest", F.col("head.first_id").alias("component_id")
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        grouped = look_up(rows.drop("buckets"), "digest", groups).select(
            "doc_id", "n_shingles", component_id
        )
        return grouped.withColumn(
            "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping exactly one row with the smallest `doc_id` per group. Columns are unchanged.

        Canonical rows are chosen on a narrow projection and applied in one join. A second join breaks ties, and only
        runs for groups in which several rows have both the canonical ID and the same text.
        """
        temp_col = temp_column_name()
        rows = self._sketch(docs)
        canonical_lookup = _with_head_counts(
            rows, self._groups(docs, rows)
        ).withColumnRenamed("head", temp_col)
        head = F.col(temp_col)
        is_canonical = head["first_id"].eqNullSafe(F.col("doc_id"))
        deduped = look_up(docs, _digest(), canonical_lookup).filter(
            head.isNull() | (is_canonical & (head["n_rows"] == 1))
        )
        ties = canonical_lookup.filter(head["n_rows"] > 1)
        if not ties.isEmpty():
            deduped = deduped.union(
                look_up(docs, _digest(), ties, "inner")
                .filter(is_canonical)
                .dropDuplicates([temp_col])
            )
        return deduped.drop(temp_col)

    def _sketch(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        n_bands = self.n_bands
        n_bins = self.n_bands * self.band_rows

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles = shingle_sets(texts, shingle_words)
            keys = band_keys(fast_sketches(shingles, n_bins), n_bands)
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * n_bands
            return struct_array(
                n_shingles=shingles.sizes,
                buckets=pa.ListArray.from_arrays(offsets, keys.reshape(-1)),
            )

        sketched = docs.select(
            "doc_id",
            _digest().alias("digest"),
            F.octet_length(F.col("text").cast("string")).alias("n_bytes"),
            map_texts(sketch_batch, "n_shingles bigint, buckets array<bigint>").alias(
                "sketch"
            ),
        )
        return stored(sketched.select("doc_id", "digest", "n_bytes", "sketch.*"))

    def _groups(self, docs: DataFrame, rows: DataFrame) -> DataFrame:
        """Map each text with an exact or near duplicate to `head`: its group's smallest ID and that row's digest."""
        nodes = stored(
            rows.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "n_bytes")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("n_rows"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        sort_key = F.struct(
            F.col("first_id").isNull().alias("is_anonymous"), "first_id", "digest"
        )
        duplicates = stored(
            look_up(nodes.drop("buckets"), "node", self._components(docs, nodes))
            .filter(F.col("root").isNotNull() | (F.col("n_rows") > 1))
            .select(
                "digest",
                F.coalesce("root", "node").alias("root"),
                sort_key.alias("rank"),
            )
        )
        canonical_rows = stored(
            duplicates.groupBy("root").agg(F.min("rank").alias("head"))
        )
        return stored(
            look_up(duplicates, "root", canonical_rows).select("digest", "head")
        )

    def _components(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        candidates = _candidate_nodes(nodes)
        node_ids = candidates.select("digest", "node")
        joined = look_up(docs.select("text"), _digest(), node_ids, "inner").select(
            "node", text_column().alias("text")
        )
        texts = stored(joined.dropDuplicates(["node"]))

        members = _assign_pools(candidates)
        oversized = self._crowded(members)
        components = connected_components(
            self._links(_random_tiles(look_up(members, "pool", oversized)), texts)
        )
        if oversized.isEmpty():
            return components

        remaining_nodes = (
            look_up(members, "pool", oversized, "inner")
            .select("node", "n_bytes")
            .distinct()
        )
        # Only nodes in oversized pools are compared from here on, so later joins need not shuffle the other texts.
        texts = stored(
            look_up(
                texts,
                "node",
                stored(_with_component_root(remaining_nodes, components)),
                "inner",
            )
        )
        members = build_candidate_pools(texts, *self._similarity)
        if members.isEmpty():
            return components
        # Retry random tiling: a duplicate group that was too sparse in its original pool is dense in its new one.
        member_roles = _with_roles(members, components)
        unresolved = member_roles.filter(F.col("role") == 0)
        if not (oversized := self._crowded(unresolved)).isEmpty():
            components = self._merged(
                components,
                _random_tiles(look_up(unresolved, "pool", oversized, "inner")),
                texts,
            )
            member_roles = _with_roles(members, components)
        return self._merged(components, self._remaining_tiles(member_roles), texts)

    @property
    def _similarity(self) -> tuple[int, Fraction]:
        return self.shingle_words, Fraction(self.threshold).limit_denominator(10_000)

    def _crowded(self, members: DataFrame) -> DataFrame:
        return stored(
            members.groupBy("pool")
            .agg(self._n_blocks(F.lit(True)).alias("n_blocks"))
            .filter("n_blocks > 1")
        )

    def _merged(
        self, components: DataFrame, tiled_nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        edges = self._links(tiled_nodes, texts)
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def _remaining_tiles(self, member_roles: DataFrame) -> DataFrame:
        """Assign tiles that cover every pair of nodes in a pool with no shared role flag. Small pools get one tile."""
        role = F.col("role")
        blocks_by_role = F.array(
            *(self._n_blocks(role == role_value) for role_value in range(_N_ROLES))
        )
        block_counts = [
            self._n_blocks(F.lit(True)).alias("n_blocks"),
            blocks_by_role.alias("by_role"),
        ]
        pool_sizes = stored(member_roles.groupBy("pool").agg(*block_counts))

        def get_blocks_to_compare(n_blocks: Column, other_role: Column) -> Column:
            must_compare = (n_blocks > 0) & (role.bitwiseAND(other_role) == 0)
            return F.when(
                must_compare,
                F.sequence(
                    other_role, (n_blocks - 1) * _N_ROLES + other_role, F.lit(_N_ROLES)
                ),
            )

        block = _block(F.get("by_role", role)) * _N_ROLES + role
        other_blocks = F.flatten(
            F.array_compact(F.transform("by_role", get_blocks_to_compare))
        )
        block_pairs = F.transform(
            other_blocks,
            lambda x: F.shiftleft(F.greatest(block, x), 32) + F.least(block, x),
        )
        tiles = F.when(F.col("n_blocks") > 1, block_pairs).otherwise(F.array(F.lit(0)))
        return look_up(member_roles, "pool", pool_sizes).withColumn(
            "tile", F.explode(tiles)
        )

    def _n_blocks(self, condition: Column) -> Column:
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self.tile_docs, n_bytes / self.tile_bytes
            )
        )

    def _links(self, tiled_nodes: DataFrame, texts: DataFrame) -> DataFrame:
        shingle_words, threshold = self._similarity

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            pairs = similar_pairs(
                tile["text"].combine_chunks(), shingle_words, threshold
            )
            nodes = tile["node"].to_numpy()
            roots = nodes[local_connected_components(len(nodes), *pairs)]
            return pa.table(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

        # Distribute each pool's tiles round-robin. Hash partitioning would give some tasks several and others none.
        n_partitions = int(
            tiled_nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        task = F.pmod(
            F.hash("pool", F.shiftright("tile", 32)) + F.col("tile"),
            F.lit(n_partitions),
        ).cast("int")
        joined = tiled_nodes.select(task.alias("task"), "pool", "tile", "node").join(
            texts.select("node", "text"), "node"
        )
        tiles = joined.repartitionById(n_partitions, "task").groupBy(
            "task", "pool", "tile"
        )
        return stored(tiles.applyInArrow(build_spanning_forest, EDGE_SCHEMA))


def _digest() -> Column:
    return fingerprint(F.col("text").cast("string"))


def _block(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "pool", F.lit(seed)), n_blocks)


def _random_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to up to two small random tiles. Pools with a null `n_blocks` get a single tile."""
    n_tiles = F.coalesce(F.col("n_blocks") * _RANDOM_TILES_PER_BLOCK, F.lit(1))
    return members.withColumn(
        "tile",
        F.explode(F.array_distinct(F.array(_block(n_tiles, 0), _block(n_tiles, 1)))),
    )


def _with_component_root(members: DataFrame, components: DataFrame) -> DataFrame:
    return look_up(members, "node", components).withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_roles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Materialize the members of pools that still contain multiple components, adding each member's `role`."""
    with_roots = _with_component_root(members, components)
    sizes = with_roots.groupBy("pool", "root").count().groupBy("pool")
    pools = sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("n_components"),
    )
    in_largest = F.when(F.col("root") == F.col("largest"), _IS_IN_LARGEST).otherwise(0)
    role = F.when(F.col("is_host"), 0).otherwise(_IS_GUEST) + in_largest
    unresolved = look_up(
        with_roots, "pool", stored(pools.filter("n_components > 1")), "inner"
    )
    return stored(unresolved.select("pool", "node", "n_bytes", role.alias("role")))


def _with_head_counts(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `head.n_rows` to `groups`: the number of rows per text that match their group's canonical ID and digest."""
    is_canonical = (F.col("head.digest") == F.col("digest")) & F.col(
        "head.first_id"
    ).eqNullSafe(F.col("doc_id"))
    members = look_up(rows.select("doc_id", "digest"), "digest", groups, "inner")
    counts = members.groupBy("digest", "head").agg(
        F.count_if(is_canonical).alias("n_rows")
    )
    return stored(
        counts.select(
            "digest", F.col("head").withField("n_rows", F.col("n_rows")).alias("head")
        )
    )


def _candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with `leaders` holding the smallest node ID of each shared bucket."""
    exploded = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = exploded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    shared = stored(buckets.filter(F.col("n") > 1).drop("n"))
    # Most buckets contain a single node. The Bloom filter keeps those rows out of the join's shuffle.
    matched = salted_look_up(
        bloom_prefilter(exploded, "bucket", shared, shared.count()),
        "bucket",
        shared,
        "inner",
    )
    node_leaders = matched.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    return stored(node_leaders.join(nodes.select("node", "digest", "n_bytes"), "node"))


def _assign_pools(candidates: DataFrame) -> DataFrame:
    """Assign each bucket to a pool, keyed by the smallest leader of any node that has the bucket's leader.

    Each bucket therefore belongs to exactly one pool. Merging stops after this single step, so random collisions
    cannot chain unrelated texts into a giant pool.
    """
    exploded = candidates.withColumn("lowest", F.array_min("leaders")).withColumn(
        "leader", F.explode("leaders")
    )
    pools = stored(exploded.groupBy("leader").agg(F.min("lowest").alias("pool")))
    return stored(
        look_up(exploded, "leader", pools).select("pool", "node", "n_bytes").distinct()
    )
