"""A Merkle manifest of a dataset: a single root hash and an inclusion proof for each row.

Each group of rows, such as a language, has its own tree, and a top-level tree combines the group roots (subroots).
Each level is built with one pivot: conditional aggregates spread a parent's children across `fanout` slot columns.
The parent is the hash of the concatenated columns, and omitting a child's own column gives its siblings. Proofs are
then propagated down level by level.
Every shuffle key has at most `fanout` rows regardless of group size, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.joins import look_up, salted_look_up
from tagloom.plans.running import running_totals
from tagloom.plans.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
PROOF_TYPE = "array<struct<slot: int, siblings: array<string>>>"


@dataclass(frozen=True)
class Manifest:
    """The materialised `leaves` (doc_id, group, position, hash) and the `runs` of sibling leaves with their proofs."""

    fields: Sequence[str]
    fanout: int
    leaves: DataFrame
    runs: DataFrame

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, group `subroot`, `root` and `proof` (slot and siblings per level)."""
        return self._with_proofs(self.leaves).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify each row of a copy of the dataset, returning the `proofs` columns plus `folded_root` and `verified`.

        Each received row is rehashed, and the root is recomputed using the proof of the first identical row, falling
        back to the first row with the same `doc_id` (which may be null). A row with an unknown id has no proof and
        fails verification.
        """
        hashed = stored(
            received.select("doc_id", leaf_hash(self.fields).alias("received"))
        )
        first_leaf = F.min(F.struct("group", "position", "hash"))
        id_lookup = stored(
            self.leaves.groupBy("doc_id").agg(
                first_leaf.alias("same_id"), F.count("*").alias("n")
            )
        )
        duplicate_id_leaves = look_up(
            self.leaves,
            "doc_id",
            id_lookup.filter(F.col("n") > 1).select("doc_id"),
            "inner",
        )
        hashed = look_up(
            hashed,
            "received",
            stored(
                duplicate_id_leaves.groupBy("hash").agg(first_leaf.alias("same_row"))
            ),
        )
        hashed = salted_look_up(hashed, "doc_id", id_lookup.drop("n"))
        resolved = hashed.select(
            "doc_id", "received", F.coalesce("same_row", "same_id").alias("entry")
        )
        with_proofs = self._with_proofs(
            resolved.select("doc_id", "received", "entry.*")
        )
        computed_root = compute_root_from_proof(
            F.col("received"), F.col("proof")
        ).alias("folded_root")
        return with_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", computed_root
        ).withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        keyed_by_parent = leaves.withColumnRenamed("hash", "leaf").withColumns(
            _parent_and_slot(self.fanout)
        )
        joined = keyed_by_parent.join(self.runs, ["group", "position"], "left")
        return joined.withColumn("proof", _child_proof(F.col("slot"), self.fanout))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    fanout: int = FANOUT,
) -> Manifest:
    """Hash the `fields` of each row into a leaf and build the Merkle trees. Other columns are ignored.

    Leaves within a group are sorted by `doc_id` (ascending, nulls first) and then by hash; duplicate rows each get a
    leaf. Until one node remains, each run of `fanout` consecutive nodes is hashed into a parent, including a final run
    with only one node. Subroots are sorted by `group` (nulls first) and combined into the root in the same way. Each
    text, whatever its length, is hashed in full by the task that reads it. Empty input has no leaves and no root.
    """
    if fanout < 2:
        raise ValueError("a tree needs a fanout of 2 or more")
    # Wrap the group in a struct to get a null-safe join key: structs containing null compare equal.
    hashed = docs.select(
        "doc_id",
        F.struct(F.col(group).alias("name")).alias("group"),
        leaf_hash(fields).alias("hash"),
    )
    leaves = _with_position(stored(hashed), "doc_id", "hash")
    levels = _pivot_levels(leaves, fanout)

    group_roots = _group_roots(levels).select(
        F.col("group").alias("member"), F.lit(0).alias("group"), "hash"
    )
    subroots = _with_position(group_roots, "member")
    top_levels = _pivot_levels(subroots, fanout)
    root = _group_roots(top_levels).select(
        "group", F.col("hash").alias("root"), F.array().cast(PROOF_TYPE).alias("proof")
    )
    group_proofs = (
        subroots.withColumns(_parent_and_slot(fanout))
        .join(_propagate_proofs(top_levels, root, fanout), ["group", "position"])
        .select(
            F.col("member").alias("group"),
            F.col("hash").alias("subroot"),
            "root",
            _child_proof(F.col("slot"), fanout).alias("proof"),
        )
    )
    return Manifest(
        fields, fanout, leaves, _propagate_proofs(levels, stored(group_proofs), fanout)
    )


def leaf_hash(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as `<UTF-8 byte length>:<value>`, or `-` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.array_join(F.array_insert(step["siblings"], step["slot"] + 1, node), ""),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def _with_position(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based `position` within its group."""
    numbered = running_totals(
        nodes, ["group"], list(map(F.col, order_by)), {"position": F.lit(1)}
    )
    return stored(numbered.withColumn("position", F.col("position") - 1))


def _pivot_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Materialise the tree levels bottom-up, with one row (group, position, slot_0, slot_1, ...) per run of siblings.

    `is_top` marks a run that is the only one in its group at that level, and so produces the group's root.
    """
    group_sizes = stored(nodes.groupBy("group").agg(F.count("*").alias("width")))
    max_group_size = group_sizes.agg(F.max("width")).first()[0] or 0
    nodes = look_up(nodes, "group", group_sizes)
    levels = []
    while not levels or fanout ** len(levels) < max_group_size:
        slots = [
            F.max(F.when(F.col("slot") == i, F.col("hash"))).alias(name)
            for i, name in enumerate(_slot_columns(fanout))
        ]
        runs = (
            nodes.withColumns(_parent_and_slot(fanout))
            .groupBy("group", "width", "position")
            .agg(*slots)
        )
        levels.append(
            stored(
                runs.withColumn("is_top", F.col("width") <= fanout ** (len(levels) + 1))
            )
        )
        nodes = (
            levels[-1]
            .filter(~F.col("is_top"))
            .select("group", "width", "position", _run_hash(fanout).alias("hash"))
        )
    return [
        level.drop("width").withColumn("run_hash", _run_hash(fanout))
        for level in levels
    ]


def _group_roots(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the root `hash` of each `group`."""
    return (
        reduce(DataFrame.union, levels)
        .filter("is_top")
        .select("group", F.col("run_hash").alias("hash"))
    )


def _propagate_proofs(
    levels: Sequence[DataFrame], group_proofs: DataFrame, fanout: int
) -> DataFrame:
    """Return the leaf-level runs with their group's columns from `group_proofs`, extending `proof` down to each run."""
    inherited_cols = [name for name in group_proofs.columns if name != "proof"]
    runs = None
    for level in reversed(levels):
        proofs = (
            level.filter("is_top")
            .select("group", "position")
            .join(group_proofs, "group")
        )
        if runs is not None:
            children = runs.select(
                "*",
                F.posexplode(F.array_compact(F.array(*_slot_columns(fanout)))).alias(
                    "slot", "child"
                ),
            )
            position = (F.col("position") * fanout + F.col("slot")).alias("position")
            proofs = proofs.unionByName(
                children.select(
                    *inherited_cols, position, _child_proof(F.col("slot"), fanout)
                )
            )
        runs = level.join(proofs, ["group", "position"])
    return runs


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{i}" for i in range(fanout)]


def _parent_and_slot(fanout: int) -> dict[str, Column]:
    return {
        "position": F.expr(f"position div {fanout}"),
        "slot": (F.col("position") % fanout).cast("int"),
    }


def _is_singleton_group() -> Column:
    """Check whether the group has a single node, which becomes its root without further hashing."""
    return F.col("is_top") & F.col("slot_1").isNull()


def _run_hash(fanout: int) -> Column:
    return F.when(_is_singleton_group(), F.col("slot_0")).otherwise(
        F.sha2(F.concat_ws("", *_slot_columns(fanout)), 256)
    )


def _child_proof(slot: Column, fanout: int) -> Column:
    """Build the proof for the child at `slot` by prepending its slot and siblings to the run's proof."""
    siblings = F.array_compact(
        F.array(
            *(
                F.when(slot != i, F.col(name))
                for i, name in enumerate(_slot_columns(fanout))
            )
        )
    )
    step = F.array(F.struct(slot.alias("slot"), siblings.alias("siblings")))
    return (
        F.when(_is_singleton_group(), F.col("proof"))
        .otherwise(F.concat(step, "proof"))
        .alias("proof")
    )
