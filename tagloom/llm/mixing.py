"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant, double_array
from tagloom.llm.words import NON_SPACE, count_words, map_texts
from tagloom.plans.joins import look_up
from tagloom.plans.running import running_totals
from tagloom.plans.storage import stored

# Adds a `weight` column to a DataFrame of (source, source_size).
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name. Unlisted and null sources get `default`."""
    weight_map = constant(
        {name: float(weight) for name, weight in weights.items()}, "map<string, double>"
    )
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(float(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weighting:
    """Return a weighting that assigns `cycle` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = [F.asc_nulls_last("source")]
        ranked = running_totals(
            sources.withColumn("corpus", F.lit(0)),
            ["corpus"],
            order,
            {"rank": F.lit(1)},
        )
        cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            "source",
            "source_size",
            F.get(double_array(cycle), cycle_index).alias("weight"),
        )

    return add_weights


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace. Null text counts as 0."""
    return map_texts(lambda texts: pa.array(count_words(texts, NON_SPACE)), "bigint")


def plan_mixture(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and `n_copies`, and the `source_size`, `target` and sampling `rate` of its source.

    A budget of `budget_share` times the corpus size is split across sources by weight. Each source is capped at
    `max_repeats` times its own size, and the excess is redistributed to the others where possible. A document gets
    floor(rate) copies, plus one more with probability equal to the fractional part of the rate. Sampling uses a hash
    of `seed`, `doc_id`, `source` and `text`, so it is deterministic across reruns and duplicate rows.

    `size` defaults to `word_count`, and a null size counts as 0. A null source is treated as a regular source.
    A source with zero size or weight has a target and rate of 0. Each text is counted by a single task regardless of
    its length. Empty input returns an empty DataFrame.
    """
    with_size = docs.withColumn(
        "size",
        F.coalesce((word_count() if size is None else size).cast("bigint"), F.lit(0)),
    )
    source = F.col("source").cast("string").alias("source")
    sources = stored(with_size.groupBy(source).agg(F.sum("size").alias("source_size")))
    targets = stored(
        _allocate_budget(stored(weighting(sources)), budget_share, max_repeats)
    )

    rate = F.col("rate")
    rand = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), 11)
        / 2**53
    )
    return look_up(with_size, "source", targets).withColumn(
        "n_copies", F.floor(rate) + (rand < rate % 1).cast("bigint")
    )


def mix_sources(
    docs: DataFrame, weighting: Weighting, **plan_options: object
) -> DataFrame:
    """Repeat each document as planned by `plan_mixture`, adding a zero-based index in a new `copy` column.

    If that column already exists, underscores are appended to the new name until it is unique.
    """
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    # Pack the input columns into a struct so that the plan's columns cannot overwrite them.
    packed = docs.withColumn("document", F.struct("*"))
    planned = plan_mixture(packed, weighting, **plan_options)
    copies = F.posexplode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    exploded = planned.select("document", copies.alias("copy", "zero"))
    return exploded.select(
        F.col("document").withField(copy_col, F.col("copy")).alias("document")
    ).select("document.*")


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    cap = size * max_repeats
    size_per_weight = 0.0
    n_capped = -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        totals = sources.agg(
            (
                budget_share * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("open_size"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
            F.count_if(is_capped).alias("n_full"),
            F.count_if(weight.isNull() | ~weight.between(0, 1e300)).alias("n_invalid"),
        ).first()
        if totals.n_invalid:
            raise ValueError("every source needs a finite weight of 0 or more")
        if totals.n_full == n_capped or not totals.open_weight:
            break
        size_per_weight = max(size_per_weight, totals.open_size / totals.open_weight)
        n_capped = totals.n_full
    target = F.least(weight * size_per_weight, cap.cast("double"))
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
