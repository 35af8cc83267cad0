"""Running totals over large or skewed groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.plans.parallel import n_partitions
from tagloom.plans.storage import checkpoint


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the running sum of each integer column in `values`, grouped by `keys`. `order_by` must have no ties.

    A plain window would sort each group in one task. Range partitioning spreads a skewed group evenly
    across many tasks, and each partition is then offset by the group's total in the preceding partitions.
    """
    # Checkpoint so that both reads below see the same sampled range boundaries.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), **values}
        )
    ).withColumn("_group", F.struct(*keys))

    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in values])
        .withColumn("_group", F.struct(*keys))
        .select(
            "_group",
            "_range",
            F.count("*").over(offset_window).alias("_n_earlier"),
            F.struct(
                *[F.sum(name).over(offset_window).alias(name) for name in values]
            ).alias("_carried"),
        )
        .filter(F.col("_n_earlier") > 0)
    )

    sum_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(sum_window)
        + F.coalesce(F.col("_carried")[name], F.lit(0))
        for name in values
    }
    # Only a partition's first group can start in an earlier one, so `offsets_df` has at most one row per partition.
    return (
        partitioned_df.repartitionById(n_partitions(partitioned_df), "_range")
        .join(F.broadcast(offsets_df), ["_group", "_range"], "left")
        .withColumns(totals)
        .drop("_group", "_range", "_n_earlier", "_carried")
    )
