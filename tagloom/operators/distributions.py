"""Exact summary statistics and histograms for integer measures such as text length.

Documents are pre-aggregated into counts per value. Lengths have low cardinality regardless of corpus size,
so exact quantiles and bin edges can be computed from a small table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.numbers import total

N_BINS = 60

# Keeps floating-point error from pushing a logarithm that is exactly on a bin edge into the lower bin.
_EDGE_TOLERANCE = 1e-12


def describe(
    df: DataFrame, value: Column, keys: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Compute n_rows, mean, sample std, min, q1, median, q3, max and each condition's row count per group."""
    counts = df.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("n"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    # Sum as decimals to avoid overflow and catastrophic cancellation in the variance.
    decimal_value = F.col("value").cast("decimal(10,0)")
    n = F.col("n")
    n_rows = total(n)
    sum_values = F.sum(decimal_value * n)
    sum_squares = F.sum(decimal_value * decimal_value * n)
    variance_numerator = (n_rows * sum_squares - sum_values * sum_values).cast("double")
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], n)
    return counts.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.try_divide(sum_values.cast("double"), n_rows).alias("mean"),
        F.sqrt(F.try_divide(variance_numerator, n_rows * (n_rows - 1.0))).alias("std"),
        F.min("value").alias("min"),
        *[quartiles[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        F.max("value").alias("max"),
        *[total(name).alias(name) for name in conditions],
    )


def histograms(
    df: DataFrame,
    measures: Mapping[str, Column],
    logarithmic: Collection[str] = (),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Compute equal-width histograms from min to max for several measures in one pass, including empty bins.

    The measures named in `logarithmic` must be positive and are binned by their base-10 logarithm.
    The last bin includes its upper edge. A constant measure gets a unit-width range centered on its value.
    """
    value = F.col("value").cast("bigint")
    low = F.col("low")
    high = F.col("high")
    is_logarithmic = F.col("measure").isin(list(logarithmic))
    measure_window = Window.partitionBy("measure")
    counts = (
        df.select(
            F.stack(
                F.lit(len(measures)),
                *[c for name, v in measures.items() for c in (F.lit(name), v)],
            )
        )
        .toDF("measure", "value")
        .groupBy("measure", "value")
        .count()
        .withColumns(
            {
                "low": F.min(value).over(measure_window),
                "high": F.max(value).over(measure_window),
            }
        )
    )

    position = (
        F.when(low == high, n_bins / 2)
        .when(
            is_logarithmic,
            n_bins * F.log1p((value - low) / low) / F.log1p((high - low) / low)
            + _EDGE_TOLERANCE,
        )
        .otherwise(n_bins * (value - low) / (high - low))
    )
    nonempty_bins = (
        counts.groupBy(
            "measure",
            "low",
            "high",
            F.least(F.floor(position), F.lit(n_bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("measure", "low", "high")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"))
    )

    padding = F.when(low == high, 0.5).otherwise(0.0)
    start = F.when(is_logarithmic, F.log10(low)).otherwise(low) - padding
    end = F.when(is_logarithmic, F.log10(high)).otherwise(high) + padding
    bin_no = F.col("bin_no")
    return nonempty_bins.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
    ).select(
        "measure",
        bin_no,
        (start + (end - start) * bin_no / n_bins).alias("bin_low"),
        F.when(bin_no == n_bins - 1, end)
        .otherwise(start + (end - start) * (bin_no + 1) / n_bins)
        .alias("bin_high"),
        F.coalesce(F.try_element_at("bins", bin_no), F.lit(0)).alias("n_rows"),
    )
