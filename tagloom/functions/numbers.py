"""Ratios and statistics that handle edge cases such as empty input and division by zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(value: Column) -> Column:
    """Check that a value is neither null nor NaN. Spark sorts NaN above all numbers, so comparisons need this guard."""
    return value.isNotNull() & ~F.isnan(value)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the harmonic mean of precision and recall from confusion matrix counts."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def correlation(a: Column, b: Column) -> Column:
    """Compute Pearson's r as an aggregate. Returns null if either column is constant, where `corr` would raise."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def bucketize(column: str, cutoffs: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `cutoffs` at or below the column's value.

    Uses a binary search compiled into a nested SQL expression.
    """

    def build_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if(`{column}` >= double('{cutoffs[mid]!r}'), {build_sql(mid + 1, high)}, {build_sql(low, mid)})"

    return F.expr(build_sql(0, len(cutoffs)))
