"""Array and map literals, and a sentinel for computing grand totals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, data_type: str) -> Column:
    """Convert a list or dict to one typed literal, which is far cheaper to build than a literal per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    """Return a constant array of strings, which may be empty."""
    return constant(list(values), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Return a constant array of doubles, which may be empty."""
    return constant([float(value) for value in values], "array<double>")


def with_total_marker(values: Column) -> Column:
    """Append a null sentinel, representing the row itself, to an array of strings.

    Exploding and grouping the result gives per-value counts and the total row count in a single pass.
    """
    return F.concat(values, F.array(F.lit(None).cast("string")))
