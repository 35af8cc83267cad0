"""Convert labels between sparse columns, lists, sets and multi-hot target vectors."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.arrays import string_array

_LABEL_COLUMN = re.compile(r"label[ _]\d+", re.IGNORECASE)


def label_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns named like label_1 or Label 1, in schema order."""
    return [name for name in columns if _LABEL_COLUMN.fullmatch(name)]


def label_list(columns: Sequence[str]) -> Column:
    """Return the non-null values of the label columns in column order, keeping duplicates."""
    return F.array_compact(F.array(*columns).cast("array<string>"))


def label_set(columns: Sequence[str]) -> Column:
    """Return the sorted, distinct non-null values of the label columns."""
    labels = F.array(*columns).cast("array<string>")
    return F.sort_array(F.array_except(labels, F.array(F.lit(None).cast("string"))))


def label_code(label: Column) -> Column:
    """Extract the code from a '<code> - <description>' label. Other labels are returned unchanged."""
    return F.substring_index(label, " - ", 1)


def encode_target(labels: Column, classes: Iterable[str]) -> Column:
    """Multi-hot encode `labels` with one entry per class: 1 if the class is present, otherwise 0."""
    return F.transform(
        string_array(classes), lambda label: F.array_contains(labels, label).cast("int")
    )


def decode_target(target: Column, classes: Iterable[str]) -> Column:
    """Return the classes whose entry in the multi-hot `target` is 1."""
    return F.array_compact(
        F.zip_with(
            string_array(classes), target, lambda label, flag: F.when(flag == 1, label)
        )
    )


def wide_labels(labels: Column, n_columns: int) -> list[Column]:
    """Expand the first `n_columns` labels into columns label_1, label_2 and so on, padded with nulls."""
    return [
        F.get(labels, position).alias(f"label_{position + 1}")
        for position in range(n_columns)
    ]
