"""Decision rules that convert a document's scores to predicted labels.

`scores` is always an array of (label, score) structs with valid scores and unique labels.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def exclusive_threshold(boundary: float) -> float:
    """Return the threshold t for which `score >= t` is equivalent to `score > boundary`."""
    return math.nextafter(boundary, math.inf)


def sorted_labels(scores: Column) -> Column:
    """Return the labels in `scores`, sorted in code point order."""
    return F.sort_array(scores["label"])


def filter_by_threshold(scores: Column, thresholds: Column) -> Column:
    """Keep the scores at or above their label's threshold in the `thresholds` map."""
    return F.filter(
        scores,
        lambda entry: entry["score"] >= F.try_element_at(thresholds, entry["label"]),
    )


def top_score(scores: Column) -> Column:
    """Return the highest-scoring (label, score) struct, breaking ties by label, or null if there are no scores."""
    best = F.array_min(
        F.transform(
            scores,
            lambda entry: F.struct(
                (-entry["score"]).alias("rank"), entry.alias("cell")
            ),
        )
    )
    return best["cell"]


def needs_fallback(scores: Column, selected: Column) -> Column:
    """Check whether `selected` is empty while `scores` is not."""
    return (F.size(selected) == 0) & (F.size(scores) > 0)


def with_top_score_fallback(scores: Column, selected: Column) -> Column:
    """Return `selected`, falling back to the single highest score if it is empty."""
    return F.when(
        needs_fallback(scores, selected), F.array(top_score(scores))
    ).otherwise(selected)
