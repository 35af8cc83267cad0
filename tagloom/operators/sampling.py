"""Deterministic, exact-size splits, folds and samples.

Rows are ordered by a seeded MD5 digest of their row_id, which is independent of partitioning.
Assigning row numbers in that order would require a global sort. Instead, `find_rank_boundaries` uses small
histograms to find the boundary key at each target rank, so rows are assigned by comparison without a shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant, string_array, with_total_marker
from tagloom.operators.labels import count_labels
from tagloom.plans.bounded import collect_bounded

SEED = 42
VAL_SHARE = 0.2
CURVE_PERCENTS = (10, 20, 35, 50, 65, 80, 100)
MIN_DRAW = 50
RARE_SHARE = 0.03
OVERSAMPLING_FACTOR = 5

_KEY_DIGITS = 48
_MAX_KEY_SENTINEL = "g"
_HISTOGRAM_CELLS = 2**16


class _RankSearch(NamedTuple):
    """Search state for boundary `slot` of an ordering, located at offset `rank` among keys starting with `prefix`."""

    ordering: int
    slot: int
    prefix: str
    rank: int


def shuffle_key(*salt: int | Column) -> Column:
    """Build a hexadecimal sort key that orders rows by (MD5 of 'salt:...:row_id', row_id)."""
    digest = F.md5(F.concat_ws(":", *map(F.lit, salt), "row_id"))
    unsigned_id = F.col("row_id").cast("bigint").bitwiseXOR(F.lit(-(2**63)))
    return F.concat(digest, F.lpad(F.hex(unsigned_id), 16, "0"))


def find_rank_boundaries(
    keyed_df: DataFrame,
    n_orderings: int,
    get_ranks: Callable[[int, int], Sequence[int]],
) -> list[list[str]]:
    """For each ordering and target rank r, find a boundary string with exactly r of the ordering's keys below it.

    `keyed_df` has the columns `ordering` and `key`; `get_ranks(ordering, n_keys)` returns the target ranks.
    Each pass counts keys by a longer prefix, only in buckets that contain an unresolved boundary. Keys are
    uniformly distributed, so a few passes suffice for any table, and each histogram has a fixed size limit.
    """
    prefix_len = _digits_per_pass(n_orderings)
    histograms = _count_prefixes(keyed_df, prefix_len, n_orderings * 16**prefix_len)
    target_ranks = [
        get_ranks(ordering, histograms[ordering][1][-1])
        for ordering in range(n_orderings)
    ]
    boundaries = [[_MAX_KEY_SENTINEL] * len(ranks) for ranks in target_ranks]
    searches = [
        _RankSearch(ordering, slot, "", rank)
        for ordering, ranks in enumerate(target_ranks)
        for slot, rank in enumerate(ranks)
        if rank < histograms[ordering][1][-1]
    ]
    while True:
        searches = [
            _narrow_search(search, *histograms[search.ordering]) for search in searches
        ]
        for search in searches:
            boundaries[search.ordering][search.slot] = search.prefix
        searches = [search for search in searches if search.rank > 0]
        if not searches:
            return boundaries
        if prefix_len >= _KEY_DIGITS:
            raise ValueError("row_id is not unique, so the rows have no exact ranks")
        bucket = F.concat_ws(":", "ordering", F.substring("key", 1, prefix_len))
        candidates = keyed_df.filter(
            bucket.isin([f"{search.ordering}:{search.prefix}" for search in searches])
        )
        n_digits = _digits_per_pass(len(searches))
        prefix_len += n_digits
        histograms = _count_prefixes(
            candidates, prefix_len, len(searches) * 16**n_digits
        )


def _digits_per_pass(n_buckets: int) -> int:
    return max(1, int(math.log2(_HISTOGRAM_CELLS / max(1, n_buckets))) // 4)


def _count_prefixes(
    keyed_df: DataFrame, prefix_len: int, max_cells: int
) -> dict[int, tuple[list[str], list[int]]]:
    """Return each ordering's sorted key prefixes and cumulative key counts, starting at 0 and ending at the total."""
    counts = keyed_df.groupBy(
        "ordering", F.substring("key", 1, prefix_len).alias("prefix")
    ).count()
    table = collect_bounded(counts, max_cells, "the key histogram").sort_by("prefix")
    grouped = table.group_by("ordering", use_threads=False).aggregate(
        [("prefix", "list"), ("count", "list")]
    )
    histograms = defaultdict(lambda: ([], [0]))
    for row in grouped.to_pylist():
        histograms[row["ordering"]] = (
            row["prefix_list"],
            list(accumulate(row["count_list"], initial=0)),
        )
    return histograms


def _narrow_search(
    search: _RankSearch, prefixes: list[str], cumulative_counts: list[int]
) -> _RankSearch:
    rank = cumulative_counts[bisect_left(prefixes, search.prefix)] + search.rank
    bucket = bisect_right(cumulative_counts, rank) - 1
    return search._replace(
        prefix=prefixes[bucket], rank=rank - cumulative_counts[bucket]
    )


def _find_key_boundaries(
    rows: DataFrame, key: Column, get_ranks: Callable[[int], Sequence[int]]
) -> list[str]:
    return find_rank_boundaries(
        rows.select(F.lit(0).alias("ordering"), key.alias("key")),
        1,
        lambda _, n: get_ranks(n),
    )[0]


def _fold_starts(n: int, k: int) -> list[int]:
    """Return the starting ranks of folds 2 to k. The first n mod k folds each get one extra row."""
    return [fold * (n // k) + min(fold, n % k) for fold in range(1, k)]


def split_column(
    rows: DataFrame, val_share: float = VAL_SHARE, seed: int = SEED
) -> Column:
    """Build an expression on row_id that assigns exactly ceil(n * `val_share`) rows to 'val', the rest to 'train'."""
    if not 0 <= val_share <= 1:
        raise ValueError(f"val_share must lie between 0 and 1, not {val_share}")
    key = shuffle_key(seed)
    [boundary] = _find_key_boundaries(
        rows, key, lambda n: [math.ceil(n * Fraction(str(val_share)))]
    )
    return F.when(key < boundary, "val").otherwise("train")


def with_split(
    rows: DataFrame, val_share: float = VAL_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a train/validation `split` column computed by `split_column`."""
    return rows.withColumn("split", split_column(rows, val_share, seed))


def with_fold(rows: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add a `fold` column with values from 1 to `k`. Fold sizes differ by at most one."""
    if k < 2:
        raise ValueError(f"there must be at least two folds, not {k}")
    key = shuffle_key(seed)
    boundaries = _find_key_boundaries(rows, key, lambda n: _fold_starts(n, k))
    return rows.withColumn(
        "fold",
        sum(((key >= boundary).cast("int") for boundary in boundaries), F.lit(1)),
    )


def with_stratified_folds(
    rows: DataFrame, n_labels: int, k: int, seed: int = SEED
) -> DataFrame:
    """Add a `folds` array with one fold (1 to `k`) per label, stratified by that label's 0/1 value in `target`."""
    keyed_df = rows.withColumn("key", shuffle_key(seed))
    strata = F.transform(
        "target", lambda is_positive, label_idx: 2 * label_idx + is_positive
    )
    by_stratum = keyed_df.select(F.explode(strata).alias("ordering"), "key")
    boundaries = find_rank_boundaries(
        by_stratum, 2 * n_labels, lambda _, n: _fold_starts(n, k)
    )
    boundaries_by_stratum = constant(boundaries, "array<array<string>>")

    def assign_fold(stratum: Column, key: Column) -> Column:
        return (
            F.size(
                F.filter(
                    boundaries_by_stratum[stratum], lambda boundary: key >= boundary
                )
            )
            + 1
        )

    return keyed_df.withColumn(
        "folds", F.zip_with(strata, F.array_repeat("key", n_labels), assign_fold)
    ).drop("key")


def with_draws(
    rows: DataFrame,
    percents: Sequence[int] = CURVE_PERCENTS,
    min_rows: int = MIN_DRAW,
    seed: int = SEED,
) -> DataFrame:
    """Add a `draws` array listing the percentages whose sample includes the row.

    Each percentage is sampled independently, with a minimum sample size of `min_rows`.
    """
    keys = [shuffle_key(seed, pct) for pct in percents]
    boundaries = find_rank_boundaries(
        rows.select(F.posexplode(F.array(*keys)).alias("ordering", "key")),
        len(percents),
        lambda sample_idx, n: [max(min_rows, percents[sample_idx] * n // 100)],
    )
    memberships = [
        F.when(key < boundary, pct)
        for pct, key, [boundary] in zip(percents, keys, boundaries)
    ]
    return rows.withColumn("draws", F.array_compact(F.array(*memberships)))


def with_oversampling_counts(
    train: DataFrame, rare_share: float = RARE_SHARE, factor: int = OVERSAMPLING_FACTOR
) -> DataFrame:
    """Add `n_copies`: `factor` for rows with a label whose relative frequency is below `rare_share`, otherwise 1."""
    if factor < 1:
        raise ValueError(f"the oversampling factor must be at least 1, not {factor}")
    counts = count_labels(train)
    rare_labels = [
        label
        for label, n in counts.by_label.items()
        if n < counts.n_rows * Fraction(str(rare_share))
    ]
    return train.withColumn(
        "n_copies",
        F.when(
            F.arrays_overlap("label_set", string_array(rare_labels)), factor
        ).otherwise(1),
    )


def oversampling_report(train: DataFrame) -> DataFrame:
    """Count rows per label before and after oversampling by `n_copies`. The null-label row contains the totals."""
    return (
        train.select(
            "n_copies", F.explode(with_total_marker(F.col("label_set"))).alias("label")
        )
        .groupBy("label")
        .agg(F.count("*").alias("n_before"), F.sum("n_copies").alias("n_after"))
    )
