"""Lookup joins that handle tables of any size and skewed join keys in the corpus."""

from __future__ import annotations

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.bounded import MAX_BROADCAST_ROWS

# Maximum number of tasks that one hot key's rows are spread across.
MAX_SALTS = 1_024
# Maximum number of 64-bit words in a broadcast Bloom filter, about 64 MB as a join table.
MAX_FILTER_WORDS = 2**20

# The false positive rate is about 1% at the target load and about 50% at the maximum load.
_USUAL_KEYS_PER_WORD = 5
_MAX_KEYS_PER_WORD = 32
_BITS_PER_KEY = 3


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def look_up(
    rows: DataFrame, key: Column | str, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on a null-safe match of `key` to the table's first column, adding its other columns.

    `table` must be materialised, with narrow rows and unique keys. Small tables are broadcast; larger ones use a
    salted join. A salted inner join shuffles only the rows that pass `bloom_prefilter`.
    """
    if (n_keys := table.count()) > MAX_BROADCAST_ROWS:
        return salted_look_up(
            bloom_prefilter(rows, key, table, n_keys) if how == "inner" else rows,
            key,
            table,
            how,
        )
    struct_col = temp_column_name()
    lookup_df = table.select(F.struct(*table.columns).alias(struct_col))
    joined_df = rows.join(
        F.broadcast(lookup_df),
        _cast_join_key(key, table).eqNullSafe(F.col(struct_col)[table.columns[0]]),
        how,
    )
    return _unpack_struct(joined_df, struct_col, table)


def bloom_prefilter(
    rows: DataFrame, key: Column | str, table: DataFrame, n_keys: int
) -> DataFrame:
    """Keep rows whose `key` is in `table`, plus some false positives, without shuffling `rows`.

    The table's `n_keys` keys are broadcast as a Bloom filter of bounded size, where each key sets bits in one word.
    If there are too many keys for the filter to be selective, all rows are returned.
    """
    if n_keys > MAX_FILTER_WORDS * _MAX_KEYS_PER_WORD:
        return rows
    n_words = min(MAX_FILTER_WORDS, max(1, math.ceil(n_keys / _USUAL_KEYS_PER_WORD)))
    index_col = temp_column_name()
    bits_col = temp_column_name()
    word_index, mask = _bloom_word_and_mask(
        _cast_join_key(table.columns[0], table), n_words
    )
    bloom_df = table.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = _bloom_word_and_mask(_cast_join_key(key, table), n_words)
    might_contain = (word_index == F.col(index_col)) & (
        F.bitwise_not(bits_col).bitwiseAND(mask) == 0
    )
    return rows.join(F.broadcast(bloom_df), might_contain, "left_semi")


def salted_look_up(
    rows: DataFrame, key: Column | str, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Perform `look_up` as a salted shuffle join, so that skewed keys do not overload a task.

    A heavy-hitters pass finds every key with more than twice the average rows per task. The lookup rows for these
    hot keys are replicated across salts, and each input partition uses one salt for its hot-key rows.
    """
    key = _cast_join_key(key, table)
    struct_col = temp_column_name()
    salt_col = temp_column_name()
    lookup_salt_col = temp_column_name()
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(n_partitions, MAX_SALTS)
    hot_key_hashes = (
        rows.select(F.xxhash64(key).alias("key"))
        .freqItems(["key"], min(0.25, max(1e-4, 2 / n_partitions)))
        .first()[0]
    )

    lookup_key = F.col(struct_col)[table.columns[0]]
    max_salt = F.when(
        F.xxhash64(lookup_key).isin(hot_key_hashes), n_salts - 1
    ).otherwise(0)
    lookup_df = table.select(F.struct(*table.columns).alias(struct_col))
    replicated_df = lookup_df.withColumn(
        lookup_salt_col, F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted_df = rows.withColumn(
        salt_col,
        F.when(
            F.xxhash64(key).isin(hot_key_hashes), F.spark_partition_id() % n_salts
        ).otherwise(0),
    )
    joined_df = salted_df.join(
        replicated_df,
        key.eqNullSafe(lookup_key) & (F.col(salt_col) == F.col(lookup_salt_col)),
        how,
    )
    return _unpack_struct(joined_df.drop(salt_col, lookup_salt_col), struct_col, table)


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bitmask. Each bit position comes from six bits of the key's hash."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, mask


def _cast_join_key(key: Column | str, table: DataFrame) -> Column:
    return (F.col(key) if isinstance(key, str) else key).cast(
        table.schema.toNullable()[0].dataType
    )


def _unpack_struct(
    joined_df: DataFrame, struct_col: str, table: DataFrame
) -> DataFrame:
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in table.columns[1:]}
    ).drop(struct_col)
