"""Size-checked collect and broadcast operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
MAX_WEIGHT_BYTES = 2**30

_ROWS_PER_CHUNK = 4_096


class TooLargeError(ValueError):
    """Raised when data that must fit on one machine exceeds its size limit."""


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table.combine_chunks() if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model-sized table. Raise `TooLargeError` instead of truncating if it exceeds `max_rows`."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise TooLargeError(f"{description} has more than {max_rows:,} rows")
    return table


def broadcast_weights(
    spark: SparkSession, *arrays: np.ndarray | pa.ChunkedArray | None
) -> Broadcast:
    """Broadcast a model's arrays as a tuple. Raise `TooLargeError` if they exceed the per-task size limit."""
    if sum(array.nbytes for array in arrays if array is not None) > MAX_WEIGHT_BYTES:
        raise TooLargeError(
            f"the model has more than {MAX_WEIGHT_BYTES:,} bytes of weights"
        )
    return spark.sparkContext.broadcast(arrays)


def arrow_to_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a model-sized Arrow table to a DataFrame in chunks, because many literal rows slow query planning."""
    offsets = pa.array(
        [*range(0, table.num_rows, _ROWS_PER_CHUNK), table.num_rows], pa.int32()
    )
    rows = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
    return spark.createDataFrame(
        pa.table({"rows": pa.ListArray.from_arrays(offsets, rows)})
    ).select(F.inline("rows"))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect `df` and add a broadcast hint if it is small; otherwise return it unchanged for a shuffle join."""
    table = collect_if_small(df, max_rows)
    if table is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))
