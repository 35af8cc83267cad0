"""Helpers for running jobs and comparing actual and expected results."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class JobRunner:
    """Run jobs in a thread pool and cache results. Small jobs mostly wait on Spark, so starting early saves time."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._pool = ThreadPoolExecutor(4)
        self._results: dict[tuple, Future] = {}

    def start(self, job: Callable, data_dir: str) -> Future:
        if (job, data_dir) not in self._results:
            self._results[job, data_dir] = self._pool.submit(
                lambda: job(self._spark, data_dir).toArrow()
            )
        return self._results[job, data_dir]

    def result(self, job: Callable, data_dir: str) -> pa.Table:
        return self.start(job, data_dir).result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last so that rounding errors do not determine the row order.
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    return list(
        zip(*(table.sort_by(sort_keys) if sort_keys else table).to_pydict().values())
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
