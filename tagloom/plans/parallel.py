"""Parallelism utilities for small inputs and concurrent Spark jobs."""

from __future__ import annotations

import ctypes
import sys
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
# Driver memory budget shared by concurrent model fits.
MAX_RESERVED_BYTES = 448 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")

_reservations: list[int] = []
_memory_released = threading.Condition()


def n_partitions(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint, with a minimum of 1."""
    return max(1, df.rdd.getNumPartitions())


def repartition_small_scan(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Repartition a small file scan to one partition per core before CPU-heavy work.

    A scan that already has enough partitions, as any large table does, is returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if n_partitions(df) >= cores else df.repartition(cores, key)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit the Spark jobs of each `action(item)` concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def driver_memory(n_bytes: int) -> Iterator[None]:
    """Reserve `n_bytes` of `MAX_RESERVED_BYTES`, blocking until available. An over-budget request runs exclusively."""
    with _memory_released:
        _memory_released.wait_for(
            lambda: not _reservations
            or sum(_reservations) + n_bytes <= MAX_RESERVED_BYTES
        )
        _reservations.append(n_bytes)
    try:
        yield
    finally:
        return_freed_memory()
        with _memory_released:
            _reservations.remove(n_bytes)
            _memory_released.notify_all()


def return_freed_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc otherwise retain it, which adds up across threads and workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
