"""Manage Python worker memory with Arrow batch size limits and caches that persist across batches."""

import ctypes
import platform
from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from changelake.session import configured

_BATCH_BYTES = 8 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes, since the JVM and Python each hold several copies."""
    return configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


class BoundedCache(dict):
    """A memoization cache for ``compute`` with at most ``capacity`` entries.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, compute: Callable, capacity: int, max_key_length: int = 64):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest_key = max_key_length

    def __missing__(self, key):
        result = self.compute(key)
        if len(self) >= self.capacity:
            for _ in range(self.capacity // 2):
                self.popitem()
        if len(key) <= self.longest_key:
            self[key] = result
        return result


def cache_per_worker(factory: Callable) -> Callable:
    """Return a getter for use in tasks that calls ``factory`` once per worker process and caches the result.

    The result is stored on the worker's copy of a broadcast variable and is released when the worker
    moves on to tasks that don't use it.
    """
    broadcast_cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create():
        if not broadcast_cache.value:
            _release_freed_memory()
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


def _release_freed_memory() -> None:
    """Release memory that the Arrow and NumPy allocators retain from earlier tasks, as Python objects can't use it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
