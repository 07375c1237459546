"""Exact next-byte counts per context, stored as arrays within a task and as a table in Spark.

An n-gram packs a byte and its context, the preceding ``order`` bytes, into one integer. In the table, the
top byte of a context key holds its order. Keys are not hashed, so contexts never collide.
"""

import math
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from changelake.llm.arrays import sizes_to_offsets, find_run_offsets
from changelake.workspace import materialize


class Counts(NamedTuple):
    """Sorted n-grams of one order and prefix sums of their counts: ``grams[i]`` has count ``sums[i + 1] - sums[i]``."""

    grams: np.ndarray = np.zeros(0, np.uint64)
    sums: np.ndarray = np.zeros(1, np.int64)

    def plus(self, ngrams: np.ndarray, counts: np.ndarray) -> "Counts":
        ngrams = np.concatenate([self.grams, ngrams])
        counts = np.concatenate([np.diff(self.sums), counts])
        sort_indices = np.argsort(ngrams, kind="stable")
        offsets = find_run_offsets(ngrams[sort_indices])
        return Counts(
            ngrams[sort_indices[offsets[:-1]]],
            sizes_to_offsets(counts[sort_indices])[offsets],
        )

    def of_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return zero and one counts per bit, given its context and the preceding bits. ``ngrams`` must be sorted."""
        min_keys = ngrams >> 8 << 8
        max_keys = ngrams | 255
        start = self.grams.searchsorted(min_keys[0])
        end = self.grams.searchsorted(max_keys[-1], "right")
        keys = self.grams[start:end]
        sums = self.sums[start : end + 1]
        low = sums[keys.searchsorted(min_keys)]
        high = sums[keys.searchsorted(max_keys, "right")]
        counters = np.empty((2, 8, len(ngrams)), np.float32)
        for bit, shift in enumerate(range(7, -1, -1)):
            mid = sums[keys.searchsorted((ngrams >> shift | 1) << shift)]
            counters[0, bit], counters[1, bit] = mid - low, high - mid
            is_one = ngrams >> shift & 1 == 1
            low = np.where(is_one, mid, low)
            high = np.where(is_one, high, mid)
        return counters


def extract_ngrams(events: np.ndarray, order: int) -> np.ndarray:
    return events & np.uint64(256 ** (order + 1) - 1)


def find_missing_contexts(counts: dict[int, Counts], events: np.ndarray) -> np.ndarray:
    """Return the table keys of the contexts in ``events`` that are missing from ``counts``."""
    missing = []
    for order, (known_ngrams, _) in counts.items():
        min_keys = np.sort(extract_ngrams(events, order) >> 8 << 8)
        min_keys = min_keys[find_run_offsets(min_keys)[:-1]]
        is_missing = known_ngrams.searchsorted(min_keys) == known_ngrams.searchsorted(
            min_keys | 255, "right"
        )
        missing.append(min_keys[is_missing] >> 8 | order << 56)
    return np.concatenate(missing).view(np.int64)


def group_counts_by_order(table: pa.Table, orders: Iterable[int]) -> dict[int, Counts]:
    """Convert rows of the counts table into one :class:`Counts` per order."""
    contexts, next_bytes, counts = (
        table[name].to_numpy() for name in ("context", "byte", "count")
    )
    ngrams = contexts.view(np.uint64) << 8 | next_bytes.astype(np.uint8)
    masks = {order: contexts >> 56 == order for order in orders}
    return {
        order: Counts().plus(ngrams[mask], counts[mask])
        for order, mask in masks.items()
    }


def count_contexts(
    events_df: DataFrame, orders: Iterable[int], max_frequent_ngrams: int, path: str
) -> tuple[pa.Table, DataFrame | None]:
    """Aggregate ``event`` counts by ``context`` and ``byte``, and write them to the new directory ``path``.

    Returns at most ``max_frequent_ngrams`` rows for the most frequent contexts as an Arrow table, and the
    remaining rows as a DataFrame, or None if there are none.
    """
    context_exprs = ", ".join(
        f"shiftright(event, 8) & {256**order - 1}L | {order << 56}L"
        for order in set(orders)
    )
    counts_df = (
        events_df.groupBy("event")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            f"explode(array({context_exprs})) AS context",
            "smallint(event & 255) AS byte",
            "count",
        )
        .groupBy("context", "byte")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "band", floor(16 * log2(F.sum("count").over(Window.partitionBy("context"))))
        )
    )
    counts_df = materialize(counts_df, path)
    bands = sorted(counts_df.groupBy("band").count().collect(), reverse=True)
    running_totals = accumulate(row["count"] for row in bands)
    frequent_bands = [
        row.band
        for row, total in zip(bands, running_totals)
        if total <= max_frequent_ngrams
    ]
    is_frequent = col("band") >= min(frequent_bands, default=math.inf)
    rare_df = (
        counts_df.filter(~is_frequent).drop("band")
        if len(frequent_bands) < len(bands)
        else None
    )
    return counts_df.filter(is_frequent).drop("band").toArrow(), rare_df
