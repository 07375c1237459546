"""Utilities for handling skewed keys and under-partitioned inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# A single task sorts this many rows in under a second, so keys with fewer rows are never considered hot.
HOT_KEY_ROWS = 100_000
_BUCKETS = 4096


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate whether any key exceeds both ``HOT_KEY_ROWS`` rows and 1/4096 of all rows.

    Reads only the key columns and counts rows per hash bucket to keep the shuffle small.
    Single-partition inputs return False without a scan. The result only selects between
    equivalent query plans, so it does not affect correctness.
    """
    if df.rdd.getNumPartitions() <= 1:
        return False
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), lit(_BUCKETS))).count()
    max_count, total_count = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    if not total_count:
        return False
    avg_count = total_count / _BUCKETS
    return max_count - avg_count > max(HOT_KEY_ROWS, avg_count)


def repartition_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations that include it share one shuffle.

    Skewed input is returned unchanged, which lets the first aggregation reduce the hot key
    map-side before shuffling.
    """
    return df if has_hot_key(df, [key]) else df.repartition(key)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition an under-partitioned input, such as a single-partition topic, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``fact_df`` to a dimension with one row per join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle, but a dimension just aggregated by the join key is already partitioned.
    The rebalance hint restores that shuffle. It also exposes the dimension's actual size, so Spark
    can broadcast it if it is under the broadcast threshold.
    """
    return fact_df.join(dimension_df.hint("rebalance"), on, how)
