"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, zeroifnull


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 24,
) -> DataFrame:
    """Compute ``count``, ``mean`` and one column per entry of ``percentiles`` for each non-null key.

    ``value_col`` must be a non-null integer column. Percentile p of n values is the value at ascending
    rank ceil(p * n / 100) (nearest-rank method). A histogram with buckets of width 2 ** ``bucket_bits``
    locates the bucket containing each rank; only the distinct values in those buckets are sorted.
    ``df`` is scanned twice.
    """
    start = Window.unboundedPreceding
    bucketed = df.withColumn("_bucket", shiftright(value_col, bucket_bits))
    key_window = Window.partitionBy(*keys)
    rank_structs_sql = ", ".join(
        f"struct('{name}' AS _name, (count * {percentile} + 99) DIV 100 - _below AS _position)"
        for name, percentile in percentiles.items()
    )
    target_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(
            count("*").alias("_size"),
            F.sum(col(value_col).cast("decimal(20)")).alias("_sum"),
        )
        .select(
            *keys,
            "_bucket",
            "_size",
            F.sum("_size").over(key_window).alias("count"),
            F.sum("_sum").over(key_window).cast("double").alias("_total"),
            zeroifnull(
                F.sum("_size").over(
                    key_window.orderBy("_bucket").rowsBetween(start, -1)
                )
            ).alias("_below"),
        )
        .selectExpr("*", f"inline(array({rank_structs_sql}))")
        .filter("_position BETWEEN 1 AND _size")
    )
    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_name").orderBy(value_col).rowsBetween(start, 0)
    )
    return (
        bucketed.join(target_buckets, [*keys, "_bucket"])
        .groupBy(*keys, "count", "_total", "_name", "_position", value_col)
        .agg(count("*").alias("_copies"))
        .withColumn("_reached", cumulative_count)
        .filter("_reached >= _position")
        .groupBy(*keys, "count", expr("_total / count AS mean"))
        .agg(
            *[
                expr(f"min({value_col}) FILTER (WHERE _name = '{name}') AS {name}")
                for name in percentiles
            ]
        )
    )
