"""Sketch-based reports on bronze. Each scans a few columns once and shuffles only its sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from changelake.functions.times import seconds_between
from changelake.operators.frames import union_tables, union_all
from changelake.sources.dataset import Dataset
from changelake.tables import ENTITIES, ORDERS, PRODUCTS, Table

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_HLL_BITS = 15
# Limits the relative rank error of quantiles to 1/2000.
_QUANTILE_ACCURACY = 2000
# Tracking 4,096 values keeps the frequency error below 0.1% of the total row count.
_TRACKED_VALUES = 4096
_MERGE_GROUPS = 512


def estimate_daily_changed_keys(bronze: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct key counts per table and day."""
    daily_sketches = (
        union_tables(bronze)
        .groupBy("table_name", expr("date(_ingested_at) AS ingest_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("row_id", _HLL_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("ingest_date")
    )
    return daily_sketches.select(
        "table_name",
        "ingest_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("keys_changed"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def estimate_daily_ingest_lag(bronze: Mapping[Table, DataFrame]) -> DataFrame:
    """Estimate ingestion lag quantiles, in seconds, for inserts and updates per table and day."""
    lag = seconds_between("IF(_op = 'c', created_at, modified_at)", "_ingested_at")
    return (
        union_tables(bronze)
        .filter("_op IN ('c', 'u')")
        .select(
            "table_name", expr("date(_ingested_at) AS ingest_date"), lag.alias("lag")
        )
        .groupBy("table_name", "ingest_date")
        .agg(
            count("lag").alias("lag_count"),
            percentile_approx("lag", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("lag").alias("max_seconds"),
        )
        .filter("lag_count > 0")
        .selectExpr(
            "table_name",
            "ingest_date",
            "lag_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Return the values of ``column`` estimated to occur in at least ``min_fraction`` of its non-null rows.

    Per-partition sketches are merged in two stages so that no single task has to merge them all.
    """
    return (
        df.filter(isnotnull(column))
        .select(column, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {_TRACKED_VALUES}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant to handle empty input: combining zero sketches raises an error.
        .groupBy(lit(column))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {_TRACKED_VALUES}) AS candidates",
            "total_rows",
        )
        .selectExpr("inline(candidates) AS (key_value, estimated_rows)", "total_rows")
        .filter(col("estimated_rows") >= min_fraction * col("total_rows"))
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many customers, orders and products change per day, for sizing merges and state."""
    return estimate_daily_changed_keys(Dataset(spark, data_dir).bronze_tables(ENTITIES))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag between the source and bronze."""
    return estimate_daily_ingest_lag(Dataset(spark, data_dir).bronze_tables(ENTITIES))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys, including all above 1% of the feed and none below 0.5%."""
    dataset = Dataset(spark, data_dir)
    key_columns = (
        (ORDERS, "customer_id"),
        (ORDERS, "product_item_id"),
        (PRODUCTS, "item_id"),
    )
    return union_all(
        estimate_frequent_values(dataset.bronze(table), column, 0.0075).selectExpr(
            f"'{table.name}.{column}' AS key_column", "*"
        )
        for table, column in key_columns
    )
