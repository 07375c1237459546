"""Exact reports on the completeness, volume and ordering of bronze ingestion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    median,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from changelake.functions.times import hour_start, seconds_between
from changelake.operators.frames import union_tables
from changelake.operators.latest import first_per_key
from changelake.operators.sequences import KeyedSequences, offset_blocks
from changelake.operators.skew import join_dimension
from changelake.sources.dataset import Dataset
from changelake.tables import (
    CUSTOMERS,
    DELETE,
    ENTITIES,
    ORDERS,
    CHANGE_ORDER_COLUMNS,
    Table,
)

Bronze = Mapping[Table, DataFrame]

_OPERATIONS = {"snapshots": "r", "inserts": "c", "updates": "u", "deletes": DELETE}


def _offset_bucket() -> Column:
    """Assign each row to a bucket of 64 consecutive offsets. Grouping by bucket shrinks the shuffle 64-fold."""
    return F.expr("shiftright(_offset, 6) AS word")


def _offset_bitmap() -> Column:
    """Aggregate the offsets in an :func:`_offset_bucket` into a bitmap with one bit per offset."""
    return F.expr("bit_or(shiftleft(1L, int(_offset & 63))) AS bits")


def find_offset_gaps(bronze: Bronze) -> DataFrame:
    """Find the missing ranges between the ingested offsets of each topic partition.

    A bucket's bitmap is expanded only if it has unset bits or there is a gap after the previous bucket.
    """
    bitmaps_df = (
        union_tables(bronze)
        .groupBy("_partition", "table_name", _offset_bucket())
        .agg(_offset_bitmap(), F.max("_offset").alias("highest"))
    )
    return (
        KeyedSequences(["_partition", "table_name"], ["word"], offset_blocks("word"))
        .with_previous(bitmaps_df, "highest")
        .filter("bits != -1 OR previous.highest + 1 < word * 64")
        .selectExpr(
            "*",
            "filter(sequence(word * 64, highest), o -> getbit(bits, int(o & 63)) = 1) AS landed",
        )
        .selectExpr("*", "array_prepend(landed, previous.highest) AS preceding")
        .selectExpr("table_name", "_partition", "inline(arrays_zip(preceding, landed))")
        .filter("landed IS NOT NULL AND preceding + 1 < landed")
        .selectExpr(
            "table_name",
            "_partition",
            "preceding + 1 AS gap_start",
            "landed - 1 AS gap_end",
            "landed - preceding - 1 AS missing_offsets",
        )
    )


def compute_hourly_load_stats(bronze: Bronze) -> DataFrame:
    """Return row counts by operation and the number of redelivered rows per table and hour."""
    count_exprs = {
        "row_count": count("*"),
        **{name: count_if(col("_op") == code) for name, code in _OPERATIONS.items()},
        "other_ops": count_if(~col("_op").isin(*_OPERATIONS.values())),
    }
    hour = hour_start("date(_ingested_at)", "hour(_ingested_at)")
    bucket_window = Window.partitionBy("word", "_partition", "table_name").orderBy(
        "ingest_hour"
    )
    seen_offsets_bitmap = bit_or("bits").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_tables(bronze)
        .groupBy(
            _offset_bucket(), "_partition", "table_name", hour.alias("ingest_hour")
        )
        .agg(
            _offset_bitmap(), *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        .withColumn("earlier_bits", zeroifnull(seen_offsets_bitmap))
        .withColumn(
            "redelivered", F.expr("row_count - bit_count(bits & ~earlier_bits)")
        )
        .groupBy("table_name", "ingest_hour")
        .agg(*[F.sum(name).alias(name) for name in (*count_exprs, "redelivered")])
    )


def compare_volume_to_baseline(bronze: Bronze) -> DataFrame:
    """Compare each table's hourly row counts with its median for the same hour of day.

    Covers every day that has data. Empty hours are included so that ingestion stalls are visible.
    """
    hourly_counts_map = map_from_entries(
        collect_list(struct(struct("table_name", "hour"), "count"))
    )
    return (
        union_tables(bronze)
        .groupBy(
            to_date("_ingested_at").alias("day"),
            "table_name",
            F.hour("_ingested_at").alias("hour"),
        )
        .count()
        .groupBy("day")
        .agg(hourly_counts_map.alias("counts"))
        .withColumn("table_name", explode(lit([table.name for table in bronze])))
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .withColumn(
            "row_count", F.expr("coalesce(counts[struct(table_name, hour)], 0)")
        )
        .withColumn(
            "usual_rows",
            median("row_count").over(Window.partitionBy("table_name", "hour")),
        )
        .select(
            "table_name",
            hour_start("day", "hour").alias("ingest_hour"),
            "row_count",
            "usual_rows",
            try_divide("row_count", "usual_rows").alias("volume_ratio"),
        )
    )


def find_stale_overwrites(bronze: Bronze) -> DataFrame:
    """Find keys whose most recently ingested change is not their highest offset in that topic partition."""
    latest_per_partition = (
        union_tables(bronze)
        .filter("row_id IS NOT NULL")
        .groupBy("row_id", "table_name", "_partition")
        .agg(
            F.max(struct(*CHANGE_ORDER_COLUMNS, "_op")).alias("winning"),
            F.max(struct("_offset", "_ingested_at", "_op")).alias("highest"),
        )
    )
    return (
        first_per_key(latest_per_partition, ["row_id", "table_name"], [desc("winning")])
        .filter("highest._offset > winning._offset")
        .selectExpr(
            "table_name",
            "row_id",
            "_partition",
            "winning._offset AS winning_offset",
            "winning._op AS winning_op",
            "highest._offset AS highest_offset",
            "highest._op AS highest_op",
        )
    )


def find_early_arriving_orders(
    bronze_orders: DataFrame, bronze_customers: DataFrame
) -> DataFrame:
    """Find orders ingested before their customer, with the delay until the customer arrived, if it did."""
    orders = (
        bronze_orders.filter("order_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("order_id", "customer_id")
        .agg(F.min("_ingested_at").alias("order_seen_at"))
    )
    customers = bronze_customers.groupBy("customer_id").agg(
        F.min("_ingested_at").alias("customer_seen_at")
    )
    wait_seconds = seconds_between("order_seen_at", "customer_seen_at")
    return (
        join_dimension(orders, customers, "customer_id")
        .filter("customer_seen_at IS NULL OR customer_seen_at > order_seen_at")
        .select(
            "order_id",
            "customer_id",
            "order_seen_at",
            "customer_seen_at",
            wait_seconds.alias("wait_seconds"),
        )
    )


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges missing from bronze because their messages were lost or rejected."""
    return find_offset_gaps(Dataset(spark, data_dir).bronze_tables())


def bronze_hourly_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load statistics for each hourly partition of each bronze table."""
    return compute_hourly_load_stats(Dataset(spark, data_dir).bronze_tables())


def change_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's hourly volume relative to its baseline to detect stalls and spikes."""
    return compare_volume_to_baseline(Dataset(spark, data_dir).bronze_tables())


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, orders and products whose state was overwritten by a redelivered older change."""
    return find_stale_overwrites(Dataset(spark, data_dir).bronze_tables(ENTITIES))


def early_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that reached bronze before their customer, or whose customer is missing."""
    dataset = Dataset(spark, data_dir)
    return find_early_arriving_orders(dataset.bronze(ORDERS), dataset.bronze(CUSTOMERS))
