"""Order lifecycle marts: fulfilment milestones, deletions, dwell times and daily backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lead,
    struct,
    zeroifnull,
)

from changelake.functions.times import elapsed, seconds_between
from changelake.operators.latest import exclude_deletes, newest
from changelake.operators.quantiles import exact_percentiles
from changelake.operators.sequences import KeyedSequences
from changelake.operators.skew import repartition_unless_skewed
from changelake.plans.silver.models import STATUS_KEY, get_latest_status_changes
from changelake.sources.dataset import Dataset
from changelake.tables import DELETE, ORDERS, CHANGE_ORDER_COLUMNS, STATUSES
from changelake.workspace import materialize, new_workspace


def build_fulfilment_facts(bronze_orders: DataFrame) -> DataFrame:
    """Return one row per order in the status history, with the ingestion time of each milestone."""
    milestones = {f"{status.lower()}_at": status for status in STATUSES}
    return (
        get_latest_status_changes(_partition_by_order(bronze_orders))
        .groupBy("order_id")
        .agg(
            F.max(struct(*CHANGE_ORDER_COLUMNS, "customer_id", "order_status")).alias(
                "latest"
            ),
            F.min("created_at").alias("order_created_at"),
            *[
                expr(
                    f"max(_ingested_at) FILTER (WHERE order_status = '{status}') AS {name}"
                )
                for name, status in milestones.items()
            ],
        )
        .select(
            "order_id",
            "latest.customer_id",
            col("latest.order_status").alias("latest_status"),
            "order_created_at",
            *milestones,
            seconds_between("order_created_at", "delivered_at").alias(
                "seconds_to_delivery"
            ),
        )
    )


def find_deleted_orders_with_history(bronze_orders: DataFrame) -> DataFrame:
    """Find orders whose latest change is a delete and count their remaining rows in the status history."""
    change = struct(*CHANGE_ORDER_COLUMNS, "_op", "customer_id", "order_status")
    return (
        _partition_by_order(bronze_orders)
        .groupBy(*STATUS_KEY)
        .agg(
            F.max(change).alias("latest"),
            expr(f"bool_or(_op != '{DELETE}') AS in_silver"),
        )
        .groupBy("order_id")
        .agg(
            F.max("latest").alias("latest"), count_if("in_silver").alias("silver_rows")
        )
        .filter(f"latest._op = '{DELETE}' AND silver_rows > 0")
        .selectExpr(
            "order_id",
            "latest.customer_id",
            "latest.order_status AS last_status",
            "latest._ingested_at AS deleted_at",
            "silver_rows",
        )
    )


def compute_dwell_times(bronze_orders: DataFrame, scratch_dir: str) -> DataFrame:
    """Compute the count and exact duration statistics for each status transition."""
    statuses = get_latest_status_changes(
        _partition_by_order(bronze_orders).filter("order_status IS NOT NULL")
    )
    transitions = (
        KeyedSequences(["order_id"], CHANGE_ORDER_COLUMNS)
        .with_previous(statuses, "order_status", "_ingested_at")
        .filter("previous IS NOT NULL")
        .select(
            col("previous.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
            elapsed("MICROSECOND", "previous._ingested_at", "_ingested_at").alias(
                "micros"
            ),
        )
    )
    group_keys = ["from_status", "to_status"]
    stats = exact_percentiles(
        materialize(transitions, scratch_dir),
        group_keys,
        "micros",
        {"median": 50, "p95": 95},
    )
    seconds_exprs = [
        f"{name} / 1e6 AS {name}_seconds" for name in ("mean", "median", "p95")
    ]
    return stats.selectExpr(*group_keys, "count AS moves", *seconds_exprs)


def compute_daily_backlog(bronze_orders: DataFrame) -> DataFrame:
    """Count the orders and units in each status at the end of every day with ingested changes.

    Totals are running sums of deltas: positive on the day an order enters a status and negative on the
    day it leaves. The cost therefore scales with the number of changes instead of orders times days.
    """
    changes = bronze_orders.withColumn("day", expr("date(_ingested_at)"))
    calendar = changes.agg(collect_set("day")).scalar()
    end_of_day = newest(_partition_by_order(changes), ["order_id", "day"])
    intervals = end_of_day.withColumn(
        "left_on", lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    )
    deltas = (
        exclude_deletes(intervals)
        .withColumn("quantity", zeroifnull("ordered_quantity").cast("bigint"))
        .selectExpr(
            "order_status",
            "stack(2, day, 1, quantity, left_on, -1, -quantity) AS (day, orders, units)",
        )
    )
    status_window = Window.partitionBy("order_status").orderBy("day")
    return (
        deltas.filter("day IS NOT NULL")
        .groupBy("order_status", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
        .select(
            "order_status",
            "day",
            lead("day").over(status_window).alias("next_day"),
            F.sum("orders").over(status_window).alias("order_count"),
            F.sum("units").over(status_window).alias("units"),
        )
        .filter("order_count > 0")
        .withColumn("calendar", calendar)
        .selectExpr(
            "explode(filter(calendar, d -> d >= day AND (next_day IS NULL OR d < next_day))) AS state_date",
            "order_status",
            "order_count",
            "units",
        )
    )


def _partition_by_order(bronze_orders: DataFrame) -> DataFrame:
    """Drop null order IDs and repartition by ``order_id``, unless skewed, so per-order groupings share a shuffle."""
    return repartition_unless_skewed(
        bronze_orders.filter("order_id IS NOT NULL"), "order_id"
    )


def order_fulfilment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each order reached each status and how long its delivery took."""
    return build_fulfilment_facts(Dataset(spark, data_dir).bronze(ORDERS))


def deleted_orders_in_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were deleted at the source but are still counted in the silver history."""
    return find_deleted_orders_with_history(Dataset(spark, data_dir).bronze(ORDERS))


def order_status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long orders take to transition from one status to the next."""
    return compute_dwell_times(
        Dataset(spark, data_dir).bronze(ORDERS), new_workspace(spark, "status-moves")
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day order counts by status."""
    return compute_daily_backlog(Dataset(spark, data_dir).bronze(ORDERS))
