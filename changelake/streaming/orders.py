"""Streaming views of the bronze orders table.

These jobs don't set a watermark, because changes may arrive days late and must still be processed.
State is stored on disk, and each micro-batch reads only the part it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from changelake.functions.times import elapsed, timestamp_literal
from changelake.operators.latest import (
    exclude_deletes,
    newest,
    aggregate_latest_per_key,
)
from changelake.operators.skew import join_dimension
from changelake.plans.marts.products import ORDER_VALUE
from changelake.plans.silver.models import FULL_NAME, build_current_state
from changelake.sinks.appends import append_idempotent
from changelake.sinks.keyed import KeyedTable
from changelake.sinks.stored import VersionedTable
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import scan_or_empty
from changelake.streaming.jobs import BronzeJob, run_available_now
from changelake.streaming.totals import RunningTotals
from changelake.tables import (
    CUSTOMERS,
    DELETE,
    OPEN_STATUSES,
    ORDERS,
    CHANGE_ORDER_COLUMNS,
    PRODUCTS,
    Table,
)
from changelake.workspace import cached, materialize, new_workspace


class RedeliveryFilter(BronzeJob):
    """Deduplicate changes, appending each once no matter how often or how late it is redelivered.

    The output doubles as deduplication state. It is partitioned by topic partition and offset range and
    stores a hash of each change, so a batch reads only three narrow columns from the ranges it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        location: str,
        table: Table = ORDERS,
    ):
        super().__init__(spark, bronze_path, location, table)
        self.output = f"{location}/changes"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        changes = batch.drop("_ingested_at").distinct()
        row_json = to_json(
            array(
                *[col(name).cast("string").cast("binary") for name in changes.columns]
            )
        )
        partition_columns = {
            "topic_partition": col("_partition"),
            "offset_range": shiftright("_offset", 20),
        }
        hashed_changes = changes.withColumn("_digest", unhex(sha2(row_json, 256)))
        append_idempotent(
            hashed_changes,
            self.output,
            partition_columns,
            ["_partition", "_offset", "_digest"],
        )

    def read(self) -> DataFrame:
        return scan_or_empty(self.spark, self.output, self.table.bronze_schema).drop(
            "_ingested_at"
        )


class StatusCounts(BronzeJob):
    """Count orders by status. Each change decrements the order's old status and increments its new one."""

    def __init__(self, spark: SparkSession, bronze_path: str, location: str):
        super().__init__(spark, bronze_path, location, ORDERS)
        self.orders = KeyedTable(spark, f"{location}/orders", ORDERS.key)
        self.totals = RunningTotals(spark, f"{location}/counts", ["order_status"])

    def stream(self) -> DataFrame:
        changes = super().stream().filter("order_id IS NOT NULL")
        units = zeroifnull("ordered_quantity").cast("bigint")
        return changes.select(
            "order_id",
            "order_status",
            units.alias("units"),
            "_op",
            *CHANGE_ORDER_COLUMNS,
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(newest(batch, ORDERS.key)) as changes, cached(
            self._moves(changes)
        ) as transitions:
            increments = exclude_deletes(transitions.select("now.*")).selectExpr(
                "order_status", "1L AS order_count", "units"
            )
            decrements = exclude_deletes(transitions.select("was.*")).selectExpr(
                "order_status", "-1L", "-units"
            )
            # Update the counts first: after the upsert, these orders are no longer detected as changed.
            self.totals.add(increments.union(decrements), batch_id)
            self.orders.upsert(transitions.select("order_id", "now.*"))

    def read(self) -> DataFrame:
        return self.totals.read().filter("order_count > 0")

    def _moves(self, batch: DataFrame) -> DataFrame:
        """Return the orders changed by ``batch``, with their previous (``was``) and current (``now``) state."""
        changes = batch.withColumn("_file", lit(None).cast("string"))
        if self.orders.exists():
            changes = changes.unionByName(self.orders.versions_of(batch))
        change = struct(*CHANGE_ORDER_COLUMNS, "_op", "order_status", "units")
        return (
            changes.groupBy("order_id")
            .agg(
                F.max(change).alias("now"),
                F.max(when(isnotnull("_file"), change)).alias("was"),
            )
            .filter("NOT (now <=> was)")
        )


class StuckOrders(BronzeJob):
    """Maintain a table of open orders that haven't changed for at least ``idle_timeout``.

    Idle time is measured against the latest ingestion time across all rows, so changes to other orders
    trigger the alert for an idle one. The state store holds the latest change per order. Each batch
    writes only the orders it changed and those that have newly timed out.
    """

    output_mode = "update"
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        location: str,
        idle_timeout: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, bronze_path, location, ORDERS)
        self.patience = idle_timeout
        self.clock = VersionedTable(spark, f"{location}/clock")
        self.orders = KeyedTable(
            spark, f"{location}/orders", ORDERS.key, lasting="is_open"
        )

    def stream(self) -> DataFrame:
        changes = (
            super()
            .stream()
            .select(
                "order_id", "customer_id", "order_status", "_op", *CHANGE_ORDER_COLUMNS
            )
        )
        return aggregate_latest_per_key(changes, ORDERS.key)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_stuck = col("is_open") & (
                col("last_seen_at")
                <= timestamp_literal(self._advance_clock(batch)) - self.patience
            )
            is_open = (col("_op") != DELETE) & col("order_status").isin(
                *OPEN_STATUSES
            ).eqNullSafe(True)
            updates = batch.filter("order_id IS NOT NULL").select(
                "order_id",
                "customer_id",
                "order_status",
                col("_ingested_at").alias("last_seen_at"),
                is_open.alias("is_open"),
            )
            if self.orders.exists():
                newly_stuck = (
                    self.orders.read()
                    .filter(is_stuck & ~col("is_alerted"))
                    .drop("is_alerted")
                )
                updates = updates.unionByName(
                    newly_stuck.join(batch, "order_id", "left_anti")
                )
            self.orders.upsert(updates.withColumn("is_alerted", is_stuck))

    def read(self) -> DataFrame:
        alerts = (
            self.orders.read()
            .filter("is_alerted")
            .withColumn("now", self.clock.read().scalar())
        )
        idle_hours = elapsed("HOUR", "last_seen_at", "now").alias("idle_hours")
        return alerts.select(
            "order_id", "customer_id", "order_status", "last_seen_at", idle_hours
        )

    def _advance_clock(self, changes: DataFrame) -> datetime:
        timestamps = changes.select("_ingested_at")
        if self.clock.exists():
            timestamps = timestamps.union(self.clock.read())
        return (
            self.clock.replace(timestamps.agg(F.max("_ingested_at").alias("now")))
            .first()
            .now
            or datetime.max
        )


class EnrichedOrders(BronzeJob):
    """Append each new order, enriched with the customer name and the product name and price.

    ``read_silver`` returns a table's stored current rows. It is called for each batch to pick up customers
    who sign up while the stream runs. Identical orders may be ingested twice, so each order is
    identified by its bronze file path and row index.
    """

    _ORDER = "order_id long, customer_id long, product_item_id long, ordered_quantity int, _ingested_at timestamp_ntz"
    _DETAILS = "full_name string, product_name string, unit_price decimal(10,2), order_value decimal(38,2)"

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        location: str,
        read_silver: Callable[[Table], DataFrame],
    ):
        super().__init__(spark, bronze_path, location, ORDERS)
        self.silver = read_silver
        self.output = f"{location}/orders"

    def stream(self) -> DataFrame:
        order_columns = (
            "order_id",
            "customer_id",
            "product_item_id",
            "ordered_quantity",
            "_ingested_at",
        )
        inserts = super().stream().filter("_op = 'c'")
        return inserts.selectExpr(
            *order_columns,
            "_metadata.file_path AS _file",
            "_metadata.row_index AS _row",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        customers = self.silver(CUSTOMERS).selectExpr("customer_id", FULL_NAME)
        products = self.silver(PRODUCTS).selectExpr(
            "item_id AS product_item_id", "product_name", "unit_price"
        )
        with cached(batch):
            enriched = batch
            for dimension, key in (
                (customers, "customer_id"),
                (products, "product_item_id"),
            ):
                # For a small batch, filtering to its join keys during the scan avoids shuffling a large dimension.
                enriched = join_dimension(
                    enriched,
                    dimension.join(batch.select(key).distinct(), key, "left_semi"),
                    key,
                )
            orders = enriched.selectExpr(
                *batch.columns, "full_name", "product_name", "unit_price", ORDER_VALUE
            )
            append_idempotent(
                orders,
                self.output,
                {"batch": lit(batch_id)},
                ["_file", "_row"],
                self.resumed,
            )

    def read(self) -> DataFrame:
        return scan_or_empty(self.spark, self.output, f"{self._ORDER}, {self._DETAILS}")


def stream_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze orders and return the deduplicated changes."""
    job = RedeliveryFilter(
        spark,
        Dataset(spark, data_dir).bronze_path(ORDERS),
        new_workspace(spark, "changes"),
    )
    run_available_now(job)
    return job.read()


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze orders and return the latest published counts per status."""
    job = StatusCounts(
        spark,
        Dataset(spark, data_dir).bronze_path(ORDERS),
        new_workspace(spark, "status-counts"),
    )
    run_available_now(job)
    return job.read()


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze orders and return the alerts still active at the end of the run."""
    job = StuckOrders(
        spark,
        Dataset(spark, data_dir).bronze_path(ORDERS),
        new_workspace(spark, "stuck-orders"),
    )
    run_available_now(job)
    return job.read()


def stream_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze orders and return new orders enriched with customer and product details."""
    dataset = Dataset(spark, data_dir)
    location = new_workspace(spark, "enriched-orders")
    required_columns = {
        CUSTOMERS: ["customer_id", "first_name", "last_name"],
        PRODUCTS: ["item_id", "product_name", "unit_price"],
    }
    silver_tables = {
        table: materialize(
            build_current_state(dataset.bronze(table), table).select(columns),
            f"{location}/{table.name}",
        )
        for table, columns in required_columns.items()
    }
    job = EnrichedOrders(
        spark, dataset.bronze_path(ORDERS), location, silver_tables.get
    )
    run_available_now(job)
    return job.read()
