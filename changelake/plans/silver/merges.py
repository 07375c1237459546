"""Incrementally merge new changes into stored silver tables instead of rebuilding them.

A merged table keeps the bronze columns of the latest change per key, including deletes, so a
late-arriving older change can't overwrite a newer one or restore a deleted key. This also makes
merges idempotent and order-independent. :func:`read_state` and :func:`read_history` return the
silver columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first, desc_nulls_last, lit

from changelake.functions.times import to_naive_utc, timestamp_literal
from changelake.operators.frames import join_null_safe, union_all
from changelake.operators.latest import first_per_key, exclude_deletes, newest
from changelake.operators.routing import bronze_rows, route
from changelake.plans.silver.models import (
    STATUS_KEY,
    select_history_columns,
    select_state_columns,
    get_latest_status_changes,
    with_order_created_at,
)
from changelake.sinks.keyed import KeyedTable
from changelake.sinks.late_hours import LatePartitionTracker
from changelake.sinks.stored import HighWaterMark
from changelake.sources.bronze import read_bronze, read_hourly_partitions
from changelake.sources.dataset import EXTRACT_TIME, Dataset
from changelake.tables import (
    CUSTOMERS,
    DELETE,
    ORDERS,
    CHANGE_ORDER_COLUMNS,
    PRODUCTS,
    Table,
)
from changelake.workspace import cached, new_workspace


def merge_newest(stored: KeyedTable, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to ``stored``, and return the changes that took effect.

    If all ordering columns tie, the incoming change replaces the stored row. ``changes`` is read once.
    """
    if not stored.exists():
        return stored.replace(newest(changes, stored.keys))
    with cached(newest(changes, stored.keys)) as batch:
        candidates = union_all([batch, stored.versions_of(batch)])
        latest = first_per_key(
            candidates,
            stored.keys,
            [*map(desc, CHANGE_ORDER_COLUMNS), desc_nulls_first("_file")],
        )
        return stored.upsert(latest.filter("_file IS NULL").drop("_file"))


def read_state(stored: KeyedTable, table: Table) -> DataFrame:
    """Read the silver rows of a table maintained by :func:`merge_newest`."""
    return select_state_columns(exclude_deletes(stored.read()), table)


def merge_and_report_actions(
    stored: KeyedTable, changes: DataFrame, table: Table
) -> DataFrame:
    """Merge ``changes`` and return the silver rows, each labeled with its ``merge_action``."""
    existing_keys = exclude_deletes(stored.read()).selectExpr(
        *table.key, "true AS was_live"
    )
    merged_keys = merge_newest(stored, changes.select(*table.bronze_columns)).select(
        *table.key
    )
    actions = join_null_safe(merged_keys, existing_keys, table.key, "left").selectExpr(
        *table.key, "IF(was_live, 'updated', 'inserted') AS action"
    )
    joined = join_null_safe(exclude_deletes(stored.read()), actions, table.key, "left")
    return select_state_columns(
        joined, table, "coalesce(action, 'unchanged') AS merge_action"
    )


def resync(stored: KeyedTable, snapshot: DataFrame, snapshot_time: datetime) -> None:
    """Reconcile ``stored`` with a source snapshot, except for keys that have changed since it was taken.

    The snapshot is merged as changes at ``snapshot_time``, with a delete for each missing key. These
    have null offsets, so any change ingested at or after that time takes precedence.
    """
    missed_deletes = (
        exclude_deletes(stored.read())
        .join(snapshot, stored.keys, "left_anti")
        .select(*stored.keys)
    )
    changes = union_all(
        [
            snapshot.withColumn("_op", lit("r")),
            missed_deletes.withColumn("_op", lit(DELETE)),
        ]
    )
    offset_cols = {
        "_partition": lit(None).cast("int"),
        "_offset": lit(None).cast("bigint"),
    }
    merge_newest(
        stored,
        changes.withColumns(
            {"_ingested_at": timestamp_literal(snapshot_time), **offset_cols}
        ),
    )


def merge_history(stored: KeyedTable, bronze_orders: DataFrame) -> DataFrame:
    """Merge order changes into a stored status history. ``bronze_orders`` is read once.

    Upserts and returns the new and replaced statuses, plus existing rows whose ``order_created_at`` changes.
    """
    statuses = get_latest_status_changes(bronze_orders.select(*ORDERS.bronze_columns))
    if not stored.exists():
        return stored.replace(
            with_order_created_at(statuses.repartitionByRange("order_id"))
        )
    with cached(statuses) as batch:
        existing = stored.versions_of(batch).withColumnRenamed(
            "order_created_at", "stored_created_at"
        )
        candidates = union_all([batch, existing]).repartition("order_id")
        latest = first_per_key(
            candidates,
            STATUS_KEY,
            [*map(desc, CHANGE_ORDER_COLUMNS), desc_nulls_last("_file")],
        )
        return stored.upsert(
            with_order_created_at(latest)
            .filter("_file IS NULL OR NOT (order_created_at <=> stored_created_at)")
            .drop("_file", "stored_created_at")
        )


def read_history(stored: KeyedTable) -> DataFrame:
    """Read the silver rows of a table maintained by :func:`merge_history`."""
    return select_history_columns(stored.read())


class IncrementalOrders:
    """Incrementally loads the order status history at ``location``, using a high-water mark on bronze orders."""

    def __init__(self, spark: SparkSession, bronze_path: str, location: str):
        self.spark = spark
        self.bronze_path = bronze_path
        self.table = KeyedTable(spark, f"{location}/history", STATUS_KEY)
        self.position = HighWaterMark(spark, f"{location}/position")
        self._seen_notes = f"{location}/late-hours"

    def advance(self, before: datetime | None = None) -> None:
        """Merge the changes ingested since the high-water mark, up to ``before`` if given.

        Earlier hourly partitions that received rows from a replay are merged as well. If bronze uses
        message timestamps as ingestion time, regular ingestion can also write rows behind the high-water
        mark. Keep ``before`` far enough in the past to allow for those, or :meth:`backfill` them later.
        """
        since = self.position.read()
        late_tracker = LatePartitionTracker(self.spark, self.bronze_path)
        late_markers = late_tracker.unseen(self._seen_notes)
        if before and since and to_naive_utc(before) <= since and not late_markers:
            return
        changes = read_bronze(self.spark, self.bronze_path, ORDERS, since, before)
        if since and late_markers:
            late_hours = [
                hour for hour in late_tracker.hours_in(late_markers) if hour < since
            ]
            changes = changes.union(
                read_hourly_partitions(self.spark, self.bronze_path, ORDERS, late_hours)
            )
        upserted = merge_history(self.table, changes)
        if high_water_mark := before or upserted.agg(F.max("_ingested_at")).first()[0]:
            self.position.advance(high_water_mark)
        late_tracker.mark_seen(self._seen_notes, late_markers)

    def backfill(self, since: datetime, before: datetime | None = None) -> None:
        """Reprocess a past ingestion time range without moving the high-water mark."""
        merge_history(
            self.table, read_bronze(self.spark, self.bronze_path, ORDERS, since, before)
        )

    def read(self) -> DataFrame:
        return read_history(self.table)


def silver_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers from bronze, then upsert the pending changes from their topic."""
    dataset = Dataset(spark, data_dir)
    target = KeyedTable(spark, new_workspace(spark, "customers"), CUSTOMERS.key)
    merge_newest(target, dataset.bronze(CUSTOMERS))
    changes = bronze_rows(
        route(dataset.messages(CUSTOMERS.topic), dataset.registry(), [CUSTOMERS]),
        CUSTOMERS,
    )
    return merge_and_report_actions(target, changes, CUSTOMERS)


def silver_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (datetime(2024, 12, 16), datetime(2024, 12, 23)),
) -> DataFrame:
    """Load the order history in batches split at ``cutoffs``, then backfill from the first cutoff to the last."""
    loader = IncrementalOrders(
        spark,
        Dataset(spark, data_dir).bronze_path(ORDERS),
        new_workspace(spark, "orders"),
    )
    for cutoff in (*cutoffs, None):
        loader.advance(cutoff)
    loader.backfill(cutoffs[0], cutoffs[-1])
    return loader.read()


def source_resync_products(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reconcile the stored products with a source extract. ``origin`` marks each row as 'snapshot' or 'feed'."""
    dataset = Dataset(spark, data_dir)
    target = KeyedTable(spark, new_workspace(spark, "products"), PRODUCTS.key)
    merge_newest(target, dataset.bronze(PRODUCTS).filter("item_id IS NOT NULL"))
    resync(target, dataset.extract(PRODUCTS), snapshot_time)
    return select_state_columns(
        exclude_deletes(target.read()),
        PRODUCTS,
        "IF(_offset IS NULL, 'snapshot', 'feed') AS origin",
    )
