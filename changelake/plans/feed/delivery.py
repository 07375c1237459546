"""Delivery audits for the change feed: ingestion backlog, late messages, duplicates and multi-partition keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from changelake.functions import wire
from changelake.functions.times import seconds_between
from changelake.operators.envelopes import decode
from changelake.operators.frames import union_tables, union_all
from changelake.operators.latest import deduplicate_messages
from changelake.operators.sequences import KeyedSequences, offset_blocks
from changelake.operators.skew import ensure_parallelism
from changelake.sources.dataset import Dataset
from changelake.tables import CHANGE_TOPICS, ENTITIES, CHANGE_ORDER_COLUMNS, Table
from changelake.workspace import materialize, new_workspace

Bronze = Mapping[Table, DataFrame]


def compute_ingest_backlog(
    messages: DataFrame, bronze: Bronze, registry: DataFrame
) -> DataFrame:
    """Return the last offset in bronze and the number of changes ``waiting`` after it, per topic partition.

    Tombstones and invalid messages never reach bronze, so they are counted separately as ``rejected``.
    """
    join_keys = ["table_name", "msg_partition"]
    offsets = (
        union_tables(bronze)
        .groupBy("table_name", col("_partition").alias("msg_partition"))
        .agg(F.max("_offset").alias("landed_offset"))
    )
    # Materialize so the planner knows the offsets are small enough to broadcast, avoiding a shuffle of the messages.
    offsets = materialize(
        offsets, new_workspace(messages.sparkSession, "landed-offsets")
    )
    is_new = isnull("landed_offset") | (col("msg_offset") > col("landed_offset"))
    joined = (
        messages.withColumn("table_name", wire.table_name())
        .join(offsets, join_keys, "left")
        .drop("table_name")
    )
    is_pending = isnotnull("_op")
    return (
        decode(joined.withColumn("msg_value", when(is_new, col("msg_value"))), registry)
        .groupBy("topic", "msg_partition", "landed_offset")
        .agg(
            F.max("msg_offset").alias("end_offset"),
            count_if(is_pending).alias("waiting"),
            F.min(when(is_pending, col("msg_timestamp"))).alias("waiting_since"),
            count_if(is_new & ~is_pending).alias("rejected"),
        )
    )


def summarize_late_messages(messages: DataFrame) -> DataFrame:
    """Summarize late messages (older than a preceding message in their partition) per topic and day."""
    in_offset_order = KeyedSequences(
        ["msg_partition", "topic"], ["msg_offset"], offset_blocks("msg_offset")
    )
    return (
        in_offset_order.with_running_max(messages, "clock", col("msg_timestamp"))
        .withColumn("seconds_late", seconds_between("msg_timestamp", "clock"))
        .groupBy("topic", to_date("msg_timestamp").alias("sent_date"))
        .agg(
            count("*").alias("messages"),
            expr("count_if(seconds_late > 0) AS late"),
            expr("count_if(seconds_late > 3600) AS late_over_an_hour"),
            F.max("seconds_late").alias("max_seconds_late"),
        )
    )


def find_producer_duplicates(bronze: DataFrame, table: Table) -> DataFrame:
    """Find changes that are identical to the previous change for their key but have a different offset.

    Unlike redeliveries, these were produced twice, so compaction keeps them and change counts include them.
    """
    key = table.id_column
    content = struct("_op", *table.columns).alias("content")
    changes = (
        deduplicate_messages(bronze)
        .filter(isnotnull(key))
        .select(key, "_op", *CHANGE_ORDER_COLUMNS, content)
    )
    return (
        KeyedSequences.of(bronze, [key])
        .with_previous(changes, "content", "_partition", "_offset")
        .filter("content = previous.content")
        .select(
            lit(table.name).alias("table_name"),
            col(key).alias("row_id"),
            "_op",
            "_partition",
            "_offset",
            col("previous._partition").alias("original_partition"),
            col("previous._offset").alias("original_offset"),
        )
    )


def find_multi_partition_keys(bronze: Bronze) -> DataFrame:
    """Find keys whose changes span multiple topic partitions and therefore have no ordering guarantee.

    Replayed dead letters of unknown origin have a negative placeholder partition and are excluded.
    """
    return (
        union_tables(bronze)
        .filter("row_id IS NOT NULL AND _partition >= 0")
        .groupBy("table_name", "row_id")
        .agg(
            F.min("_partition").alias("lowest_partition"),
            F.max("_partition").alias("highest_partition"),
            count("*").alias("changes"),
            F.max("_ingested_at").alias("last_seen_at"),
        )
        .filter("lowest_partition < highest_partition")
    )


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag for each partition of the change topics."""
    dataset = Dataset(spark, data_dir)
    messages = ensure_parallelism(dataset.messages(*CHANGE_TOPICS), "msg_offset")
    return compute_ingest_backlog(messages, dataset.bronze_tables(), dataset.registry())


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness, which determines the watermark delay an incremental merge needs."""
    return summarize_late_messages(Dataset(spark, data_dir).messages(*CHANGE_TOPICS))


def double_sent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, order and product changes duplicated by producer retries."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        find_producer_duplicates(dataset.bronze(table), table) for table in ENTITIES
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, orders and products whose changes span partitions and may be out of order."""
    return find_multi_partition_keys(Dataset(spark, data_dir).bronze_tables(ENTITIES))
