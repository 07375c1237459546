"""Convert full snapshots of source tables into CDC messages.

The initial snapshot of a table bootstraps its change feed. Subsequent changes are derived by
diffing consecutive snapshots.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    to_json,
    when,
)

from changelake import files
from changelake.functions.times import to_epoch_micros
from changelake.operators.frames import union_all
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics, Topics
from changelake.tables import CHANGE_TOPICS, CUSTOMERS, ENTITIES, TIMESTAMP_TYPE, Table
from changelake.workspace import materialize, new_workspace


def snapshot_to_changes(snapshot_df: DataFrame, table: Table) -> DataFrame:
    """Convert each row to a change record with its key, op 'r', a null ``before`` and the row as ``after``."""
    null_image = lit(None).cast(f"struct<{table.row_schema}>")
    return snapshot_df.select(
        *table.key,
        lit("r").alias("op"),
        null_image.alias("before"),
        struct(*table.columns).alias("after"),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Return the inserts ('c'), updates ('u') and deletes ('d') between two snapshots."""
    row_image = struct(*table.columns)
    op_expr = "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op"
    return (
        old_df.select(*table.key, row_image.alias("before"))
        .join(
            new_df.select(*table.key, row_image.alias("after")), list(table.key), "full"
        )
        .filter("NOT (before <=> after)")
        .selectExpr(*table.key, op_expr, "before", "after")
    )


def encode_messages(changes_df: DataFrame, table: Table) -> DataFrame:
    """Serialize changes losslessly as JSON messages for the topic of ``table``."""
    key = struct(*[col(column).alias(column.upper()) for column in table.key])
    envelope = struct(
        "op", _encode_row_image("before", table), _encode_row_image("after", table)
    )
    return changes_df.select(
        lit(table.topic).alias("topic"),
        to_json(key).cast("binary").alias("msg_key"),
        to_json(envelope, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def publish_snapshots(
    spark: SparkSession,
    snapshots: Mapping[Table, DataFrame],
    topics: Topics,
    marker_dir: str,
) -> None:
    """Publish the snapshots that have no completion marker in ``marker_dir``, then write their markers.

    An interrupted snapshot is republished in full. Silver deduplicates it like any redelivered change.
    """
    pending_tables = [
        table
        for table in snapshots
        if not files.exists(spark, f"{marker_dir}/{table.name}")
    ]
    if not pending_tables:
        return
    topics.publish(
        union_all(
            encode_messages(snapshot_to_changes(snapshots[table], table), table)
            for table in pending_tables
        )
    )
    for table in pending_tables:
        files.touch(spark, f"{marker_dir}/{table.name}")


def _encode_row_image(image: str, table: Table) -> Column:
    """Encode a row image in the source format: uppercase field names and timestamps as epoch microseconds."""
    encoded_fields = []
    for field in table.fields:
        field_path = f"{image}.{field.name}"
        encoded_fields.append(
            (
                to_epoch_micros(field_path)
                if field.type == TIMESTAMP_TYPE
                else col(field_path)
            ).alias(field.name.upper())
        )
    return when(isnotnull(image), struct(*encoded_fields)).alias(image)


def initial_snapshot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the initial customer, order and product snapshots, and return the published envelopes."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "snapshot")
    topics = FileTopics(f"{workspace}/topics")
    publish_snapshots(
        spark,
        {table: dataset.extract(table) for table in ENTITIES},
        topics,
        f"{workspace}/finished",
    )
    key = col("msg_key").cast("string")
    envelope = col("msg_value").cast("string")
    return topics.read(spark, CHANGE_TOPICS).select(
        "topic",
        regexp_extract(key, r"-?\d+", 0).cast("bigint").alias("row_id"),
        regexp_extract(envelope, r'"op":"(\w)"', 1).alias("op"),
        envelope.alias("envelope"),
    )


def snapshot_diff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes between two customer snapshots, and return their before and after images."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "snapshot-diff")
    changes_df = diff_snapshots(
        dataset.extract(CUSTOMERS, prior=True), dataset.extract(CUSTOMERS), CUSTOMERS
    )
    changes_df = materialize(changes_df, f"{workspace}/changes")
    FileTopics(f"{workspace}/topics").publish(encode_messages(changes_df, CUSTOMERS))
    non_key_columns = [
        column for column in CUSTOMERS.columns if column not in CUSTOMERS.key
    ]
    image_exprs = [
        f"{image}.{column} AS {image}_{column}"
        for image in ("before", "after")
        for column in non_key_columns
    ]
    return changes_df.selectExpr(*CUSTOMERS.key, "op", *image_exprs)
