"""Bronze maintenance: compact small files, deduplicate redelivered rows and prune old history.

Both jobs write a new table version without modifying their input, so an interruption loses no data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import files
from changelake.operators.latest import get_current_records
from changelake.session import configured
from changelake.sinks.stored import VersionedTable
from changelake.sources.bronze import (
    read_bronze,
    read_bronze_with_metadata,
    scan_between,
)
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import scan
from changelake.tables import ORDERS, PRODUCTS, Table
from changelake.workspace import new_workspace

DEFAULT_FILE_BYTES = 128 * 2**20


def deduplicate_bronze(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``_ingested_at``, keeping the latest row for consistency with silver."""
    dedup_columns = [column for column in bronze_df.columns if column != "_ingested_at"]
    return (
        bronze_df.groupBy(*dedup_columns)
        .agg(F.max("_ingested_at").alias("_ingested_at"))
        .select(*bronze_df.columns)
    )


def compact(
    source: str,
    table: Table,
    target: VersionedTable,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> str:
    """Deduplicate and compact the bronze table at ``source``, and return its new location.

    Each hourly partition is written as one or more files of up to roughly ``file_bytes``.
    """
    spark = target.spark
    bronze_df = scan(spark, source, table.landed_schema)
    rows_per_file = max(
        1, file_bytes * bronze_df.count() // max(1, files.size_of(spark, source))
    )
    with configured(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
    ):
        return target.replace_hourly(
            deduplicate_bronze(bronze_df), maxRecordsPerFile=rows_per_file
        )


def prune(source: str, table: Table, target: VersionedTable, cutoff: datetime) -> str:
    """Rewrite the bronze table at ``source``, reducing history before ``cutoff`` to one row per non-deleted key.

    Point-in-time state at and after the cutoff is preserved. Returns the new location.
    """
    history_df = scan_between(target.spark, source, table.landed_schema, None, cutoff)
    recent_df = scan_between(target.spark, source, table.landed_schema, cutoff, None)
    return target.replace_hourly(
        get_current_records(history_df, table.key).unionByName(recent_df.distinct())
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the bronze orders and return the rewritten rows with their hourly partition directories."""
    target = VersionedTable(spark, new_workspace(spark, "compacted"))
    location = compact(
        Dataset(spark, data_dir).bronze_path(ORDERS), ORDERS, target, file_bytes
    )
    return read_bronze_with_metadata(spark, location, ORDERS).select(
        *ORDERS.bronze_columns, "folder"
    )


def bronze_retention_prune(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 12, 23)
) -> DataFrame:
    """Prune bronze product history before ``cutoff`` and return the retained rows."""
    target = VersionedTable(spark, new_workspace(spark, "pruned"))
    location = prune(
        Dataset(spark, data_dir).bronze_path(PRODUCTS), PRODUCTS, target, cutoff
    )
    return read_bronze(spark, location, PRODUCTS)
