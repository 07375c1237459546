"""Read bronze tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from changelake import files
from changelake.functions.times import to_naive_utc, timestamp_literal
from changelake.sources.parquet import empty_dataframe, scan, scan_all, scan_or_empty
from changelake.tables import TABLES, Table

_PARTITION_COLUMNS = ("year", "month", "day", "hour")


def read_bronze(
    spark: SparkSession,
    path: str,
    table: Table,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read the bronze rows at ``path``, optionally only those ingested in ``[since, before)``."""
    return scan_between(spark, path, table.bronze_schema, since, before)


def scan_between(
    spark: SparkSession,
    path: str,
    schema: str,
    since: datetime | None,
    before: datetime | None,
) -> DataFrame:
    """Scan an ingestion time range. Partitions outside it are pruned without listing their files."""
    start, end = (
        timestamp and to_naive_utc(timestamp) for timestamp in (since, before)
    )
    return filter_by_ingestion_time(
        scan_all(spark, list(_prune_partition_paths(spark, path, start, end)), schema),
        since,
        before,
    )


def read_hourly_partitions(
    spark: SparkSession, path: str, table: Table, hours: Iterable[datetime]
) -> DataFrame:
    """Read the bronze rows in the given hourly partitions under ``path``."""
    return scan_all(
        spark,
        [f"{path}/{_format_partition_path(hour)}" for hour in hours],
        table.bronze_schema,
    )


def filter_by_ingestion_time(
    df: DataFrame, since: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter bronze rows to the half-open ingestion time range ``[since, before)``."""
    if since is not None:
        df = df.filter(col("_ingested_at") >= timestamp_literal(since))
    if before is not None:
        df = df.filter(col("_ingested_at") < timestamp_literal(before))
    return df


def read_all_bronze(
    spark: SparkSession, root: str, tables: Sequence[Table] = TABLES
) -> dict[Table, DataFrame]:
    """Read the bronze tables under ``root``. A table with no data yet is returned as an empty DataFrame."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no bronze folder at {root}")
    return {
        table: scan_or_empty(spark, f"{root}/{table.name}", table.landed_schema)
        for table in tables
    }


def read_bronze_with_metadata(
    spark: SparkSession, path: str, table: Table
) -> DataFrame:
    """Read the bronze rows at ``path``, if any, with ``_topic``, ``_extra`` and the partition path as ``folder``."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, f"{table.landed_schema}, folder string")
    return scan(spark, path, table.landed_schema).withColumn(
        "folder", _hourly_partition_column()
    )


def _prune_partition_paths(
    spark: SparkSession,
    path: str,
    start: datetime | None,
    end: datetime | None,
    partition_columns: Sequence[str] = _PARTITION_COLUMNS,
) -> Iterator[str]:
    """Yield paths under ``path``, skipping partitions outside the time range. Only boundary partitions are listed."""
    if not (
        partition_columns
        and (start or end)
        and files.glob_exists(spark, f"{path}/{partition_columns[0]}=*")
    ):
        yield path
        return
    low, high = (
        timestamp and getattr(timestamp, partition_columns[0])
        for timestamp in (start, end)
    )
    for name in files.list_dir(spark, path):
        if partition_match := re.fullmatch(rf"{partition_columns[0]}=(\d+)", name):
            partition_value = int(partition_match[1])
            if (low is None or partition_value >= low) and (
                high is None or partition_value <= high
            ):
                child_bounds = start if partition_value == low else None, (
                    end if partition_value == high else None
                )
                yield from _prune_partition_paths(
                    spark, f"{path}/{name}", *child_bounds, partition_columns[1:]
                )
        elif not name.startswith(("_", ".")):
            yield f"{path}/{name}"


def _hourly_partition_column() -> Column:
    return regexp_extract(
        "_metadata.file_path", r"/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/", 1
    )


def _format_partition_path(timestamp: datetime) -> str:
    timestamp = to_naive_utc(timestamp)
    return f"year={timestamp.year:04d}/{timestamp:month=%m/day=%d/hour=%H}"
