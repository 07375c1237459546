"""Idempotent appends to partitioned tables: retrying a write creates no duplicates."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from changelake import files
from changelake.functions.times import hourly_partition_columns
from changelake.operators.frames import join_null_safe
from changelake.session import configured, run_concurrently
from changelake.sinks.late_hours import LatePartitionTracker
from changelake.workspace import cached

# Rebalancing writes one file per partition, or several of the advisory size for a large one. The low
# minimum partition size spreads a write of many small files over all cores. A task that writes only
# a few partitions uses concurrent writers instead of sorting its rows.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def append_partitioned(
    rows: DataFrame,
    path: str,
    partition_columns: Mapping[str, Column],
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Append ``rows`` to ``path``, partitioned by the ``partition_columns`` expressions."""
    # A unique attempt ID prevents this write from committing task files left by a crashed one.
    options["mapreduce.job.application.attempt.id"] = secrets.randbelow(2**31)
    with configured(rows.sparkSession, PARTITIONED_WRITE_SETTINGS):
        rebalanced_df = rows.withColumns(dict(partition_columns)).hint(
            "rebalance", *partition_columns
        )
        rebalanced_df.write.mode("append").partitionBy(*partition_columns).options(
            **options
        ).format(file_format).save(path)


def append_idempotent(
    rows: DataFrame,
    path: str,
    partition_columns: Mapping[str, Column],
    dedup_keys: Sequence[str],
    resumed: bool = True,
    file_format: str = "parquet",
    **options: object,
) -> None:
    """Append the ``rows`` whose ``dedup_keys`` values are not already in their target partition.

    Only the target partitions are read. Pass ``resumed=False`` to skip the duplicate check when
    these rows cannot have been written before.
    """
    spark = rows.sparkSession
    if not (resumed and files.exists(spark, path)):
        append_partitioned(rows, path, partition_columns, file_format, **options)
        return
    with cached(rows):
        partition_suffix = concat(
            *[
                part
                for name, value in partition_columns.items()
                for part in (lit(f"/{name}="), value)
            ]
        )
        target_paths = [
            path + suffix
            for (suffix,) in rows.select(partition_suffix).distinct().collect()
        ]
        existing_paths = list(
            compress(
                target_paths,
                run_concurrently(
                    spark, lambda target: files.exists(spark, target), target_paths
                ),
            )
        )
        new_df = rows
        if existing_paths:
            incoming_keys = rows.select(*dedup_keys)
            existing_keys = (
                spark.read.schema(incoming_keys.schema)
                .option("recursiveFileLookup", True)
                .load(existing_paths, file_format)
            )
            # Semi join first so a small batch can be broadcast. An anti join alone would shuffle large partitions.
            duplicate_keys = join_null_safe(
                existing_keys, incoming_keys, dedup_keys, "left_semi"
            )
            new_df = join_null_safe(rows, duplicate_keys, dedup_keys, "left_anti")
        append_partitioned(new_df, path, partition_columns, file_format, **options)


def append_bronze(
    rows: DataFrame, path: str, resumed: bool = True, late: bool = False
) -> None:
    """Append bronze rows to ``year=/month=/day=/hour=`` ingestion partitions, skipping messages already written."""
    append_idempotent(
        rows,
        path,
        hourly_partition_columns("_ingested_at"),
        ("_topic", "_partition", "_offset"),
        resumed,
    )
    if late:
        LatePartitionTracker(rows.sparkSession, path).note(rows)
