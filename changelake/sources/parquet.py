"""Read Parquet with an explicit schema from a file or recursively from a directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changelake import files

# Approximate micro-batch size when a stream processes a backlog of files.
DEFAULT_BATCH_BYTES = 64 * 2**30


class SourceUnavailable(Exception):
    """Raised when a source doesn't exist yet or is temporarily unreadable."""


def scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return scan_all(spark, [path], schema)


def scan_all(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Like :func:`scan`, but read any number of files and directories."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def scan_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like :func:`scan`, but return an empty DataFrame if ``path`` hasn't been written yet."""
    return (
        scan(spark, path, schema)
        if files.exists(spark, path)
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).filter("false")


def scan_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over existing and new files at ``path``."""
    if not files.exists(spark, path):
        raise SourceUnavailable(path)
    limits = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limits)
        .parquet(path)
    )
