"""Readers for corpus tables, and helpers for joining results back to their source rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from changelake.operators.skew import ensure_parallelism

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages table: ``page_id``, ``url`` and ``html``."""
    return ensure_parallelism(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id`` and ``text``) that must be excluded from the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_tokenizer(
    spark: SparkSession, filename: str, directory: str | None = None
) -> bytes:
    """Read a tokenizer file from any filesystem that Spark supports. ``directory`` defaults to ``$TOKENIZER_DIR``.

    The contents are passed to tasks, so executors don't need access to the file.
    """
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        directory or os.environ["TOKENIZER_DIR"], filename
    )
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def document_key() -> Column:
    """Build a composite join key that distinguishes documents with null or duplicate ids. Null fields compare equal."""
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep the rows whose ``key`` is (``left_semi``) or isn't (``left_anti``) in the single-column ``keys_df``."""
    key_alias = unique_column_name(df, "listed_key")
    return df.join(keys_df.toDF(key_alias), key == col(key_alias), how)
