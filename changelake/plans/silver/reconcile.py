"""Reconcile the lake against a full extract of a source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from changelake.functions.times import timestamp_literal
from changelake.operators.frames import differing_columns
from changelake.operators.latest import get_current_records
from changelake.sources.dataset import EXTRACT_TIME, Dataset
from changelake.tables import CUSTOMERS, DELETE, ORDERS, PRODUCTS, Table
from changelake.workspace import materialize, new_workspace


def reconcile(
    extract_df: DataFrame,
    bronze: DataFrame,
    table: Table,
    taken_at: datetime,
    scratch_path: str,
) -> DataFrame:
    """Return the keys whose rows differ between an extract and the lake as of ``taken_at``.

    ``finding`` is 'missing_in_lake', 'missing_in_source' or 'different'. ``arrived_later`` is true
    if a late-arriving change resolves the mismatch, and false if that change was lost or corrupted.
    The mismatches are first materialized to ``scratch_path`` so that Spark knows their size and,
    if they are small, can join them to the later changes without a shuffle.
    """
    key = table.id_column
    ingested_before_extract = col("_ingested_at") < timestamp_literal(taken_at)
    lake_df = get_current_records(
        bronze.filter(ingested_before_extract & isnotnull(key)), [key]
    )
    mismatches_df = materialize(disagreements(extract_df, lake_df, table), scratch_path)

    after_image = when(col("_op") != DELETE, struct(*table.columns))
    resolved_df = (
        bronze.filter(~ingested_before_extract)
        .join(mismatches_df, key)
        .filter(after_image.eqNullSafe(col("source")))
        .select(key, lit(True).alias("is_settled"))
        .distinct()
    )
    return mismatches_df.join(resolved_df, key, "left").select(
        key,
        "finding",
        "differing_columns",
        isnotnull("is_settled").alias("arrived_later"),
    )


def disagreements(extract_df: DataFrame, lake_df: DataFrame, table: Table) -> DataFrame:
    """Return the keys whose rows differ between two snapshots of ``table``, with the ``source`` row, if any."""
    key = table.id_column
    row_struct = struct(*table.columns)
    finding = (
        when(isnull("lake"), "missing_in_lake")
        .when(isnull("source"), "missing_in_source")
        .otherwise("different")
    )
    mismatched_columns = when(
        finding == "different", differing_columns("source", "lake", table.columns)
    )
    return (
        extract_df.select(key, row_struct.alias("source"))
        .join(lake_df.select(key, row_struct.alias("lake")), key, "full")
        .filter("NOT (source <=> lake)")
        .select(
            key,
            finding.alias("finding"),
            mismatched_columns.alias("differing_columns"),
            "source",
        )
    )


def _reconcile_dataset(dataset: Dataset, table: Table, taken_at: datetime) -> DataFrame:
    scratch_path = new_workspace(dataset.spark, "disagreements")
    return reconcile(
        dataset.extract(table), dataset.bronze(table), table, taken_at, scratch_path
    )


def source_reconcile_orders(
    spark: SparkSession, data_dir: str, taken_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return order mismatches between the source extract and the lake, flagging those resolved later."""
    return _reconcile_dataset(Dataset(spark, data_dir), ORDERS, taken_at)


def source_reconcile_customers(
    spark: SparkSession, data_dir: str, taken_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return customer mismatches between the source extract and the lake, flagging those resolved later."""
    return _reconcile_dataset(Dataset(spark, data_dir), CUSTOMERS, taken_at)


def source_reconcile_products(
    spark: SparkSession, data_dir: str, taken_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return product mismatches between the source extract and the lake, flagging those resolved later."""
    return _reconcile_dataset(Dataset(spark, data_dir), PRODUCTS, taken_at)
