"""Ingest CDC messages as typed rows into bronze tables partitioned by hour."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from changelake.lake import Lake
from changelake.operators.frames import union_tables, union_all
from changelake.operators.routing import bronze_rows, dead_letters, route
from changelake.session import configured, run_concurrently
from changelake.sinks.appends import PARTITIONED_WRITE_SETTINGS, append_bronze
from changelake.sources.bronze import read_bronze_with_metadata
from changelake.sources.dataset import Dataset
from changelake.sources.topics import Topics
from changelake.tables import (
    CATEGORIES,
    CUSTOMERS,
    LINKS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Table,
)
from changelake.workspace import cached, new_workspace

log = logging.getLogger(__name__)


def write_to_bronze(
    routed_df: DataFrame,
    lake: Lake,
    rejects: Topics | None,
    skip_existing: bool = True,
    late: bool = False,
) -> None:
    """Append accepted messages to their bronze tables and forward rejected ones to ``rejects``, if given.

    Messages are decoded once for all outputs, and empty outputs are skipped. With ``skip_existing``,
    messages written by a previous attempt are not written again. Set ``late`` for rows that may fall
    behind the watermark of incremental jobs, so that their hourly partitions are recorded for reprocessing.
    """
    spark = routed_df.sparkSession
    with cached(routed_df), configured(spark, PARTITIONED_WRITE_SETTINGS):
        counts = dict(
            routed_df.groupBy(expr("IF(_op IS NULL, 'rejects', table_name)"))
            .count()
            .collect()
        )
        writes = [
            partial(
                append_bronze,
                bronze_rows(routed_df, table),
                lake.bronze(table),
                late=late,
            )
            for table in TABLES
            if table.name in counts
        ]
        if rejects and "rejects" in counts:
            writes.append(partial(rejects.forward, dead_letters(routed_df)))
        run_concurrently(spark, lambda write: write(skip_existing), writes)
    log.info("Messages by destination: %s", counts)


def read_bronze_union(
    spark: SparkSession, lake: Lake, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Read the given bronze ``tables`` from ``lake`` and union them."""
    dfs = run_concurrently(
        spark,
        lambda table: read_bronze_with_metadata(spark, lake.bronze(table), table),
        tables,
    )
    return union_tables(dict(zip(tables, dfs)))


def read_full_bronze(
    spark: SparkSession,
    lake: Lake,
    historical_bronze: Mapping[Table, DataFrame] | None = None,
) -> dict[Table, DataFrame]:
    """Read each bronze table from ``lake``, unioned with any historical rows ingested outside the lake."""
    bronze = {
        table: read_bronze_with_metadata(spark, lake.bronze(table), table)
        for table in TABLES
    }
    return bronze | {
        table: union_all([bronze[table], df])
        for table, df in (historical_bronze or {}).items()
    }


def _load_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    path = Lake(new_workspace(spark, "bronze")).bronze(table)
    routed_df = route(dataset.messages(table.topic), dataset.registry(), [table])
    append_bronze(bronze_rows(routed_df, table), path)
    return read_bronze_with_metadata(spark, path, table).select(*table.bronze_columns)


def bronze_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted order messages into bronze and read them back."""
    return _load_table(spark, data_dir, ORDERS)


def bronze_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted customer messages into bronze and read them back."""
    return _load_table(spark, data_dir, CUSTOMERS)


def bronze_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted product messages into bronze and read them back."""
    return _load_table(spark, data_dir, PRODUCTS)


def bronze_load_category_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load accepted category and link messages into bronze and read back the union of both tables."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "bronze"))
    tables = (CATEGORIES, LINKS)
    write_to_bronze(
        route(
            dataset.messages(CATEGORIES.topic, LINKS.topic), dataset.registry(), tables
        ),
        lake,
        rejects=None,
    )
    return read_bronze_union(spark, lake, tables).select(
        "table_name", "item_id", *CATEGORIES.bronze_columns
    )
