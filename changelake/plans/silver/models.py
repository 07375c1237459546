"""Build and publish the five silver tables.

Customers, products, categories and links mirror the source: the latest change per key wins,
and a delete removes the key. Orders are modeled as a status history instead: deletes are
ignored, and each order keeps one row for every status it has had.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from changelake.functions.fields import IMAGE_TYPE, read_field
from changelake.operators.frames import union_all
from changelake.operators.latest import get_current_records, exclude_deletes, newest
from changelake.operators.skew import repartition_unless_skewed
from changelake.session import run_concurrently
from changelake.sinks.catalog import Schema
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import empty_dataframe
from changelake.tables import (
    CATEGORIES,
    CUSTOMERS,
    LINKS,
    ORDERS,
    PRODUCTS,
    TEXT_TYPE,
    Field,
    Table,
)
from changelake.workspace import new_workspace

STATUS_KEY = ("order_id", "order_status")
COMMON_KEY_SCHEMA = (
    "tbl string, row_id bigint, link_category_id bigint, order_status string"
)

# SQL expression for a customer's full name. Null if either part is null.
FULL_NAME = "concat(first_name, ' ', last_name) AS full_name"


def select_state_columns(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Project bronze rows onto the current-state columns, followed by ``extra_columns``."""
    aliases = {"quantity": "current_stock"}
    columns = [f"{column} AS {aliases.get(column, column)}" for column in table.columns]
    return df.selectExpr(*columns, "_ingested_at AS last_seen_at", *extra_columns)


def build_current_state(bronze: DataFrame, table: Table) -> DataFrame:
    """Return the current state of ``table`` after applying all changes in ``bronze``."""
    return select_state_columns(get_current_records(bronze, table.key), table)


def get_latest_status_changes(bronze_orders: DataFrame) -> DataFrame:
    """Return the latest bronze row per order and status, excluding deletes."""
    return newest(exclude_deletes(bronze_orders), STATUS_KEY)


def with_order_created_at(status_changes: DataFrame) -> DataFrame:
    """Add each order's earliest ``created_at`` to its few rows from :func:`get_latest_status_changes`."""
    return status_changes.withColumn(
        "order_created_at", F.min("created_at").over(Window.partitionBy("order_id"))
    )


def select_history_columns(status_changes: DataFrame, *extra_columns: str) -> DataFrame:
    return status_changes.selectExpr(
        *ORDERS.columns,
        "_ingested_at AS status_updated_at",
        "order_created_at",
        *extra_columns,
    )


def order_history(bronze_orders: DataFrame) -> DataFrame:
    """Return one row per order and status, with the latest ingestion time of that status."""
    return select_history_columns(
        with_order_created_at(get_latest_status_changes(bronze_orders))
    )


def silver_key(table: Table) -> tuple[str, ...]:
    return STATUS_KEY if table is ORDERS else table.key


def get_effective_changes(bronze: DataFrame, table: Table) -> DataFrame:
    """Return the bronze rows that make up the silver table for ``table``, keeping all columns."""
    return (
        with_order_created_at(get_latest_status_changes(bronze))
        if table is ORDERS
        else get_current_records(bronze, table.key)
    )


def select_silver_columns(
    changes: DataFrame, table: Table, added_columns: Sequence[str] = ()
) -> DataFrame:
    """Project the output of :func:`get_effective_changes` onto the silver columns.

    ``added_columns`` are extracted as text from the undeclared fields in ``_extra``.
    """
    if added_columns:
        extra_json = (
            col("_extra") if "_extra" in changes.columns else lit(None).cast("string")
        )
        changes = changes.withColumn("_undeclared", from_json(extra_json, IMAGE_TYPE))
        changes = changes.withColumns(
            {
                name: read_field("_undeclared", Field(name, TEXT_TYPE))
                for name in added_columns
            }
        )
    quoted_columns = [f"`{name}`" for name in added_columns]
    return (
        select_history_columns(changes, *quoted_columns)
        if table is ORDERS
        else select_state_columns(changes, table, *quoted_columns)
    )


def get_added_columns(schema: Schema, table: Table) -> list[str]:
    """Return the columns of the stored silver table that are not in its declared schema."""
    stored_table = schema.stored(table.silver_name)
    if not stored_table.exists():
        return []
    declared_columns = build_silver(
        empty_dataframe(schema.spark, table.bronze_schema), table
    ).columns
    return [
        name for name in stored_table.read().columns if name not in declared_columns
    ]


def build_silver(bronze: DataFrame, table: Table) -> DataFrame:
    """Build the silver table for ``table`` from its bronze changes."""
    return select_silver_columns(get_effective_changes(bronze, table), table)


def publish_silver(
    bronze: DataFrame,
    table: Table,
    schema: Schema,
    new_columns: Sequence[str] = (),
    watch: Callable[[DataFrame], DataFrame] = lambda changes: changes,
) -> DataFrame:
    """Replace the silver table for ``table`` in ``schema`` and return the stored result.

    Previously added columns are preserved and ``new_columns`` are appended. ``watch`` is a hook for
    observing the output of :func:`get_effective_changes` during the write.
    """
    if table is ORDERS:
        bronze = repartition_unless_skewed(bronze, "order_id")
    added_columns = list(
        dict.fromkeys([*get_added_columns(schema, table), *new_columns])
    )
    return schema.publish(
        table.silver_name,
        select_silver_columns(
            watch(get_effective_changes(bronze, table)), table, added_columns
        ),
    )


def rebuild(
    bronze: Mapping[Table, DataFrame], schema: Schema
) -> dict[Table, DataFrame]:
    """Rebuild the silver table for each given bronze table and return the stored tables."""
    published_dfs = run_concurrently(
        schema.spark, lambda table: publish_silver(bronze[table], table, schema), bronze
    )
    return dict(zip(bronze, published_dfs))


def select_common_keys(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Project a silver table's name and key onto ``COMMON_KEY_SCHEMA``, followed by ``extra_columns``."""
    return df.selectExpr(
        f"'{table.silver_name}' AS tbl",
        f"{table.id_column} AS row_id",
        f"bigint({'category_id' if table is LINKS else 'NULL'}) AS link_category_id",
        f"string({'order_status' if table is ORDERS else 'NULL'}) AS order_status",
        *extra_columns,
    )


def row_counts(silver: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the name and row count of each silver table."""
    counts = (
        df.selectExpr(f"'{table.silver_name}' AS tbl", "count(*) AS cnt")
        for table, df in silver.items()
    )
    return union_all(counts).orderBy("tbl")


def build_silver_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Build a dataset's silver ``tables`` without materializing them, so a query reads only what it needs."""
    bronze = Dataset(spark, data_dir).bronze_tables(tables)
    return {table: build_silver(df, table) for table, df in bronze.items()}


def build_current_states(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Build the current state of ``tables`` without materializing it. Orders also get one row per key."""
    dataset = Dataset(spark, data_dir)
    return [build_current_state(dataset.bronze(table), table) for table in tables]


def _rebuild_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return publish_silver(
        Dataset(spark, data_dir).bronze(table),
        table,
        Schema(spark, new_workspace(spark, "silver")),
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current customers as ``silver.stg_customers``."""
    return _rebuild_table(spark, data_dir, CUSTOMERS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the status history of all orders, including deleted ones, as ``silver.stg_orders``."""
    return _rebuild_table(spark, data_dir, ORDERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current products as ``silver.stg_products``."""
    return _rebuild_table(spark, data_dir, PRODUCTS)


def silver_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current categories as ``silver.stg_product_categories``."""
    return _rebuild_table(spark, data_dir, CATEGORIES)


def silver_products_x_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current product-category links as ``silver.stg_products_x_category``."""
    return _rebuild_table(spark, data_dir, LINKS)


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five silver tables and return their row counts."""
    schema = Schema(spark, new_workspace(spark, "silver"))
    return row_counts(rebuild(Dataset(spark, data_dir).bronze_tables(), schema))


def orders_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver.current_orders``: one row per order that still exists in the source."""
    orders = build_current_state(Dataset(spark, data_dir).bronze(ORDERS), ORDERS)
    return Schema(spark, new_workspace(spark, "silver")).publish(
        "current_orders", orders
    )
