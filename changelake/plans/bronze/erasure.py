"""Erase PII from bronze and silver for customers deleted in the source database.

All change records and orders are retained with their PII columns set to null, so counts and sums are
unaffected. Deleted customers are identified from columns that are never redacted, so erasure is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from changelake import files
from changelake.operators.frames import union_tables
from changelake.operators.latest import newest
from changelake.plans.silver.models import rebuild
from changelake.session import configured, run_concurrently
from changelake.sinks.appends import PARTITIONED_WRITE_SETTINGS
from changelake.sinks.catalog import Schema
from changelake.sinks.stored import VersionedTable
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import scan_or_empty
from changelake.tables import CHANGE_FIELDS, CUSTOMERS, DELETE, ORDERS, Table
from changelake.workspace import materialize, new_workspace

PII_COLUMNS = {
    CUSTOMERS: ("first_name", "last_name", "email", "mobile", "city"),
    ORDERS: ("city", "street", "additional_info"),
}


def mark_erased(bronze: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Add an ``erased`` flag to the bronze customers and orders.

    The flag is true for all rows of customers whose latest change is a delete, and for all rows of any
    order that ever belonged to them. Only IDs are written to temporary storage.
    """
    customers = bronze[CUSTOMERS]
    orders = bronze[ORDERS]
    workspace = new_workspace(customers.sparkSession, "erased-ids")
    deleted_customers = newest(
        customers.filter("customer_id IS NOT NULL"), CUSTOMERS.key
    ).filter(col("_op") == DELETE)
    deleted_customers = materialize(
        deleted_customers.selectExpr("customer_id", "true AS is_gone"),
        f"{workspace}/customers",
    )
    affected_orders = (
        orders.filter("order_id IS NOT NULL")
        .join(deleted_customers, "customer_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    affected_orders = materialize(
        affected_orders.withColumn("was_theirs", lit(True)), f"{workspace}/orders"
    )
    return {
        CUSTOMERS: customers.join(deleted_customers, "customer_id", "left").selectExpr(
            *customers.columns, "coalesce(is_gone, false) AS erased"
        ),
        ORDERS: orders.join(deleted_customers, "customer_id", "left")
        .join(affected_orders, "order_id", "left")
        .selectExpr(*orders.columns, "coalesce(is_gone, was_theirs, false) AS erased"),
    }


def erase(
    sources: Mapping[Table, str],
    targets: Mapping[Table, VersionedTable],
    schema: Schema,
) -> list[str]:
    """Redact the bronze customers and orders at ``sources``, write them to ``targets`` and rebuild their silver tables.

    Old versions are removed only after all new ones are complete, so an interruption loses no data.
    Only versions written by this run are removed. Returns the directories from other runs that may
    still contain the erased PII; an operator must delete them to complete the erasure.
    """
    spark = schema.spark
    flagged_tables = mark_erased(_read_bronze_tables(spark, sources))
    _write_bronze_tables(
        {table: _redact_pii(df, table) for table, df in flagged_tables.items()}, targets
    )
    rebuild(
        _read_bronze_tables(
            spark, {table: target.location() for table, target in targets.items()}
        ),
        schema,
    )

    versioned_tables = [
        *targets.values(),
        *(schema.stored(table.silver_name) for table in targets),
    ]
    for versioned_table in versioned_tables:
        versioned_table.remove_own_old_versions()
    stale_paths = {
        *sources.values(),
        *(
            path
            for versioned_table in versioned_tables
            for path in versioned_table.superseded()
        ),
    }
    return sorted(path for path in stale_paths if files.exists(spark, path))


def _redact_pii(flagged_df: DataFrame, table: Table) -> DataFrame:
    redacted_columns = {
        column: when(~col("erased"), col(column)) for column in PII_COLUMNS[table]
    }
    return flagged_df.withColumns(redacted_columns).drop("erased")


def _read_bronze_tables(
    spark: SparkSession, paths: Mapping[Table, str]
) -> dict[Table, DataFrame]:
    return {
        table: scan_or_empty(spark, path, table.landed_schema)
        for table, path in paths.items()
    }


def _write_bronze_tables(
    bronze: Mapping[Table, DataFrame], targets: Mapping[Table, VersionedTable]
) -> dict[Table, str]:
    spark = bronze[CUSTOMERS].sparkSession
    with configured(spark, PARTITIONED_WRITE_SETTINGS):
        locations = run_concurrently(
            spark, lambda table: targets[table].replace_hourly(bronze[table]), bronze
        )
        return dict(zip(bronze, locations))


def deleted_customer_erasure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the bronze customers and orders, erase deleted customers' PII, and read back all rows."""
    location = location or new_workspace(spark, "erasure")
    targets = {
        table: VersionedTable(spark, f"{location}/bronze/{table.name}")
        for table in PII_COLUMNS
    }
    sources = _write_bronze_tables(
        Dataset(spark, data_dir).bronze_tables(list(targets)), targets
    )
    erase(sources, targets, Schema(spark, f"{location}/silver"))

    redacted_tables = mark_erased(
        _read_bronze_tables(
            spark, {table: target.location() for table, target in targets.items()}
        )
    )
    pii_columns = dict.fromkeys(
        column for columns in PII_COLUMNS.values() for column in columns
    )
    metadata_columns = [field.name for field in CHANGE_FIELDS]
    return union_tables(redacted_tables).select(
        "table_name", "row_id", "customer_id", "erased", *pii_columns, *metadata_columns
    )
