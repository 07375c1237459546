"""Twelve data quality checks on the silver tables. Six expect zero violations; the rest are informational."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, lit

from changelake.lake import Lake
from changelake.operators.frames import union_all
from changelake.operators.skew import join_dimension
from changelake.plans.silver.models import (
    FULL_NAME,
    rebuild,
    row_counts,
    silver_customers,
    build_silver_tables,
)
from changelake.session import run_concurrently
from changelake.sinks.catalog import Schema
from changelake.sinks.stored import VersionedTable
from changelake.sources.dataset import Dataset
from changelake.tables import CATEGORIES, CUSTOMERS, LINKS, ORDERS, PRODUCTS, Table
from changelake.workspace import new_workspace

log = logging.getLogger(__name__)

Silver = Mapping[Table, DataFrame]


def duplicate_customer_ids(silver: Silver) -> DataFrame:
    return _find_duplicate_values(silver[CUSTOMERS], "customer_id")


def customer_columns(silver: Silver) -> DataFrame:
    """List the customer table's columns in order. CDC metadata such as ``_op`` must not be present."""
    customers = silver[CUSTOMERS]
    columns_df = customers.sparkSession.tvf.posexplode(lit(customers.columns))
    return columns_df.selectExpr("pos + 1 AS position", "col AS column_name")


def status_distribution(silver: Silver) -> DataFrame:
    counts = silver[ORDERS].groupBy("order_status").agg(F.count("*").alias("cnt"))
    return counts.orderBy(desc("cnt"), "order_status")


def history_of_order(silver: Silver, order_id: int = 1) -> DataFrame:
    history = silver[ORDERS].filter(col("order_id") == order_id)
    return history.select(
        "order_id", "order_status", "status_updated_at", "order_created_at"
    ).orderBy("status_updated_at", "order_status")


def null_foreign_keys(silver: Silver) -> DataFrame:
    return (
        silver[ORDERS]
        .filter("customer_id IS NULL OR product_item_id IS NULL")
        .selectExpr("count(*) AS bad_rows")
    )


def nonpositive_stock(silver: Silver) -> DataFrame:
    return (
        silver[PRODUCTS]
        .filter("current_stock <= 0")
        .select("item_id", "product_name", "current_stock")
    )


def price_stats(silver: Silver) -> DataFrame:
    """Compute price statistics. The mean uses integer cents, as ``avg`` would round to six decimals first."""
    sum_cents = "sum(CAST(unit_price * 100 AS decimal(20)))"
    count = "count(unit_price)"
    avg_cents = f"IF({sum_cents} < 0, -1, 1) * ((2 * abs({sum_cents}) + {count}) DIV nullif(2 * {count}, 0))"
    return silver[PRODUCTS].selectExpr(
        "min(unit_price) AS min_price",
        "max(unit_price) AS max_price",
        f"CAST({avg_cents} * 0.01 AS decimal(10,2)) AS avg_price",
        "count(*) AS total_products",
    )


def orphan_products(silver: Silver) -> DataFrame:
    return _find_orphan_links(silver, PRODUCTS)


def orphan_categories(silver: Silver) -> DataFrame:
    return _find_orphan_links(silver, CATEGORIES)


def duplicate_category_names(silver: Silver) -> DataFrame:
    return _find_duplicate_values(silver[CATEGORIES], "category_name")


def top_customers(silver: Silver, places: int = 5) -> DataFrame:
    """Return the top customers by order count, aggregating first so the guest customer doesn't skew the join."""
    counts = (
        silver[ORDERS]
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("order_count"))
    )
    customers = silver[CUSTOMERS].selectExpr("customer_id", FULL_NAME)
    return (
        customers.join(counts, "customer_id")
        .orderBy(desc("order_count"), "customer_id")
        .limit(places)
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("cnt")).filter("cnt > 1")


def _find_orphan_links(silver: Silver, parent: Table) -> DataFrame:
    join_key = parent.id_column
    return join_dimension(
        silver[LINKS].select(join_key),
        silver[parent].select(join_key),
        join_key,
        "left_anti",
    )


@dataclass(frozen=True)
class Check:
    """A data quality query on silver. ``violations`` is a SQL aggregate over its result that should be 0."""

    name: str
    findings: Callable[[Silver], DataFrame]
    violations: str | None = None


CHECKS = (
    Check("row_counts", row_counts),
    Check("duplicate_customer_ids", duplicate_customer_ids, "count(*)"),
    Check("op_column", customer_columns, "count_if(column_name = '_op')"),
    Check("status_distribution", status_distribution),
    Check("order_history", history_of_order),
    Check("null_foreign_keys", null_foreign_keys, "sum(bad_rows)"),
    Check("nonpositive_stock", nonpositive_stock),
    Check("price_stats", price_stats),
    Check("orphan_products", orphan_products, "count(*)"),
    Check("orphan_categories", orphan_categories, "count(*)"),
    Check("duplicate_category_names", duplicate_category_names, "count(*)"),
    Check("top_customers", top_customers),
)


@dataclass(frozen=True)
class CheckRun:
    """The stored output of each check that ran, and one pass/fail result per expectation."""

    findings: dict[str, DataFrame]
    verdicts: DataFrame


def run_checks(
    spark: SparkSession, silver: Silver, lake: Lake, checks: Sequence[Check] = CHECKS
) -> CheckRun:
    """Run ``checks`` and write their findings and pass/fail results as reports in ``lake``.

    A check that can't run, e.g. because its table is missing, doesn't stop the others. It is
    reported as failed, with a null ``observed`` value.
    """

    def try_run_check(check: Check) -> DataFrame | None:
        try:
            return VersionedTable(spark, lake.report(check.name)).replace(
                check.findings(silver)
            )
        except (PySparkException, Py4JJavaError, KeyError):
            log.exception("The check %s could not run", check.name)
            return None

    results = zip(checks, run_concurrently(spark, try_run_check, checks))
    findings = {check.name: df for check, df in results if df is not None}
    verdicts = _evaluate_expectations(spark, checks, findings)
    return CheckRun(
        findings, VersionedTable(spark, lake.report("verdicts")).replace(verdicts)
    )


def _evaluate_expectations(
    spark: SparkSession, checks: Sequence[Check], findings: Mapping[str, DataFrame]
) -> DataFrame:
    observations = []
    for check in checks:
        name_col = lit(check.name).alias("check_name")
        if check.name not in findings:
            observations.append(
                spark.range(1).select(
                    name_col, lit(None).cast("bigint").alias("observed")
                )
            )
        elif check.violations:
            observations.append(
                findings[check.name].select(
                    name_col, expr(check.violations).alias("observed")
                )
            )
    return union_all(observations).selectExpr(
        "check_name", "0L AS expected", "observed", "observed <=> 0 AS passed"
    )


def silver_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, run all checks on the stored tables, and return the pass/fail results."""
    lake = Lake(new_workspace(spark, "checks"))
    silver = rebuild(
        Dataset(spark, data_dir).bronze_tables(), Schema(spark, lake.silver_root)
    )
    return run_checks(spark, silver, lake).verdicts


def check_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the silver customer data files, e.g. after a faulty copy.

    Reads the stored table if ``data_dir`` is a lake that has one. Otherwise, publishes the table first.
    """
    silver_table = VersionedTable(spark, Lake(data_dir).silver(CUSTOMERS))
    return duplicate_customer_ids(
        {
            CUSTOMERS: (
                silver_table.read()
                if silver_table.exists()
                else silver_customers(spark, data_dir)
            )
        }
    )


def check_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that have ever had each status, most frequent first."""
    return status_distribution(build_silver_tables(spark, data_dir, ORDERS))


def check_order_history(
    spark: SparkSession, data_dir: str, order_id: int = 1
) -> DataFrame:
    """Return the status history of one order, earliest first."""
    return history_of_order(build_silver_tables(spark, data_dir, ORDERS), order_id)


def check_null_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver order rows with a null customer or product id."""
    return null_foreign_keys(build_silver_tables(spark, data_dir, ORDERS))


def check_nonpositive_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with zero or negative stock."""
    return nonpositive_stock(build_silver_tables(spark, data_dir, PRODUCTS))


def check_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and mean price of current products, and the product count."""
    return price_stats(build_silver_tables(spark, data_dir, PRODUCTS))


def check_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product id of each current link whose product doesn't exist."""
    return orphan_products(build_silver_tables(spark, data_dir, LINKS, PRODUCTS))


def check_orphan_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category id of each current link whose category doesn't exist."""
    return orphan_categories(build_silver_tables(spark, data_dir, LINKS, CATEGORIES))


def check_duplicate_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names used by more than one current category."""
    return duplicate_category_names(build_silver_tables(spark, data_dir, CATEGORIES))


def check_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five current customers with the most orders, breaking ties by lowest id."""
    return top_customers(build_silver_tables(spark, data_dir, CUSTOMERS, ORDERS))
