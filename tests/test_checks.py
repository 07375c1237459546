"""Tests for the data quality checks and the orders quarantine."""

from decimal import Decimal

from changelake.plans.quality import checks, rules
from changelake.plans.silver.models import build_silver_tables
from changelake.sinks.stored import VersionedTable
from changelake.tables import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS, TABLES
from tests.comparing import assert_same_rows


def test_check_failures_and_errors_do_not_affect_other_checks(spark, awkward, lake):
    silver = build_silver_tables(spark, awkward, *TABLES)
    customers = silver[CUSTOMERS]
    silver[CUSTOMERS] = customers.union(customers).selectExpr("*", "'c' AS _op")
    del silver[CATEGORIES]

    check_run = checks.run_checks(spark, silver, lake)
    results = {
        row.check_name: (row.observed, row.passed)
        for row in check_run.verdicts.collect()
    }
    assert results["duplicate_customer_ids"] == (customers.count(), False)
    assert results["op_column"] == (1, False)
    assert (
        results["orphan_categories"]
        == results["duplicate_category_names"]
        == (None, False)
    )
    assert len(check_run.findings) == len(checks.CHECKS) - 2
    assert_same_rows(
        VersionedTable(spark, lake.report("op_column")).read(),
        enumerate(silver[CUSTOMERS].columns, 1),
    )


def test_detects_duplicate_customer_ids_in_stored_silver_table(spark, lake):
    VersionedTable(spark, lake.silver(CUSTOMERS)).replace(
        spark.range(3).selectExpr("id % 2 AS customer_id")
    )
    assert_same_rows(checks.check_duplicate_customer_ids(spark, lake.root), [(0, 2)])


def test_reports_follow_their_declared_sort_order(spark, sample):
    status_counts = [
        row.cnt for row in checks.check_status_distribution(spark, sample).collect()
    ]
    order_counts = [
        row.order_count for row in checks.check_top_customers(spark, sample).collect()
    ]
    timestamps = [
        row.status_updated_at
        for row in checks.check_order_history(spark, sample).collect()
    ]
    assert (status_counts, order_counts) == (
        sorted(status_counts, reverse=True),
        sorted(order_counts, reverse=True),
    )
    assert timestamps == sorted(timestamps)


def test_average_price_avoids_double_rounding(spark):
    # The mean is 0.0049999...; double rounding would give 0.005000 and then 0.01.
    products = spark.range(200_001).selectExpr(
        "CAST(id % 2 / 100 AS decimal(10,2)) AS unit_price"
    )
    assert checks.price_stats({PRODUCTS: products}).first().avg_price == Decimal("0.00")


def test_union_of_clean_and_quarantined_orders_equals_full_history(spark, awkward):
    rules.orders_quarantine(spark, awkward)
    combined_df = spark.table("silver.clean_orders").union(
        spark.table("silver.quarantined_orders").drop("broken_rules")
    )
    assert_same_rows(combined_df, build_silver_tables(spark, awkward, ORDERS)[ORDERS])
