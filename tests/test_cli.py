"""End-to-end tests for the CLI commands. The shop data and malformed messages are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from changelake import cli
from changelake.plans.silver.merges import IncrementalOrders
from changelake.sources.dataset import Dataset
from changelake.tables import CUSTOMERS, LINKS, ORDERS, TEXT_TYPE, Field, Table
from tests.building import (
    NOON,
    REGISTRY,
    append_parquet_file,
    avro_value,
    change,
    envelope_schema,
    json_value,
    message,
)
from tests.comparing import assert_same_rows

CUSTOMER = {"customer_id": 1, "first_name": "Ann", "last_name": "Lee"}
PRODUCT = {"item_id": 2, "product_name": "Lamp", "unit_price": Decimal("9.50")}
ORDER = {
    "order_id": 3,
    "customer_id": 1,
    "product_item_id": 2,
    "ordered_quantity": 4,
    "order_status": "PENDING",
}


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    """Provide a helper that runs a CLI command with the test lake and Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(*args, status=0, on_lake=True):
        assert (
            cli.main([*map(str, args), *(["--lake", lake.root] if on_lake else [])])
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def schemas(spark, empty):
    return "--registry", Dataset(spark, empty).registry_path


def test_pipeline_runs_from_topics_to_silver_quality_checks(
    spark, run, schemas, lake, tmp_path
):
    source_dir = tmp_path / "inbox"
    messages = [
        message(avro_value(CUSTOMERS, "c", None, CUSTOMER), 0, CUSTOMERS.topic),
        message(json_value(ORDERS, "c", None, ORDER), 0),
        message(
            json_value(LINKS, "c", None, {"item_id": 2, "category_id": 5}) + b"?",
            0,
            LINKS.topic,
        ),
    ]
    source_args = (
        "--source",
        append_parquet_file(source_dir, "cdc_messages", messages),
        *schemas,
    )
    extract_path = append_parquet_file(
        tmp_path / "extract", "source_products", [PRODUCT]
    )
    run(
        "capture",
        "--source",
        source_dir,
        "--table",
        "products",
        "--extract",
        extract_path,
    )

    totals = run("refresh", *source_args, "--schema", " shop ")
    assert sorted(run("refresh", *source_args, "--schema", "shop").split()) == sorted(
        totals.split()
    )
    assert_same_rows(
        spark.table("shop.stg_products")["item_id", "unit_price"],
        [(2, Decimal("9.50"))],
    )
    assert (
        len(list(Path(lake.archive_root, "products_x_category").rglob("*.json"))) == 1
    )
    assert "|1|AnnLee|1|" in run("check")

    assert "|repaired|trailing_text|1|" in run("repair", *schemas)
    run("replay", *schemas, "--dead-letters", lake.repaired)
    run("silver", "--only", "products_x_category", "--schema", "shop")
    assert "|orphan_categories|0|1|false|" in run("check", status=1)


def test_topic_streaming_commands_run_with_once_flag(run, schemas, lake, tmp_path):
    messages = [message(json_value(ORDERS, "c", None, ORDER), 0), message("junk", 1)]
    source_args = (
        "--source",
        append_parquet_file(tmp_path / "inbox", "cdc_messages", messages),
        *schemas,
        "--once",
    )
    run("ingest", *source_args, "--ingestion-time", "message", "--batch-size", 1)
    run("archive", "--once")
    assert Path(lake.bronze(ORDERS), "year=2024/month=12/day=20/hour=12").exists()
    assert Path(lake.archive_root, "orders").exists()
    assert "|2|1|0.5|" in run("watch-topics", "health", *source_args)
    assert "|1|4|" in run("watch-bursts", "--once")


def test_view_maintenance_and_query_commands_run_on_bronze(spark, run, lake, tmp_path):
    for name, row in {
        "customers": CUSTOMER,
        "products": PRODUCT,
        "orders": ORDER,
    }.items():
        append_parquet_file(
            Path(lake.bronze_root, name), f"bronze_{name}", [change("c", 0, **row)] * 2
        )
    run(
        "silver",
        "--mixed-schemas",
        "--only",
        "customers",
        "products",
        "--schema",
        "shop",
    )
    assert "|Lamp|" in run(
        "sql",
        "SELECT product_name FROM elsewhere.stg_products",
        "--schema",
        "elsewhere",
    )
    assert "|AnnLee|Lamp|9.50|38.00|" in run("watch-orders", "enriched", "--once")
    assert "|PENDING|1|4|" in run("watch-orders", "counts", "--once")
    assert "|1|Ann|Lee|" in run("mirror", "--table", "customers", "--once")
    run("merge-orders", "--before", "2025-01-01")

    target_args = "--target", tmp_path / "versions"
    compact_output = run("compact", "--table", "orders", *target_args)
    assert (
        spark.read.parquet(
            run("prune", "--table", "orders", *target_args, "--cutoff", NOON).strip()
        ).count()
        == 1
    )
    assert run("superseded", *target_args, on_lake=False) == compact_output

    run(
        "query",
        "check_top_customers",
        "--data",
        lake.root,
        "--output",
        tmp_path / "top",
        on_lake=False,
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "top")), [(1, "Ann Lee", 1)])


def test_recovery_schema_evolution_and_erasure(spark, run, lake, tmp_path):
    evolved_table = Table(
        CUSTOMERS.name, CUSTOMERS.key, (*CUSTOMERS.fields, Field("tier", TEXT_TYPE))
    )
    messages = [
        message(json_value(CUSTOMERS, "c", None, CUSTOMER), 0, CUSTOMERS.topic),
        message(avro_value(CUSTOMERS, "d", CUSTOMER, None), 1, CUSTOMERS.topic),
        message(
            json_value(evolved_table, "c", None, {"customer_id": 2, "tier": "gold"}),
            2,
            CUSTOMERS.topic,
        ),
    ]
    registry_args = "--registry", append_parquet_file(
        tmp_path / "schemas", "schema_registry", []
    )
    run(
        "refresh",
        "--source",
        append_parquet_file(tmp_path / "inbox", "cdc_messages", messages),
        *registry_args,
        "--schema",
        "shop",
    )

    new_version = {
        "schema_id": 9,
        "schema_version": 2,
        "schema_text": json.dumps(envelope_schema(evolved_table)),
    }
    append_parquet_file(
        tmp_path / "schemas", "schema_registry", [*REGISTRY, REGISTRY[0] | new_version]
    )
    assert run("widen", *registry_args, "--schema", "shop") == "stg_customerstier\n"
    assert "|stg_customers|removed|1|" in run(
        "recover", *registry_args, "--schema", "shop"
    )
    assert f"Remove{lake.bronze(CUSTOMERS)}" in run(
        "erase", "--target", tmp_path / "erased", "--schema", "shop"
    )
    assert_same_rows(
        spark.table("shop.stg_customers")["customer_id", "tier"], [(2, "gold")]
    )


def test_since_flag_backfills_rows_behind_the_high_water_mark(spark, run, lake):
    for offset in (5, 1):
        append_parquet_file(
            Path(lake.bronze(ORDERS)),
            "bronze_orders",
            [change("c", offset, order_id=offset)],
        )
        run("merge-orders")
    merged_orders = IncrementalOrders(
        spark, lake.bronze(ORDERS), lake.view("merged-orders")
    )
    assert merged_orders.read().count() == 1
    run("merge-orders", "--since", NOON)
    assert merged_orders.read().count() == 2


def test_ingest_defaults_to_30_second_trigger_and_clock_time():
    args = cli.build_parser().parse_args(
        ["ingest", "--lake", "l", "--source", "s", "--registry", "r"]
    )
    assert (args.interval, args.ingestion_time) == (30, "clock")
