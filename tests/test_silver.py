"""What the silver tables make of telling histories, when rebuilt and when merged."""

import json
from datetime import timedelta
from functools import partial

import pytest

from changelake.operators.routing import route
from changelake.plans.bronze.load import write_to_bronze
from changelake.plans.silver import evolution, merges, models
from changelake.sinks.catalog import Schema
from changelake.sinks.keyed import KeyedTable
from changelake.sources.bronze import read_all_bronze
from changelake.sources.dataset import EXTRACT_TIME, Dataset
from changelake.tables import (
    CUSTOMERS,
    LINKS,
    ORDERS,
    PRODUCTS,
    TEXT_TYPE,
    Field,
    Table,
)
from tests.building import (
    NOON,
    REGISTRY,
    append_parquet_file,
    change,
    envelope_schema,
    message,
    to_dataframe,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

EARLIER = NOON - timedelta(days=1)


def test_the_newest_change_decides_and_a_delete_removes_the_key(spark):
    changes = [
        change("c", 1, customer_id=1, city="deleted"),
        change("delete", 2, customer_id=1, city="deleted"),
        change("delete", 3, customer_id=2),
        change("c", 4, customer_id=2, city="back again"),
        change("u", 6, NOON, customer_id=3, city="higher offset"),
        change("u", 5, NOON, partition=9, customer_id=3, city="higher partition"),
        change("D", 7, customer_id=None, city="unknown op"),
    ]
    silver = models.build_current_state(
        to_dataframe(spark, "bronze_customers", changes), CUSTOMERS
    )
    assert_same_rows(
        silver["customer_id", "city"],
        [(2, "back again"), (3, "higher offset"), (None, "unknown op")],
    )


def test_a_deleted_order_keeps_one_row_for_each_status_it_had(spark):
    changes = [
        change("c", 1, order_id=1, order_status="PENDING", created_at=EARLIER),
        change("u", 2, order_id=1, order_status="PENDING", created_at=NOON),
        change("u", 3, order_id=1, order_status="SHIPPED", created_at=None),
        change("delete", 4, order_id=1, order_status="SHIPPED", created_at=EARLIER),
    ]
    history = models.order_history(to_dataframe(spark, "bronze_orders", changes))
    assert_same_rows(
        history["order_status", "status_updated_at", "order_created_at"],
        [
            ("PENDING", changes[1]["_ingested_at"], NOON),
            ("SHIPPED", changes[2]["_ingested_at"], NOON),
        ],
    )


def test_a_rebuild_leaves_nothing_of_the_earlier_tables(spark, awkward, empty, lake):
    schema = Schema(spark, lake.silver_root, "rebuilt")
    stored = models.rebuild(Dataset(spark, awkward).bronze_tables(), schema)
    assert_same_rows(spark.table("rebuilt.stg_products"), stored[PRODUCTS])
    models.rebuild(Dataset(spark, empty).bronze_tables(), schema)
    assert all(
        spark.table(f"rebuilt.{table.silver_name}").isEmpty() for table in stored
    )


@pytest.mark.parametrize("table", [CUSTOMERS, LINKS], ids=lambda table: table.name)
def test_merging_in_any_order_and_more_than_once_equals_a_rebuild(
    spark, awkward, tmp_path, table
):
    bronze = Dataset(spark, awkward).bronze(table)
    stored = KeyedTable(spark, str(tmp_path), table.key)
    for part in (2, 0, 1, 0):
        merges.merge_newest(stored, bronze.filter(f"_offset % 3 = {part}"))
    assert_same_rows(
        merges.read_state(stored, table), models.build_current_state(bronze, table)
    )


def test_on_a_full_tie_the_merged_change_wins(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), CUSTOMERS.key)
    for city in ("b", "a"):
        merges.merge_newest(
            stored,
            to_dataframe(
                spark, "bronze_customers", [change("u", 1, customer_id=1, city=city)]
            ),
        )
    assert merges.read_state(stored, CUSTOMERS).first().city == "a"


def test_an_incremental_run_writes_only_the_rows_that_change(spark, tmp_path):
    def run(*changes):
        orders = merges.IncrementalOrders(
            spark,
            append_parquet_file(tmp_path / "bronze", "bronze_orders", changes),
            str(tmp_path),
        )
        orders.advance()
        assert orders.position.read() == changes[-1]["_ingested_at"]
        return spark.read.parquet(orders.table.folders()[-1])[
            "order_id", "order_status", "order_created_at"
        ]

    run(
        *[
            change("c", order, order_id=order, order_status="PENDING", created_at=NOON)
            for order in (1, 2, 3)
        ]
    )
    written = run(
        change("u", 4, order_id=1, order_status="SHIPPED", created_at=EARLIER),
        change("u", 5, order_id=2, order_status="SHIPPED", created_at=NOON),
    )
    assert_same_rows(
        written,
        [(1, "PENDING", EARLIER), (1, "SHIPPED", EARLIER), (2, "SHIPPED", NOON)],
    )


def test_a_merge_reads_its_changes_once(spark, awkward, tmp_path):
    reads = spark.sparkContext.accumulator(0)
    bronze = Dataset(spark, awkward).bronze(ORDERS)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    for merge, key in [
        (merges.merge_history, models.STATUS_KEY),
        (merges.merge_newest, ORDERS.key),
    ] * 2:
        merge(
            KeyedTable(spark, str(tmp_path / merge.__name__), key),
            bronze.mapInArrow(counted, bronze.schema),
        )
    assert reads.value == 4 * bronze.count()


def test_gained_columns_come_from_the_deciding_change_and_survive_a_rebuild(
    spark, registry, lake
):
    extras = {
        1: '"TIER":"gold","STRAY":"x"',
        2: '"tier":"low","HUGE":1e999',
        3: '"TIER":7',
        4: '"TIER":null,"tier":""',
    }
    values = [
        '{"after":{"CUSTOMER_ID":%d,%s}}' % item
        for item in [(5, extras[1]), *extras.items(), (5, '"CITY":"A"')]
    ]
    messages = [
        message(value, offset, CUSTOMERS.topic) for offset, value in enumerate(values)
    ]
    write_to_bronze(
        route(to_dataframe(spark, "cdc_messages", messages), registry),
        lake,
        rejects=None,
    )
    wider = Table(
        CUSTOMERS.name, CUSTOMERS.key, (*CUSTOMERS.fields, Field("tier", TEXT_TYPE))
    )
    version = {"schema_id": 9, "subject": f"{wider.topic}-value", "schema_version": 2}
    version["schema_text"] = json.dumps(envelope_schema(wider))
    versions = to_dataframe(spark, "schema_registry", [*REGISTRY, version])

    gained = evolution.detect_new_columns(versions)
    bronze = read_all_bronze(spark, lake.bronze_root, [CUSTOMERS])
    assert gained == {CUSTOMERS: ["tier"]}
    schema = Schema(spark, lake.silver_root, "widened")
    narrow = models.rebuild(bronze, schema)[CUSTOMERS]
    for publish in [partial(evolution.widen_silver, bronze, gained)] * 2 + [
        partial(models.rebuild, bronze)
    ]:
        publish(schema)
        wide = spark.table("widened.stg_customers")
        assert wide.columns == [*narrow.columns, "tier"]
        assert_same_rows(
            wide["customer_id", "tier"],
            [(1, "gold"), (2, "low"), (3, None), (4, None), (5, None)],
        )
    assert_same_rows(wide.drop("tier"), narrow)


def test_a_second_resync_changes_nothing(spark, awkward, tmp_path):
    data = Dataset(spark, awkward)
    stored = KeyedTable(spark, str(tmp_path), PRODUCTS.key)
    merges.merge_newest(stored, data.bronze(PRODUCTS))
    states = [collect_sorted_rows(merges.read_state(stored, PRODUCTS))]
    for _ in range(2):
        merges.resync(stored, data.extract(PRODUCTS), EXTRACT_TIME)
        states.append(collect_sorted_rows(merges.read_state(stored, PRODUCTS)))
    assert states[0] != states[1] == states[2]
