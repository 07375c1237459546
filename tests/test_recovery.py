"""Tests that replayed changes keep their original ordering. All shop data and messages are synthetic."""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import explode, expr, lit

from changelake.plans.bronze.load import read_full_bronze
from changelake.plans.dead_letters.recovery import recover
from changelake.plans.dead_letters.repair import repair
from changelake.plans.dead_letters.replay import replay
from changelake.plans.feed.delivery import (
    find_multi_partition_keys,
    compute_ingest_backlog,
)
from changelake.plans.silver.merges import IncrementalOrders
from changelake.plans.silver.models import (
    build_silver,
    build_current_state,
    order_history,
    rebuild,
)
from changelake.sinks.catalog import Schema
from changelake.sources.topics import FileTopics
from changelake.streaming.ingest import BronzeIngest
from changelake.streaming.jobs import run_available_now
from changelake.tables import CHANGE_TOPICS, CUSTOMERS, DEAD_LETTER_TOPICS, ORDERS
from tests.building import (
    NOON,
    append_parquet_file,
    avro_value,
    json_value,
    make_dead_letter,
    message,
    to_dataframe,
)
from tests.comparing import assert_same_rows


def order(encode, order_id, status, **overrides):
    return encode(
        ORDERS,
        "u",
        None,
        {"order_id": order_id, "order_status": status, "created_at": NOON} | overrides,
    )


def encode_customer_change(encode, op, customer_id):
    row = {"customer_id": customer_id}
    return encode(CUSTOMERS, op, row, None if op == "d" else row)


@pytest.fixture
def ingest(spark, lake, tmp_path):
    """Return a function that ingests message values using the default clock and an empty Avro schema registry."""
    input_dir = tmp_path / "inbox"
    offsets = iter(range(100))
    job = BronzeIngest(
        spark,
        FileTopics(str(input_dir)),
        append_parquet_file(tmp_path / "schemas", "schema_registry", []),
        lake,
    )

    def run_ingest(*values, table=ORDERS):
        append_parquet_file(
            input_dir,
            "cdc_messages",
            [message(value, next(offsets), table.topic) for value in values],
        )
        run_available_now(job)
        return job

    return run_ingest


def test_replay_preserves_change_order_and_is_picked_up_by_incremental_merge(
    spark, ingest, lake, registry
):
    ingest(order(json_value, 1, "PENDING"), order(avro_value, 1, "SHIPPED"))
    ingest(
        order(avro_value, 2, "PENDING"),
        order(json_value, 2, "SHIPPED"),
        order(avro_value, 3, "PENDING"),
    )
    job = ingest(order(json_value, 3, "SHIPPED"))
    incremental_orders = IncrementalOrders(
        spark, lake.bronze(ORDERS), lake.view("merged")
    )
    incremental_orders.advance()

    replay(job.rejects.read(spark, DEAD_LETTER_TOPICS), registry, lake)
    bronze_df = read_full_bronze(spark, lake)[ORDERS]
    assert_same_rows(
        build_current_state(bronze_df, ORDERS)["order_id", "order_status"],
        [(n, "SHIPPED") for n in (1, 2, 3)],
    )
    incremental_orders.advance()
    assert incremental_orders.read().count() == 6
    assert_same_rows(incremental_orders.read(), order_history(bronze_df))


def test_source_position_survives_dlq_renumbering_duplicates_and_repair(
    spark, ingest, lake, registry
):
    malformed_value = order(json_value, 1, "DELIVERED") + b"?"
    job = ingest(
        order(json_value, 1, "PENDING"),
        order(avro_value, 1, "SHIPPED"),
        malformed_value,
    )
    dlq_df = job.rejects.read(spark, DEAD_LETTER_TOPICS).withColumn(
        "copy", explode(lit([50, 60]))
    )
    dlq_df = dlq_df.withColumns(
        {"msg_offset": expr("copy - msg_offset"), "msg_partition": lit(7)}
    )
    repair(dlq_df, registry, lake)
    replay(dlq_df, registry, lake)
    replay(FileTopics(lake.repaired).read(spark, DEAD_LETTER_TOPICS), registry, lake)

    bronze_df = read_full_bronze(spark, lake)[ORDERS]
    expected = [("PENDING", 0, 0), ("SHIPPED", 0, 1), ("DELIVERED", 0, 2)]
    assert_same_rows(bronze_df["order_status", "_partition", "_offset"], expected)
    assert bronze_df.select("_ingested_at").distinct().count() == 1


def test_recovery_matches_full_rebuild_after_failure_and_rerun(
    spark, ingest, lake, registry
):
    earlier = NOON - timedelta(days=1)
    backdated_order = order(avro_value, 1, "SHIPPED", created_at=earlier)
    ingest(
        order(json_value, 1, "PENDING"),
        backdated_order,
        order(json_value, 2, "PENDING"),
    )
    histories = [
        (
            encode_customer_change(json_value, "c", 1),
            encode_customer_change(avro_value, "d", 1),
        ),
        (
            encode_customer_change(json_value, "c", None),
            encode_customer_change(avro_value, "u", None),
        ),
        (
            encode_customer_change(avro_value, "c", 3),
            encode_customer_change(json_value, "d", 3),
        ),
        (
            encode_customer_change(avro_value, "c", 4),
            encode_customer_change(avro_value, "d", 4),
        ),
    ]
    job = ingest(
        *[value for history in histories for value in history], table=CUSTOMERS
    )
    schema = Schema(spark, lake.silver_root, "recovered")
    dlq_df = job.rejects.read(spark, DEAD_LETTER_TOPICS)
    rebuild(read_full_bronze(spark, lake), schema)

    with mock.patch.object(
        Schema, "publish", side_effect=OSError("full")
    ), pytest.raises(OSError, match="full"):
        recover(dlq_df, registry, lake, schema_name=schema.name)
    effects_df = recover(dlq_df, registry, lake, schema_name=schema.name)[
        "tbl", "row_id", "effect", "_offset"
    ]
    expected = [
        ("stg_orders", 1, "added", 1),
        ("stg_customers", 1, "removed", 4),
        ("stg_customers", None, "replaced", 6),
    ]
    assert_same_rows(effects_df, expected)

    recover(dlq_df, registry, lake, schema_name=schema.name)
    bronze_tables = read_full_bronze(spark, lake)
    assert (bronze_tables[ORDERS].count(), bronze_tables[CUSTOMERS].count()) == (3, 8)
    for table in (ORDERS, CUSTOMERS):
        assert_same_rows(
            spark.table(f"recovered.{table.silver_name}"),
            build_silver(bronze_tables[table], table),
        )


def test_backlog_is_zero_when_last_message_is_a_tombstone(
    spark, ingest, lake, registry
):
    messages_df = ingest(order(json_value, 1, "PENDING"), b"junk", None).source.read(
        spark, CHANGE_TOPICS
    )
    backlog_df = compute_ingest_backlog(
        messages_df, read_full_bronze(spark, lake), registry
    )
    assert_same_rows(
        backlog_df["landed_offset", "end_offset", "waiting", "rejected"], [(0, 2, 0, 2)]
    )


def test_multi_partition_check_ignores_replayed_record_with_unknown_partition(
    spark, ingest, lake, registry
):
    ingest(order(json_value, 1, "PENDING"))
    replay(
        to_dataframe(
            spark,
            "dlq_messages",
            [make_dead_letter(order(avro_value, 1, "SHIPPED"), 0)],
        ),
        registry,
        lake,
    )
    bronze_tables = read_full_bronze(spark, lake)
    assert (
        bronze_tables[ORDERS].count() == 2
        and find_multi_partition_keys(bronze_tables).isEmpty()
    )
