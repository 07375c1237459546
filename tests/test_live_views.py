"""Tests that live views converge to the batch result regardless of arrival order, batch boundaries and crashes."""

import random
from datetime import timedelta

import pytest

from changelake.functions import wire
from changelake.plans.silver.models import build_current_state
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics
from changelake.statements import load_query_sql
from changelake.streaming import monitors, orders, silver
from changelake.streaming.jobs import run_available_now
from changelake.tables import DEAD_LETTER_TOPICS, ORDERS
from tests import brute_force
from tests.building import (
    NOON,
    append_parquet_file,
    change,
    make_dead_letter,
    read_input,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.crashing import crash_after_write


@pytest.fixture
def rough_run(awkward, tmp_path):
    """Run a job on edge-case data in three out-of-order batches, restarting it for each and crashing the second."""

    def run(input_name, make_job):
        rows = read_input(awkward, input_name)
        random.Random(2).shuffle(rows)
        for batch_index in range(3):
            paths = append_parquet_file(
                tmp_path / "input", input_name, rows[batch_index::3]
            ), str(tmp_path / "view")
            if batch_index == 1:
                crash_after_write(make_job(*paths))
            run_available_now(make_job(*paths))
        return make_job(*paths)

    return run


def test_enriched_orders(spark, awkward, rough_run):
    def get_current_state(table):
        return build_current_state(Dataset(spark, awkward).bronze(table), table)

    job = rough_run(
        "bronze_orders",
        lambda source_path, view_path: orders.EnrichedOrders(
            spark, source_path, view_path, get_current_state
        ),
    )
    assert_matches_sql(
        job.read(), load_query_sql(orders.stream_orders_enriched), awkward
    )


def test_topic_health(spark, awkward, rough_run):
    registry_path = Dataset(spark, awkward).registry_path
    job = rough_run(
        "cdc_messages",
        lambda source_path, view_path: monitors.TopicHealth(
            spark, FileTopics(source_path), registry_path, view_path
        ),
    )
    assert_same_rows(job.read(), brute_force.stream_topic_health(awkward))


def test_order_history_from_topic(spark, awkward, rough_run):
    def make_job(source_path, view_path):
        return silver.OrderHistoryFromTopic(
            spark,
            FileTopics(source_path),
            Dataset(spark, awkward).registry_path,
            view_path,
        )

    job = rough_run("cdc_messages", make_job)
    assert_same_rows(job.read(), brute_force.stream_topic_to_silver_orders(awkward))
    rejected_rows = (
        job.rejects.read(spark, DEAD_LETTER_TOPICS)
        .select("msg_offset", wire.stated_reason())
        .collect()
    )
    assert_same_rows(
        [(offset, reason.partition(": ")[0]) for offset, reason in rejected_rows],
        [
            (event.offset, event.rejection)
            for event in brute_force.changes(awkward, ORDERS)
            if event.rejection
        ],
    )


def test_late_dead_letter_merges_two_bursts(spark, tmp_path):
    job = monitors.DeadLetterBursts(
        spark, FileTopics(str(tmp_path / "input")), str(tmp_path / "view")
    )
    first, middle, last = (NOON + timedelta(minutes=minutes) for minutes in (1, 6, 11))

    append_parquet_file(
        tmp_path / "input",
        "dlq_messages",
        [make_dead_letter("ab", 0, at=first), make_dead_letter(None, 1, at=last)],
    )
    run_available_now(job)
    assert_same_rows(
        job.read().drop("topic"), [(first, first, 1, 2), (last, last, 1, 0)]
    )

    append_parquet_file(
        tmp_path / "input", "dlq_messages", [make_dead_letter("c", 2, at=middle)]
    )
    crash_after_write(job)
    run_available_now(job)
    assert_same_rows(job.read().drop("topic"), [(first, last, 3, 3)])


def test_stuck_order_alert_is_triggered_by_unrelated_events_and_cleared_by_status_change(
    spark, tmp_path
):
    job = orders.StuckOrders(spark, str(tmp_path / "input"), str(tmp_path / "view"))

    def update_and_get_alerts(hours, **fields):
        append_parquet_file(
            tmp_path / "input",
            "bronze_orders",
            [change("u", hours, NOON + timedelta(hours=hours), **fields)],
        )
        run_available_now(job)
        return [(alert.order_id, alert.idle_hours) for alert in job.read().collect()]

    assert update_and_get_alerts(0, order_id=1, order_status="PENDING") == []
    assert update_and_get_alerts(48, order_id=None, order_status="PENDING") == [(1, 48)]
    assert update_and_get_alerts(20, order_id=1, order_status="PROCESSING") == []


def test_small_batch_writes_only_changed_or_newly_overdue_orders(spark, tmp_path):
    job = orders.StuckOrders(spark, str(tmp_path / "input"), str(tmp_path / "view"))
    inserts = [
        change("c", minute, order_id=minute, order_status="PENDING")
        for minute in range(48 * 60 + 10)
    ]
    for rows in (
        inserts,
        [change("u", len(inserts) + 1, order_id=3, order_status="DELIVERED")],
    ):
        append_parquet_file(tmp_path / "input", "bronze_orders", rows)
        run_available_now(job)
    written_df = spark.read.parquet(job.orders.folders()[-1])
    assert_same_rows(
        written_df["order_id", "is_alerted"], [(3, False), (10, True), (11, True)]
    )
    assert_same_rows(
        job.read().select("order_id"),
        [(order_id,) for order_id in range(12) if order_id != 3],
    )
