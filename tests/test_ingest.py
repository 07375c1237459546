"""Tests that the ingest and archive jobs write each message exactly once. The malformed messages are synthetic."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from changelake.sources.bronze import read_bronze_with_metadata
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics
from changelake.streaming.archive import DeadLetterArchive, dead_letter_archive_stream
from changelake.streaming.ingest import BronzeIngest
from changelake.streaming.jobs import RetryDelays, run_available_now, supervise
from changelake.tables import CUSTOMERS, ORDERS
from tests import brute_force
from tests.building import append_parquet_file, make_dead_letter, message
from tests.comparing import assert_same_rows
from tests.crashing import crash_after_write

ORDER_PAYLOAD = '{"op":"c","after":{"ORDER_ID":1,"COUPON_CODE":"X"}}'


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def new_ingest(spark, inbox, lake, empty):
    registry_path = Dataset(spark, empty).registry_path
    return lambda **options: BronzeIngest(
        spark, FileTopics(str(inbox)), registry_path, lake, **options
    )


def read_destinations(ingest):
    return ingest.read().select("msg_offset", "destination")


def test_crash_between_write_and_commit_causes_no_loss_or_duplicates(
    spark, awkward, lake
):
    dataset = Dataset(spark, awkward)

    def make_job():
        return BronzeIngest(
            spark, dataset.change_topics, dataset.registry_path, lake, batch_size=2
        )

    crash_after_write(make_job())
    run_available_now(make_job())
    run_available_now(make_job())
    assert_same_rows(make_job().progress(), brute_force.ingest_progress(awkward))


def test_recovers_from_crash_between_bronze_and_dead_letter_writes(new_ingest, inbox):
    append_parquet_file(
        inbox, "cdc_messages", [message(ORDER_PAYLOAD, 0), message("junk", 1)]
    )
    with mock.patch.object(
        FileTopics, "forward", side_effect=OSError("full")
    ), pytest.raises(StreamingQueryException):
        supervise(new_ingest(), threading.Event(), interval_seconds=None)
    run_available_now(new_ingest())
    assert_same_rows(
        read_destinations(new_ingest()), [(0, "bronze"), (1, "dead_letter")]
    )


def test_ingest_uses_utc_timestamps_and_skips_empty_outputs(
    spark, new_ingest, inbox, lake
):
    append_parquet_file(
        inbox,
        "cdc_messages",
        [
            message(ORDER_PAYLOAD, 0),
            message(None, 1),
            message(ORDER_PAYLOAD, 0, "heartbeat"),
        ],
    )
    run_available_now(new_ingest(drop_tombstones=True))

    (row,) = read_bronze_with_metadata(spark, lake.bronze(ORDERS), ORDERS).collect()
    assert abs(datetime.now(UTC) - row._ingested_at.replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )
    assert row.folder == f"{row._ingested_at:year=%Y/month=%m/day=%d/hour=%H}"
    assert json.loads(row._extra) == {"COUPON_CODE": "X"}
    assert [directory.name for directory in Path(lake.bronze_root).iterdir()] == [
        "orders"
    ]
    assert not Path(lake.dead_letter_topics).exists()


def test_ingest_waits_for_source_and_drains_pending_messages_on_shutdown(
    new_ingest, inbox, lake, caplog
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    stop_event = threading.Event()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            supervise,
            new_ingest(),
            stop_event,
            interval_seconds=86_400,
            waits=RetryDelays(other=0.1),
        )
        try:
            wait_until(lambda: "unavailable" in caplog.text)
            Path(
                append_parquet_file(
                    inbox.with_name("arriving"),
                    "cdc_messages",
                    [message(ORDER_PAYLOAD, 0)],
                )
            ).rename(inbox)
            wait_until(Path(lake.checkpoint("ingest"), "commits", "0").exists)
            append_parquet_file(inbox, "cdc_messages", [message(ORDER_PAYLOAD, 1)])
        finally:
            stop_event.set()
    future.result()
    assert_same_rows(read_destinations(new_ingest()), [(0, "bronze"), (1, "bronze")])


def test_graceful_shutdown_completes_in_flight_batch(new_ingest, inbox):
    append_parquet_file(inbox, "cdc_messages", [message(ORDER_PAYLOAD, 0)])
    ingest = new_ingest()
    stop_event = threading.Event()
    original_write = ingest.write

    def write_during_shutdown(batch_df, batch_id):
        stop_event.set()
        time.sleep(2)
        original_write(batch_df, batch_id)

    with mock.patch.object(
        ingest, "write", side_effect=write_during_shutdown
    ) as mock_write:
        supervise(ingest, stop_event, interval_seconds=86_400)
    assert mock_write.call_count == 1
    assert_same_rows(read_destinations(ingest), [(0, "bronze")])


def test_archive_stores_every_dead_letter_as_readable_text(spark, data_dir):
    archived_df = dead_letter_archive_stream(spark, data_dir)
    assert_same_rows(
        archived_df.drop("archived_at"), brute_force.archived_letters(data_dir)
    )


def test_archive_writes_json_lines_partitioned_by_table_and_hour_after_crash(
    spark, inbox, lake
):
    append_parquet_file(
        inbox,
        "dlq_messages",
        [
            make_dead_letter("árvíz 😀", 0, "bad é"),
            make_dead_letter(None, 0, table=CUSTOMERS),
        ],
    )
    archive = DeadLetterArchive(spark, FileTopics(str(inbox)), lake)
    crash_after_write(archive)
    run_available_now(archive)

    customers_file, orders_file = sorted(Path(lake.archive_root).rglob("*.json"))
    assert "árvíz 😀" in orders_file.read_text(encoding="utf-8")
    record = json.loads(customers_file.read_text(encoding="utf-8"))
    archived_at = datetime.fromisoformat(record.pop("archived_at"))
    assert archived_at.utcoffset() == timedelta(0)
    assert customers_file.parent == Path(
        lake.archive_root, f"customers/{archived_at:year=%Y/month=%m/day=%d/hour=%H}"
    )
    kafka_metadata = {"topic": "dlq.cdc.APP.CUSTOMERS", "partition": 0, "offset": 0}
    assert record == kafka_metadata | {"error_reason": "unknown", "raw_value": None}
