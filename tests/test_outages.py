"""Tests for ingest behaviour during source, schema registry and sink failures. All errors are simulated."""

import threading
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from changelake.sources.parquet import SourceUnavailable
from changelake.sources.registry import Registry
from changelake.sources.topics import FileTopics
from changelake.streaming.ingest import BronzeIngest
from changelake.streaming.jobs import supervise
from changelake.tables import CUSTOMERS, ORDERS
from tests.building import (
    REGISTRY,
    SCHEMA_IDS,
    append_parquet_file,
    avro_value,
    json_value,
    message,
)
from tests.comparing import assert_same_rows

JSON, ORDER_FRAME = (
    encode(ORDERS, "c", None, {"order_id": 1}) for encode in (json_value, avro_value)
)
CUSTOMER_AVRO_PAYLOAD = avro_value(CUSTOMERS, "c", None, {"customer_id": 1})


class FlakyRegistry(Registry):
    """Fake schema registry that records every request and fails the next ``failures`` requests."""

    def __init__(self):
        self.requests, self.failures = [], 0

    def schema(self, schema_id):
        self.requests.append(schema_id)
        if self.failures:
            self.failures -= 1
            raise SourceUnavailable("down")
        return next(
            row["schema_text"] for row in REGISTRY if row["schema_id"] == schema_id
        )


@pytest.fixture
def job(spark, lake, tmp_path):
    return BronzeIngest(
        spark, FileTopics(str(tmp_path / "inbox")), FlakyRegistry(), lake
    )


@pytest.fixture
def feed(job, tmp_path):
    """Publish payloads, supervise the job until they are written, and return the requested retry delays."""
    offsets = iter(range(100))

    def run(*payloads):
        append_parquet_file(
            tmp_path / "inbox",
            "cdc_messages",
            [message(payload, next(offsets)) for payload in payloads],
        )
        stop_event = mock.create_autospec(threading.Event, instance=True)
        stop_event.wait.side_effect = [False] * 3
        supervise(job, stop_event, interval_seconds=None)
        return [call.args[0] for call in stop_event.wait.call_args_list]

    return run


def read_destinations(job):
    return [row.destination for row in job.read().orderBy("msg_offset").collect()]


def patch_to_fail_once(method_name, failing_impl):
    """Patch a ``FileTopics`` method to use ``failing_impl`` for its first call only."""
    overrides = iter([failing_impl])
    original = getattr(FileTopics, method_name)
    return mock.patch.object(
        FileTopics, method_name, lambda *args: next(overrides, original)(*args)
    )


def mock_os_error(error_message):
    return mock.Mock(side_effect=OSError(error_message))


def test_json_and_avro_with_cached_schemas_are_ingested_during_registry_outage(
    job, feed
):
    registry = job.schemas.registry
    feed(ORDER_FRAME, ORDER_FRAME)
    registry.failures = 1
    assert feed(JSON, ORDER_FRAME, CUSTOMER_AVRO_PAYLOAD) == []
    feed(CUSTOMER_AVRO_PAYLOAD, ORDER_FRAME)

    assert read_destinations(job) == ["bronze"] * 4 + ["dead_letter"] + ["bronze"] * 2
    assert registry.requests == [
        SCHEMA_IDS[table] for table in (ORDERS, CUSTOMERS, CUSTOMERS)
    ]
    assert job.schemas.deliveries == {SCHEMA_IDS[ORDERS]: 1, SCHEMA_IDS[CUSTOMERS]: 1}


def test_batch_is_retried_during_registry_outage_when_wait_is_enabled(job, feed):
    job.schemas.wait, job.schemas.registry.failures = True, 2
    assert feed(ORDER_FRAME) == [5, 5]
    assert read_destinations(job) == ["bronze"]


@pytest.mark.parametrize(
    "error, wait",
    [
        ("something that nobody foresaw", 5),
        ("org.apache.kafka.common.errors.UnknownTopicOrPartitionException", 5),
        ("org.apache.kafka.common.errors.TimeoutException: no node assigned", 10),
        ("No resolvable bootstrap urls given", 10),
    ],
)
def test_retries_on_error_opening_source(job, feed, error, wait):
    with patch_to_fail_once("stream", mock_os_error(error)):
        assert feed(JSON) == [wait]
    assert read_destinations(job) == ["bronze"]


def test_retries_on_executor_read_error(job, feed):
    def open_failing_stream(*args, stream=FileTopics.stream):
        return stream(*args).withColumn(
            "msg_value", raise_error("connection reset").cast("binary")
        )

    with patch_to_fail_once("stream", open_failing_stream):
        assert feed(JSON, b"junk") == [5]
    assert read_destinations(job) == ["bronze", "dead_letter"]


@pytest.mark.parametrize(
    "error", ["ConnectException", "SocketTimeoutException", "UnknownHostException"]
)
def test_retries_when_sink_is_unreachable(job, feed, error):
    with patch_to_fail_once("forward", mock_os_error(f"java.net.{error}")):
        assert feed(JSON, b"junk") == [5]
    assert_same_rows(job.progress()["bronze_rows", "dead_letters"], [(1, 1)])


def test_raises_on_non_retryable_write_error_or_data_loss(feed):
    with patch_to_fail_once("forward", mock_os_error("disk full")), pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        feed(b"junk")
    data_loss = mock_os_error("[KAFKA_DATA_LOSS.COULD_NOT_READ_OFFSET_RANGE]")
    with patch_to_fail_once("stream", data_loss), pytest.raises(SourceUnavailable):
        feed(JSON)
