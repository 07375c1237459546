"""Base classes for streaming jobs, and runners for one-off and supervised execution."""

from __future__ import annotations

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import (
    AnalysisException,
    IllegalArgumentException,
    StreamingQueryException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changelake.operators.skew import ensure_parallelism
from changelake.session import configured
from changelake.sources.parquet import SourceUnavailable, scan_stream
from changelake.sources.registry import Registry, SchemaCache, open_registry
from changelake.sources.topics import Topics
from changelake.tables import CHANGE_TOPICS, Table
from changelake.workspace import cached

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 30.0

# Error message substrings that identify unavailable brokers, unreachable storage and expired unread messages.
_BROKER_UNAVAILABLE_ERRORS = (
    "org.apache.kafka.common.errors.TimeoutException",
    "No resolvable bootstrap urls",
)
_CONNECTION_ERRORS = (
    *_BROKER_UNAVAILABLE_ERRORS,
    "java.net.ConnectException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
)
_DATA_LOSS_ERROR = "KAFKA_DATA_LOSS"

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RetryDelays:
    """Retry delays in seconds for broker outages and for all other errors."""

    brokers_down: float = 10.0
    other: float = 5.0

    def after(self, error: Exception) -> float:
        return (
            self.brokers_down
            if _error_contains_any(error, _BROKER_UNAVAILABLE_ERRORS)
            else self.other
        )


class StreamJob(ABC):
    """Base class for a job that reads a stream and writes each micro-batch.

    Spark commits progress to ``checkpoint`` only after :meth:`write` returns, so the first batch
    after a start may already have been fully or partially written. :attr:`resumed` is true
    during that batch.

    Jobs whose state grows with table size set ``large_state``, which stores state in RocksDB on
    the executors' disks instead of on the heap.
    """

    output_mode = "append"
    large_state = False

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint
        self.resumed = True
        self.has_failed_writing = False
        self._writing = threading.Lock()

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        self.resumed, self.has_failed_writing = True, False
        with reading_source():
            df = self.stream()
        writer = df.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        with configured(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.foreachBatch(self._handle).trigger(**trigger_options).start()

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query returned by :meth:`start` once the current micro-batch finishes."""
        last_trigger = _last_trigger_timestamp(query)
        while (
            query.status["isTriggerActive"]
            and _last_trigger_timestamp(query) == last_trigger
            and query.isActive
        ):
            time.sleep(0.1)
        query.stop()
        # If the next batch had already started, its write is interrupted and must exit before a restart.
        with self._writing:
            log.info("%s has stopped", type(self).__name__)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing:
            try:
                self.write(batch, batch_id)
            except Exception as error:
                self.has_failed_writing = not isinstance(error, SourceUnavailable)
                raise
            self.resumed = False
        log.info("%s has written batch %d", type(self).__name__, batch_id)


class BronzeJob(StreamJob):
    """A job that streams one bronze table and stores its checkpoint, state and output under ``location``."""

    def __init__(
        self, spark: SparkSession, bronze_path: str, location: str, table: Table
    ):
        super().__init__(spark, f"{location}/checkpoint")
        self.bronze_path = bronze_path
        self.table = table

    def stream(self) -> DataFrame:
        return scan_stream(self.spark, self.bronze_path, self.table.bronze_schema)


class TopicJob(StreamJob):
    """A job that decodes change topics, caching batches and schemas so each is fetched only once.

    ``registry`` is a ``Registry`` instance or its address. ``batch_size`` limits the number of messages
    (Kafka source) or files (file source) per micro-batch.
    """

    topics: Sequence[str] = CHANGE_TOPICS

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        registry: Registry | str,
        checkpoint: str,
        batch_size: int | None = None,
        wait_for_registry: bool = True,
    ):
        super().__init__(spark, checkpoint)
        self.source = source
        schema_registry = (
            open_registry(spark, registry) if isinstance(registry, str) else registry
        )
        self.schemas = SchemaCache(schema_registry, wait_for_registry)
        self.batch_size = batch_size

    @abstractmethod
    def write_messages(
        self, messages: DataFrame, schemas: Mapping[int, str], batch_id: int
    ) -> None:
        """Write one cached micro-batch using the schemas resolved for it."""

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark, self.topics, self.batch_size)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with reading_source():
            repartitioned = ensure_parallelism(batch, "msg_offset")
        with cached(repartitioned) as messages:
            with reading_source():
                schemas = self.schemas.for_messages(messages)
            self.write_messages(messages, schemas, batch_id)


@contextmanager
def reading_source() -> Iterator[None]:
    """Re-raise errors in this block as ``SourceUnavailable``, except for configuration errors."""
    try:
        yield
    except (SourceUnavailable, AnalysisException, IllegalArgumentException):
        raise
    except Exception as error:
        raise SourceUnavailable(str(error)) from error


def run_available_now(job: StreamJob) -> None:
    """Process all data that has arrived since the last run, then return."""
    job.start(availableNow=True).awaitTermination()


def supervise(
    job: StreamJob,
    stop: threading.Event,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
    waits: RetryDelays = RetryDelays(),
) -> None:
    """Trigger a micro-batch every ``interval_seconds`` until ``stop`` is set, then drain the backlog.

    If the interval is None, only the backlog is processed. Source errors and sink connection errors
    are retried from the checkpoint after a delay. Other write failures and data loss errors
    (expired unread messages) are raised.
    """
    while True:
        try:
            if interval_seconds is not None:
                _run_until_stopped(job, stop, interval_seconds)
            run_available_now(job)
            return
        except (SourceUnavailable, StreamingQueryException) as error:
            if _error_contains_any(error, [_DATA_LOSS_ERROR]) or (
                job.has_failed_writing
                and not _error_contains_any(error, _CONNECTION_ERRORS)
            ):
                raise
            delay_seconds = waits.after(error)
            log.warning(
                "An input or output is unavailable; trying again in %g seconds: %s",
                delay_seconds,
                error,
            )
        if stop.wait(delay_seconds):
            return


def _last_trigger_timestamp(query: StreamingQuery) -> str | None:
    """Return the start timestamp of the query's last completed trigger, if any."""
    progress = query.lastProgress
    return progress and progress["timestamp"]


def _error_contains_any(error: Exception, substrings: Sequence[str]) -> bool:
    return any(substring in str(error) for substring in substrings)


def _run_until_stopped(
    job: StreamJob, stop: threading.Event, interval_seconds: float
) -> None:
    query = job.start(processingTime=f"{round(interval_seconds * 1000)} milliseconds")
    try:
        while not (query.awaitTermination(1) or stop.is_set()):
            continue
    finally:
        job.stop(query)
