"""Read and write messages in Kafka or in a directory of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from changelake import files
from changelake.functions.times import to_utc_ntz, current_utc_timestamp
from changelake.sinks.appends import append_idempotent
from changelake.sources.parquet import scan, scan_or_empty, scan_stream

MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp_ntz, "
    "msg_key binary, msg_value binary, headers array<struct<key: string, value: binary>>"
)
MESSAGE_ID = ("topic", "msg_partition", "msg_offset")

# Cap the micro-batch size for a Kafka backlog, and split high-volume partitions across several tasks.
DEFAULT_BATCH_MESSAGES = 100_000_000
_MESSAGES_PER_TASK = 250_000

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by Parquet files with ``MESSAGE_SCHEMA``."""

    path: str

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the path exists. It is created on the first write."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return filter_topics(scan_or_empty(spark, self.path, MESSAGE_SCHEMA), topics)

    def stream(
        self, spark: SparkSession, topics: Sequence[str], batch_size: int | None = None
    ) -> DataFrame:
        """Stream messages in micro-batches of at most ``batch_size`` files."""
        return filter_topics(
            scan_stream(spark, self.path, MESSAGE_SCHEMA, batch_size), topics
        )

    def publish(self, messages: DataFrame) -> None:
        """Append new messages (``topic``, ``msg_key``, ``msg_value``) after the highest existing offset.

        Each Spark partition maps to one topic partition, so assigning offsets needs no shuffle.
        """
        spark, start_offset = messages.sparkSession, 0
        if self.exists(spark):
            start_offset = (
                scan(spark, self.path, MESSAGE_SCHEMA)
                .selectExpr("coalesce(max(msg_offset) + 1, 0)")
                .first()[0]
            )
        partition_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
        messages_with_offsets = messages.select(
            "topic",
            spark_partition_id().alias("msg_partition"),
            (partition_row_index + start_offset).alias("msg_offset"),
            current_utc_timestamp().alias("msg_timestamp"),
            "msg_key",
            "msg_value",
        )
        messages_with_offsets.write.mode("append").parquet(self.path)

    def forward(self, messages: DataFrame, resumed: bool = True) -> None:
        """Idempotently append messages from another topic, preserving partition, offset and timestamp."""
        append_idempotent(
            messages,
            self.path,
            {"date": col("msg_timestamp").cast("date")},
            MESSAGE_ID,
            resumed,
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka broker. Requires the spark-sql-kafka package.

    A stream fails if the broker has expired unread messages. If ``fail_on_data_loss`` is false,
    it continues from the earliest available offset instead.
    """

    servers: str
    fail_on_data_loss: bool = True

    def exists(self, spark: SparkSession) -> bool:
        """Always return True, since Kafka topics are readable even when empty."""
        return True

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.read_options(topics)).load()
        )

    def stream(
        self, spark: SparkSession, topics: Sequence[str], batch_size: int | None = None
    ) -> DataFrame:
        """Stream messages in micro-batches of at most ``batch_size`` messages."""
        options = self.read_options(topics, batch_size or DEFAULT_BATCH_MESSAGES)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Send new messages (``topic``, ``msg_key``, ``msg_value``)."""
        self._send(messages.selectExpr("topic", "msg_key AS key", "msg_value AS value"))

    def forward(self, messages: DataFrame, resumed: bool = True) -> None:
        """Forward messages from another topic. A retried batch resends them with the same origin metadata."""
        self._send(to_kafka(messages))

    def connection_options(self) -> dict[str, str]:
        env_vars = {
            "kafka.security.protocol": "KAFKA_SECURITY_PROTOCOL",
            "kafka.sasl.mechanism": "KAFKA_SASL_MECHANISM",
            "kafka.sasl.jaas.config": "KAFKA_SASL_JAAS_CONFIG",
        }
        credentials = {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }
        return {"kafka.bootstrap.servers": self.servers, **credentials}

    def read_options(
        self, topics: Sequence[str], batch_size: int | None = None
    ) -> dict[str, str]:
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return self.connection_options() | options

    def _send(self, records: DataFrame) -> None:
        records.write.format("kafka").options(**self.connection_options()).save()


Topics = FileTopics | KafkaTopics


def open_topics(address: str, fail_on_data_loss: bool = True) -> Topics:
    """Return Kafka topics for ``kafka://host:port[,host:port]``, or file-backed topics for a directory."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(address.removeprefix(_KAFKA_SCHEME), fail_on_data_loss)
    return FileTopics(address)


def filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter messages to ``topics``, or return all messages if ``topics`` is empty."""
    return messages.filter(col("topic").isin(*topics)) if topics else messages


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz("timestamp").alias("msg_timestamp"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "headers",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink."""
    return messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", "headers"
    )
