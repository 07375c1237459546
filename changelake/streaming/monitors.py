"""Streaming topic metrics. Their size grows with the time range covered, not with message volume."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lag, lit, window

from changelake.functions import wire
from changelake.functions.times import seconds_between
from changelake.operators.envelopes import decode
from changelake.sinks.stored import VersionedTable
from changelake.sources.dataset import Dataset
from changelake.sources.topics import Topics
from changelake.streaming.jobs import StreamJob, TopicJob, run_available_now
from changelake.streaming.totals import RunningTotals
from changelake.workspace import new_workspace


class TopicHealth(TopicJob):
    """Count messages, rejections and bytes per change topic in 15-minute windows."""

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        registry: str,
        location: str,
        batch_size: int | None = None,
    ):
        super().__init__(spark, source, registry, f"{location}/checkpoint", batch_size)
        self.totals = RunningTotals(
            spark, f"{location}/health", ["topic", "window_start"]
        )

    def stream(self) -> DataFrame:
        return (
            super().stream().select("topic", "msg_offset", "msg_timestamp", "msg_value")
        )

    def write_messages(
        self, messages: DataFrame, schemas: Mapping[int, str], batch_id: int
    ) -> None:
        increments = decode(messages, schemas, frames_apart=True).select(
            "topic",
            window("msg_timestamp", "15 minutes")["start"].alias("window_start"),
            lit(1).alias("messages"),
            expr("int(_op IS NULL) AS rejected"),
            wire.value_length().alias("total_bytes"),
        )
        self.totals.add(increments, batch_id)

    def read(self) -> DataFrame:
        reject_share = "rejected / messages AS reject_share"
        return self.totals.read().selectExpr(
            "topic", "window_start", "messages", "rejected", reject_share, "total_bytes"
        )


class DeadLetterBursts(StreamJob):
    """Maintain a table of dead-letter bursts per topic, where consecutive messages are at most ``gap`` apart.

    A session window would shuffle all of a topic's dead letters into one task. Instead, they are pre-aggregated
    into tumbling windows of length ``gap``, which cannot span two bursts, and adjacent windows are then merged.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        location: str,
        gap: timedelta = timedelta(minutes=5),
        topics: tuple[str, ...] = (),
    ):
        super().__init__(spark, f"{location}/checkpoint")
        self.source = source
        self.topics = topics
        self.gap_seconds = int(gap.total_seconds())
        self.bursts = VersionedTable(spark, f"{location}/bursts")

    def stream(self) -> DataFrame:
        dead_letters = self.source.stream(self.spark, self.topics)
        return dead_letters.groupBy(
            "topic", window("msg_timestamp", f"{self.gap_seconds} seconds")
        ).agg(
            F.min("msg_timestamp").alias("burst_start"),
            F.max("msg_timestamp").alias("burst_end"),
            count("*").alias("letters"),
            F.sum(wire.value_length()).alias("total_bytes"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        topic_window = Window.partitionBy("topic").orderBy("burst_start")
        is_new_burst = seconds_between("previous_end", "burst_start") > self.gap_seconds
        self.bursts.replace(
            batch.withColumn("previous_end", lag("burst_end").over(topic_window))
            .withColumn("burst", count_if(is_new_burst).over(topic_window))
            .groupBy("topic", "burst")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("letters").alias("letters"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .drop("burst")
        )

    def read(self) -> DataFrame:
        return self.bursts.read()


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change topics and return their throughput and rejection rate."""
    dataset = Dataset(spark, data_dir)
    job = TopicHealth(
        spark,
        dataset.change_topics,
        dataset.registry_path,
        new_workspace(spark, "topic-health"),
    )
    run_available_now(job)
    return job.read()


def stream_dead_letter_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dead letters and return their bursts, so that an outage appears as a single row."""
    job = DeadLetterBursts(
        spark,
        Dataset(spark, data_dir).dead_letter_topics,
        new_workspace(spark, "bursts"),
    )
    run_available_now(job)
    return job.read()
