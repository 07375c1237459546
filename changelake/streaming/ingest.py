"""Stream the change topics into bronze, routing invalid messages to the dead-letter topics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from changelake.functions import wire
from changelake.functions.times import timestamp_literal, current_utc_timestamp
from changelake.lake import Lake
from changelake.operators.frames import union_all
from changelake.operators.routing import route
from changelake.plans.bronze.load import write_to_bronze, read_bronze_union
from changelake.sources.dataset import Dataset
from changelake.sources.registry import Registry
from changelake.sources.topics import FileTopics, Topics
from changelake.streaming.jobs import TopicJob, run_available_now
from changelake.tables import CHANGE_TOPICS, DEAD_LETTER_PREFIX, DEAD_LETTER_TOPICS
from changelake.workspace import new_workspace


class BronzeIngest(TopicJob):
    """Ingest each message from the five change topics exactly once, into bronze or as a dead letter.

    Args:
        rejects: Dead-letter destination. Defaults to file-backed topics in the lake.
        ingestion_time: Ingestion timestamp: 'clock' (current UTC time), 'message' (message time), or a datetime.
        drop_tombstones: Skip tombstones (null values, emitted after each delete) instead of rejecting them.
        wait_for_registry: During a registry outage, block a batch that needs an uncached schema instead
            of rejecting the affected Avro messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        registry: Registry | str,
        lake: Lake,
        rejects: Topics | None = None,
        ingestion_time: Literal["clock", "message"] | datetime = "clock",
        batch_size: int | None = None,
        drop_tombstones: bool = False,
        wait_for_registry: bool = False,
    ):
        super().__init__(
            spark,
            source,
            registry,
            lake.checkpoint("ingest"),
            batch_size,
            wait_for_registry,
        )
        self.lake = lake
        self.rejects = rejects or FileTopics(lake.dead_letter_topics)
        self.ingestion_time = ingestion_time
        self.drop_tombstones = drop_tombstones

    def stream(self) -> DataFrame:
        messages = super().stream().drop("headers")
        if self.drop_tombstones:
            messages = messages.filter("msg_value IS NOT NULL")
        if isinstance(self.ingestion_time, datetime):
            return messages.withColumn(
                "ingested_at", timestamp_literal(self.ingestion_time)
            )
        timestamp_by_mode = {
            "clock": current_utc_timestamp(),
            "message": col("msg_timestamp"),
        }
        return messages.withColumn(
            "ingested_at", timestamp_by_mode[self.ingestion_time]
        )

    def write_messages(
        self, messages: DataFrame, schemas: Mapping[int, str], batch_id: int
    ) -> None:
        write_to_bronze(
            route(messages, schemas, origin=wire.message_origin("ingested_at")),
            self.lake,
            self.rejects,
            self.resumed,
        )

    def read(self) -> DataFrame:
        """Return each message's destination, read back from bronze and the dead-letter files."""
        bronze_rows = read_bronze_union(self.spark, self.lake).filter(
            col("_topic").isin(*CHANGE_TOPICS)
        )
        bronze_messages = bronze_rows.selectExpr(
            "_topic AS topic",
            "_partition AS msg_partition",
            "_offset AS msg_offset",
            "table_name",
            "'bronze' AS destination",
            "_op",
            "folder",
        )
        dead_letters = self.rejects.read(self.spark, DEAD_LETTER_TOPICS).select(
            expr(f"substring(topic, {len(DEAD_LETTER_PREFIX) + 1}) AS topic"),
            "msg_partition",
            "msg_offset",
            wire.table_name().alias("table_name"),
            lit("dead_letter").alias("destination"),
        )
        return union_all([bronze_messages, dead_letters])

    def progress(self) -> DataFrame:
        """Return the message counts by destination and the offset range for each topic partition."""
        return (
            self.read()
            .groupBy("topic", "msg_partition")
            .agg(
                expr("count_if(destination = 'bronze') AS bronze_rows"),
                expr("count_if(destination = 'dead_letter') AS dead_letters"),
                expr("min(msg_offset) AS first_offset"),
                expr("max(msg_offset) + 1 AS next_offset"),
            )
        )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all change messages with message time as ingestion time, and return their destinations."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "ingest"))
    job = BronzeIngest(
        spark,
        dataset.change_topics,
        dataset.registry_path,
        lake,
        ingestion_time="message",
    )
    run_available_now(job)
    return job.read()
