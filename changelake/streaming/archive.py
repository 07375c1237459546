"""Stream the dead-letter topics into a human-readable archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from changelake import files
from changelake.functions import wire
from changelake.functions.times import (
    hourly_partition_columns,
    format_iso_timestamp,
    current_utc_timestamp,
)
from changelake.lake import Lake
from changelake.session import configured, run_concurrently
from changelake.sinks.appends import PARTITIONED_WRITE_SETTINGS, append_idempotent
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import empty_dataframe
from changelake.sources.topics import Topics
from changelake.streaming.jobs import StreamJob, run_available_now, reading_source
from changelake.tables import DEAD_LETTER_TOPICS, TABLES, Table
from changelake.workspace import cached, new_workspace

RECORD_SCHEMA = "topic string, partition int, offset bigint, error_reason string, raw_value string, archived_at string"


class DeadLetterArchive(StreamJob):
    """Write each dead letter exactly once, as JSON Lines under ``dlq/<table>/year=/month=/day=/hour=``."""

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        lake: Lake,
        batch_size: int | None = None,
    ):
        super().__init__(spark, lake.checkpoint("archive"))
        self.source = source
        self.root = lake.archive_root
        self.batch_size = batch_size

    def stream(self) -> DataFrame:
        dead_letters = self.source.stream(
            self.spark, DEAD_LETTER_TOPICS, self.batch_size
        )
        return dead_letters.withColumn("now", current_utc_timestamp()).select(
            "topic",
            col("msg_partition").alias("partition"),
            col("msg_offset").alias("offset"),
            wire.stated_reason().alias("error_reason"),
            when(wire.value_length() > 0, wire.decode_utf8_lossy("msg_value")).alias(
                "raw_value"
            ),
            format_iso_timestamp("now").alias("archived_at"),
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        partition_columns = hourly_partition_columns(
            "CAST(archived_at AS timestamp_ntz)"
        )

        def archive_table(table: Table) -> None:
            records = batch.filter(col("topic") == table.dead_letter_topic)
            path = f"{self.root}/{table.name}"
            append_idempotent(
                records,
                path,
                partition_columns,
                ["partition", "offset"],
                self.resumed,
                "json",
                ignoreNullFields=False,
            )

        with cached(batch), configured(batch.sparkSession, PARTITIONED_WRITE_SETTINGS):
            with reading_source():
                topics = {
                    topic for (topic,) in batch.select("topic").distinct().collect()
                }
            run_concurrently(
                batch.sparkSession,
                archive_table,
                [table for table in TABLES if table.dead_letter_topic in topics],
            )

    def read(self) -> DataFrame:
        """Return all archived records."""
        if not files.exists(self.spark, self.root):
            return empty_dataframe(self.spark, RECORD_SCHEMA)
        return self.spark.read.json(self.root, RECORD_SCHEMA, recursiveFileLookup=True)


def dead_letter_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all dead letters and return the records read back from the archive."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "archive"))
    job = DeadLetterArchive(spark, dataset.dead_letter_topics, lake)
    run_available_now(job)
    return job.read().select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        wire.table_name().alias("table_name"),
        "error_reason",
        "raw_value",
        "archived_at",
    )
