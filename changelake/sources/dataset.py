"""A directory containing all job inputs, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake import files
from changelake.lake import Lake
from changelake.sources.bronze import read_bronze
from changelake.sources.parquet import scan
from changelake.sources.registry import read_registry
from changelake.sources.topics import MESSAGE_SCHEMA, FileTopics, filter_topics
from changelake.tables import TABLES, Table

# Default snapshot time of a dataset's latest extracts. Queries can override it.
EXTRACT_TIME = datetime(2024, 12, 23)


@dataclass(frozen=True)
class Dataset:
    """Readers with explicit schemas for the inputs in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def bronze_path(self, table: Table) -> str:
        """Return the path to ``bronze_<table>.parquet``, or to the hourly partitioned table if the dataset is a lake."""
        lake = Lake(self.folder)
        return (
            lake.bronze(table)
            if files.exists(self.spark, lake.bronze_root)
            else self.path(f"bronze_{table.name}")
        )

    def bronze(
        self,
        table: Table,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> DataFrame:
        return read_bronze(self.spark, self.bronze_path(table), table, since, before)

    def bronze_tables(self, tables: Sequence[Table] = TABLES) -> dict[Table, DataFrame]:
        return {table: self.bronze(table) for table in tables}

    def extract(self, table: Table, prior: bool = False) -> DataFrame:
        """Read the latest full extract of a source table, or the previous one if ``prior`` is set."""
        name = f"source_{table.name}_prior" if prior else f"source_{table.name}"
        return scan(self.spark, self.path(name), table.row_schema)

    @property
    def change_topics(self) -> FileTopics:
        return FileTopics(self.path("cdc_messages"))

    @property
    def dead_letter_topics(self) -> FileTopics:
        return FileTopics(self.path("dlq_messages"))

    def messages(self, *topics: str) -> DataFrame:
        """Read the CDC messages for ``topics``. Defaults to all topics, including heartbeats."""
        return filter_topics(
            scan(self.spark, self.change_topics.path, MESSAGE_SCHEMA), topics
        )

    def dead_letters(self, *topics: str) -> DataFrame:
        """Read the dead-letter messages for ``topics``. Defaults to all topics."""
        return filter_topics(
            scan(self.spark, self.dead_letter_topics.path, MESSAGE_SCHEMA), topics
        )

    @property
    def registry_path(self) -> str:
        return self.path("schema_registry")

    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.registry_path)
