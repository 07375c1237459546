"""Streaming jobs that keep silver tables up to date. Late-arriving changes are always applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.latest import aggregate_latest_per_key
from changelake.operators.routing import bronze_rows, dead_letters, route
from changelake.plans.silver.merges import merge_history, read_history, read_state
from changelake.plans.silver.models import STATUS_KEY
from changelake.sinks.keyed import KeyedTable
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics, Topics
from changelake.streaming.jobs import BronzeJob, TopicJob, run_available_now
from changelake.tables import ORDERS, PRODUCTS, Table
from changelake.workspace import cached, new_workspace


class CurrentStateJob(BronzeJob):
    """Maintain the current state of a source table from its bronze rows.

    The state store holds the latest change per key, including deletes, and emits only the keys
    updated in each micro-batch, so the cost of a batch is independent of the table size.
    """

    output_mode = "update"
    large_state = True

    def __init__(
        self,
        spark: SparkSession,
        bronze_path: str,
        location: str,
        table: Table = PRODUCTS,
    ):
        super().__init__(spark, bronze_path, location, table)
        self.stored = KeyedTable(spark, f"{location}/state", table.key)

    def stream(self) -> DataFrame:
        return aggregate_latest_per_key(super().stream(), self.table.key)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sorting the first batch triggers a sampling pass. Cache it to avoid updating the state store twice.
        with cached(batch_df):
            self.stored.upsert(batch_df)

    def read(self) -> DataFrame:
        return read_state(self.stored, self.table)


class OrderHistoryFromTopic(TopicJob):
    """Merge the orders topic directly into a status history table, dead-lettering rejected messages."""

    topics = (ORDERS.topic,)

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        registry: str,
        location: str,
        batch_size: int | None = None,
    ):
        super().__init__(spark, source, registry, f"{location}/checkpoint", batch_size)
        self.stored = KeyedTable(spark, f"{location}/history", STATUS_KEY)
        self.rejects = FileTopics(f"{location}/rejects")

    def write_messages(
        self, messages: DataFrame, schemas: Mapping[int, str], batch_id: int
    ) -> None:
        with cached(route(messages, schemas, [ORDERS])) as routed_df:
            self.rejects.forward(dead_letters(routed_df), self.resumed)
            merge_history(self.stored, bronze_rows(routed_df, ORDERS))

    def read(self) -> DataFrame:
        return read_history(self.stored)


def stream_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze products into a current-state table and return its contents."""
    job = CurrentStateJob(
        spark,
        Dataset(spark, data_dir).bronze_path(PRODUCTS),
        new_workspace(spark, "live-products"),
    )
    run_available_now(job)
    return job.read()


def stream_topic_to_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into an empty status history table and return its contents."""
    dataset = Dataset(spark, data_dir)
    job = OrderHistoryFromTopic(
        spark,
        dataset.change_topics,
        dataset.registry_path,
        new_workspace(spark, "live-orders"),
    )
    run_available_now(job)
    return job.read()
