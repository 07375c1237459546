"""End-to-end refresh: ingest topics into bronze, archive dead letters, then build and validate silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from changelake.functions import wire
from changelake.lake import Lake
from changelake.operators.frames import union_all
from changelake.plans.bronze.load import read_bronze_union, read_full_bronze
from changelake.plans.quality.checks import run_checks
from changelake.plans.silver.models import publish_silver
from changelake.session import run_concurrently
from changelake.sinks.catalog import DEFAULT_SCHEMA, Schema
from changelake.sources.dataset import Dataset
from changelake.streaming.archive import DeadLetterArchive
from changelake.streaming.ingest import BronzeIngest
from changelake.streaming.jobs import run_available_now
from changelake.tables import ORDERS, TABLES, Table
from changelake.workspace import new_workspace


def refresh(
    ingest: BronzeIngest,
    historical_bronze: Mapping[Table, DataFrame] | None = None,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Run every stage on the available data and return summary metrics for each silver table.

    ``historical_bronze`` holds changes ingested elsewhere before the cutover to ``ingest``. They are
    read in place. Check results are written as reports in the lake. Both streams resume from
    their checkpoints, so a rerun doesn't ingest anything twice.
    """
    spark, lake = ingest.spark, ingest.lake
    archive = DeadLetterArchive(spark, ingest.rejects, lake)
    run_available_now(ingest)
    if ingest.rejects.exists(spark):
        run_available_now(archive)

    bronze = read_full_bronze(spark, lake, historical_bronze)
    schema = Schema(spark, lake.silver_root, schema_name)
    silver, metrics = zip(
        *run_concurrently(
            spark,
            lambda table: _publish_with_metrics(bronze[table], table, schema),
            TABLES,
        )
    )
    run_checks(spark, dict(zip(TABLES, silver)), lake)
    events = union_all(
        [
            read_bronze_union(spark, lake).selectExpr(
                "table_name", "true AS is_landed"
            ),
            archive.read().select(
                wire.table_name().alias("table_name"), lit(True).alias("is_dead")
            ),
            *metrics,
        ]
    )
    return events.groupBy(expr("concat('stg_', table_name) AS tbl")).agg(
        count("is_landed").alias("landed"),
        count("is_dead").alias("dead_letters"),
        count("changed_at").alias("silver_rows"),
        F.sum("refreshed_rows").alias("refreshed_rows"),
        F.max("changed_at").alias("newest_change"),
    )


def _publish_with_metrics(
    bronze: DataFrame, table: Table, schema: Schema
) -> tuple[DataFrame, DataFrame]:
    """Publish a silver table and return it with its metric rows.

    The refreshed row count can't be derived from the table, so it is observed during the write.
    """
    observation = Observation()
    new_row_count = count("_topic").alias("new")
    published = publish_silver(
        bronze,
        table,
        schema,
        watch=lambda changes: changes.observe(observation, new_row_count),
    )
    changed_at_col = "status_updated_at" if table is ORDERS else "last_seen_at"
    # Spark optimizes the observation away when the plan turns out to be empty.
    refreshed_count = 0 if published.isEmpty() else observation.get["new"]
    metrics = [
        published.selectExpr(f"{changed_at_col} AS changed_at"),
        schema.spark.sql(f"SELECT {refreshed_count}L AS refreshed_rows"),
    ]
    return published, union_all(metrics).withColumn("table_name", lit(table.name))


def topics_to_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver from the pending messages and return per-table change metrics."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "refresh"))
    ingest = BronzeIngest(
        spark,
        dataset.change_topics,
        dataset.registry_path,
        lake,
        ingestion_time="message",
    )
    return refresh(ingest, dataset.bronze_tables())
