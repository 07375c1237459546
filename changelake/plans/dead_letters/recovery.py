"""Replay dead letters into bronze and merge the recovered changes into the silver tables.

A recovered change can only be superseded by one ingested at the same time or later. Ranking is therefore
limited to the recovered keys, in the hourly partitions from the earliest recovered change onward.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from changelake.lake import Lake
from changelake.operators.envelopes import Schemas
from changelake.operators.frames import join_null_safe, union_all
from changelake.operators.latest import exclude_deletes, newest
from changelake.plans.dead_letters.replay import replay
from changelake.plans.silver.models import (
    COMMON_KEY_SCHEMA,
    get_added_columns,
    select_common_keys,
    select_silver_columns,
    silver_key,
    with_order_created_at,
)
from changelake.session import run_concurrently
from changelake.sinks.catalog import DEFAULT_SCHEMA, Schema
from changelake.sinks.stored import VersionedTable
from changelake.sources.bronze import filter_by_ingestion_time, scan_between
from changelake.sources.parquet import empty_dataframe
from changelake.tables import DELETE, ORDERS, Table
from changelake.workspace import materialize, new_workspace

_REPORT_SCHEMA = f"{COMMON_KEY_SCHEMA}, effect string, _partition int, _offset bigint"


def recover(
    dead_letters_df: DataFrame,
    registry: Schemas,
    lake: Lake,
    historical_bronze: Mapping[Table, DataFrame] | None = None,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Replay dead letters into bronze and merge the recovered changes into the silver tables of ``lake``.

    Writes and returns a report with one row per silver row 'added', 'replaced' or 'removed', including the
    partition and offset of the applied change. ``historical_bronze`` holds changes ingested outside the lake.
    Retries and reruns write no duplicates to bronze and produce the same silver state.
    """
    spark = dead_letters_df.sparkSession
    schema = Schema(spark, lake.silver_root, schema_name)
    start_times = replay(dead_letters_df, registry, lake)

    def read_changes_since(table: Table, since: datetime) -> DataFrame:
        bronze_df = scan_between(
            spark, lake.bronze(table), table.landed_schema, since, None
        )
        historical_df = (historical_bronze or {}).get(table)
        return (
            bronze_df
            if historical_df is None
            else union_all(
                [bronze_df, filter_by_ingestion_time(historical_df, since, None)]
            )
        )

    def merge_table(table: Table) -> DataFrame:
        recovered_df = _get_latest_recovered_changes(
            read_changes_since(table, start_times[table]), table
        )
        return _apply_recovered_changes(
            materialize(recovered_df, new_workspace(spark, "recovered")), table, schema
        )

    reports = run_concurrently(spark, merge_table, start_times)
    return VersionedTable(spark, lake.report("recovery")).replace(
        union_all([empty_dataframe(spark, _REPORT_SCHEMA), *reports])
    )


def _get_latest_recovered_changes(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Return the recovered changes that are the latest change for their silver key."""
    changes_df = exclude_deletes(bronze_df) if table is ORDERS else bronze_df
    key = silver_key(table)
    is_recovered = col("_topic") == table.dead_letter_topic
    recovered_keys = changes_df.filter(is_recovered).select(*key).distinct()
    return newest(
        join_null_safe(changes_df, recovered_keys, key, "left_semi"), key
    ).filter(is_recovered)


def _apply_recovered_changes(
    recovered_df: DataFrame, table: Table, schema: Schema
) -> DataFrame:
    """Apply recovered upserts and deletes to the silver table, publish it, and return the effect of each change."""
    silver_df = schema.stored(table.silver_name).read()
    key = silver_key(table)
    non_deletes_df = exclude_deletes(recovered_df).withColumn(
        "order_created_at", lit(None)
    )
    upserts_df = select_silver_columns(
        non_deletes_df, table, get_added_columns(schema, table)
    )
    recovered_ids = recovered_df.select(table.id_column)
    unaffected_df, affected_df = (
        join_null_safe(silver_df, recovered_ids, recovered_ids.columns, how)
        for how in ("left_anti", "left_semi")
    )
    merged_df = union_all(
        [
            join_null_safe(affected_df, recovered_df.select(*key), key, "left_anti"),
            upserts_df,
        ]
    )
    if table is ORDERS:
        merged_df = with_order_created_at(merged_df)
    schema.publish(table.silver_name, unaffected_df.unionByName(merged_df))

    effect_expr = f"CASE WHEN _op != '{DELETE}' THEN IF(was_there, 'replaced', 'added') WHEN was_there THEN 'removed' END"
    joined_df = join_null_safe(
        recovered_df, silver_df.selectExpr(*key, "true AS was_there"), key, "left"
    )
    report_df = select_common_keys(
        joined_df, table, f"{effect_expr} AS effect", "_partition", "_offset"
    )
    return report_df.filter("effect IS NOT NULL")
