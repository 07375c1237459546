"""Schema evolution: propagate new source columns to the silver tables.

Bronze retains undeclared payload fields, so new columns can be backfilled from changes already
ingested. Only fields in the schema registry become columns; unregistered payload fields never do.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from changelake.lake import Lake
from changelake.operators.frames import union_all
from changelake.operators.routing import route
from changelake.plans.bronze.load import write_to_bronze, read_full_bronze
from changelake.plans.silver.models import (
    COMMON_KEY_SCHEMA,
    select_common_keys,
    publish_silver,
)
from changelake.session import run_concurrently
from changelake.sinks.catalog import Schema
from changelake.sources.dataset import Dataset
from changelake.sources.parquet import empty_dataframe
from changelake.tables import TABLES, Table
from changelake.workspace import new_workspace

_ADDED_VALUES_SCHEMA = f"{COMMON_KEY_SCHEMA}, column_name string, column_value string"


def detect_new_columns(registry: DataFrame) -> dict[Table, list[str]]:
    """Return the row fields in each table's latest envelope schema that bronze doesn't declare.

    Tables without new fields are omitted.
    """
    subjects = {f"{table.topic}-value": table for table in TABLES}
    versions = registry.filter(col("subject").isin(*subjects))
    latest_schemas = versions.groupBy("subject").agg(
        max_by("schema_text", "schema_version")
    )
    new_columns = {
        subjects[subject]: [
            name
            for name in _image_fields(schema_text)
            if name not in subjects[subject].bronze_columns
        ]
        for subject, schema_text in sorted(latest_schemas.collect())
    }
    return {table: names for table, names in new_columns.items() if names}


def widen_silver(
    bronze: Mapping[Table, DataFrame], gained: Mapping[Table, list[str]], schema: Schema
) -> dict[Table, DataFrame]:
    """Publish and return the silver tables with the new columns in ``gained`` appended as strings.

    Each value comes from the change that produced the row. Later rebuilds keep the columns.
    """

    def evolve_table(table: Table) -> DataFrame:
        return publish_silver(bronze[table], table, schema, gained[table])

    return dict(zip(gained, run_concurrently(schema.spark, evolve_table, gained)))


def _image_fields(envelope_schema: str) -> list[str]:
    """Return the distinct lowercase field names of the ``before`` and ``after`` record schemas."""
    names = []
    for field in json.loads(envelope_schema)["fields"]:
        if field["name"] in ("before", "after"):
            union_branches = (
                field["type"] if isinstance(field["type"], list) else [field["type"]]
            )
            records = [branch for branch in union_branches if isinstance(branch, dict)]
            names += [
                column["name"].lower()
                for record in records
                for column in record.get("fields", [])
            ]
    return list(dict.fromkeys(names))


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages for tables with new columns, evolve their silver schemas, and return the added values."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "evolution"))
    new_columns = detect_new_columns(dataset.registry())
    value_dfs = [empty_dataframe(spark, _ADDED_VALUES_SCHEMA)]
    if new_columns:
        messages = dataset.messages(*[table.topic for table in new_columns])
        write_to_bronze(
            route(messages, dataset.registry(), list(new_columns)), lake, rejects=None
        )
    bronze = read_full_bronze(spark, lake, dataset.bronze_tables(list(new_columns)))
    for table, df in widen_silver(
        bronze, new_columns, Schema(spark, lake.silver_root)
    ).items():
        map_args = ", ".join(f"'{name}', `{name}`" for name in new_columns[table])
        value_dfs.append(
            select_common_keys(
                df, table, f"explode(map({map_args})) AS (column_name, column_value)"
            )
        )
    return union_all(value_dfs)
