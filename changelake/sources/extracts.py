"""Read full extracts of source tables, from files or directly from the database."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from changelake.sources.parquet import scan
from changelake.tables import Table


def read_extract(spark: SparkSession, source_uri: str, table: Table) -> DataFrame:
    """Read all rows of ``table`` from the database for a ``jdbc:`` URI, or from Parquet files otherwise."""
    if source_uri.startswith("jdbc:"):
        return read_database_table(spark, source_uri, table)
    return scan(spark, source_uri, table.row_schema)


def read_database_table(
    spark: SparkSession, url: str, table: Table, num_partitions: int = 16
) -> DataFrame:
    """Read ``table`` from the APP schema over JDBC, partitioned by ID range and cast to its declared types.

    Credentials come from the SOURCE_DB_USER and SOURCE_DB_PASSWORD environment variables.
    """
    env_vars = {"user": "SOURCE_DB_USER", "password": "SOURCE_DB_PASSWORD"}
    properties = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    properties |= {"preferTimestampNTZ": "true", "fetchsize": "10000"}
    table_name = f"APP.{table.name.upper()}"
    id_column = table.id_column.upper()
    bounds_query = f"(SELECT MIN({id_column}) AS LOW, MAX({id_column}) AS HIGH FROM {table_name}) ID_RANGE"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        table_name,
        id_column,
        int(min_id or 0),
        int(max_id or 0),
        num_partitions,
        properties=properties,
    )
    return df.selectExpr(
        *[
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        ]
    )
