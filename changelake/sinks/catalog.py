"""Publish named tables to the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import files
from changelake.sinks.stored import VersionedTable
from changelake.workspace import is_workspace

DEFAULT_SCHEMA = "silver"


class Schema:
    """A catalog schema whose tables are stored under ``location``.

    Scratch locations are rejected if the catalog is a persistent metastore.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_SCHEMA):
        if spark.conf.get(
            "spark.sql.catalogImplementation"
        ) != "in-memory" and is_workspace(spark, location):
            raise ValueError(
                f"This would point the shared schema {name} at scratch files. Run it without a metastore."
            )
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = name
        self._tables: dict[str, VersionedTable] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(self.location)}"
        )

    def stored(self, table_name: str) -> VersionedTable:
        """Return the versioned table backing ``table_name``, which may not exist yet."""
        return self._tables.setdefault(
            table_name, VersionedTable(self.spark, f"{self.location}/{table_name}")
        )

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and return the stored result.

        The catalog entry is updated only after the write completes, so readers never see partial data.
        """
        stored_table = self.stored(table_name)
        written_df = stored_table.replace(df)
        self._point(table_name, stored_table.location(), written_df)
        return written_df

    def attach(self) -> None:
        """Register the tables that other sessions published here in this session's catalog."""
        for table_name in files.list_dir(self.spark, self.location):
            stored_table = self.stored(table_name)
            if stored_table.exists():
                self._point(table_name, stored_table.location(), stored_table.read())

    def _point(self, table_name: str, location: str, written_df: DataFrame) -> None:
        catalog = self.spark.catalog
        qualified_name = (
            f"{_quote_identifier(self.name)}.{_quote_identifier(table_name)}"
        )
        if catalog.tableExists(qualified_name):
            if self.spark.table(qualified_name).dtypes == written_df.dtypes:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(location)}"
                )
                return
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} has other columns, and dropping it would remove its files."
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(qualified_name, location, "parquet", written_df.schema)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
