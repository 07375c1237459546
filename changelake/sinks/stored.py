"""Versioned Parquet tables that are replaced atomically.

Every write goes to a new version directory, which is committed once Spark writes its ``_SUCCESS``
marker. An interrupted write therefore leaves the table unchanged, and active readers keep their
files. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake import files
from changelake.functions.times import to_naive_utc, hourly_partition_columns
from changelake.sinks.appends import append_partitioned

# A directory's name encodes the last and first versions that it covers.
_VERSION_DIR_PATTERN = re.compile(r"(?P<last>\d{10})-from-(?P<first>\d+)")


class VersionedTable:
    """A table that is fully replaced on each write.

    A stream writes thousands of versions a day. Of the versions written by this instance, the last
    ``KEPT_VERSIONS`` superseded ones are retained for slow readers and older ones are deleted.
    Directories from other runs are never deleted; :meth:`superseded` lists them.
    """

    KEPT_VERSIONS = 40

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._own_folders: list[str] = []

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        return self._scan(self.location())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored result."""
        return self._write(df, self.new_folder())

    def replace_hourly(self, bronze: DataFrame, **options: object) -> str:
        """Replace the table's contents with ``bronze``, partitioned by hour, and return the new location."""
        version_dir = self.new_folder()
        append_partitioned(
            bronze, version_dir, hourly_partition_columns("_ingested_at"), **options
        )
        self._own_folders.append(version_dir)
        return version_dir

    def location(self) -> str:
        """Return the directory of the latest committed full snapshot."""
        active_dirs = self.folders()
        if not active_dirs:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return active_dirs[0]

    def new_folder(self, first: int | None = 0) -> str:
        """Return the path for the next write, which supersedes versions from ``first`` onward (none if ``None``)."""
        attempts = self._attempts()
        next_version = int(attempts[-1]["last"]) + 1 if attempts else 1
        return f"{self.path}/{next_version:010d}-from-{next_version if first is None else first}"

    def folders(self) -> list[str]:
        """Return the committed directories that make up the current table, oldest first."""
        active_dirs = []
        min_covered_version = float("inf")
        for attempt in reversed(self._attempts()):
            version_dir = f"{self.path}/{attempt[0]}"
            if int(attempt["last"]) < min_covered_version and files.exists(
                self.spark, f"{version_dir}/_SUCCESS"
            ):
                active_dirs.append(version_dir)
                min_covered_version = int(attempt["first"])
        return active_dirs[::-1]

    def superseded(self) -> list[str]:
        """Return the directories that can be deleted once no reader is using them."""
        active_dirs = self.folders()
        all_dirs = [f"{self.path}/{attempt[0]}" for attempt in self._attempts()]
        return [
            path
            for path in all_dirs
            if active_dirs and path < active_dirs[-1] and path not in active_dirs
        ]

    def remove_own_old_versions(self, num_retained: int = 0) -> None:
        """Delete the superseded directories written by this instance, except for the last ``num_retained``."""
        if len(self._own_folders) <= num_retained:
            return
        superseded_dirs = set(self.superseded())
        own_superseded_dirs = [
            version_dir
            for version_dir in self._own_folders
            if version_dir in superseded_dirs
        ]
        for version_dir in own_superseded_dirs[
            : max(len(own_superseded_dirs) - num_retained, 0)
        ]:
            files.remove_dir(self.spark, version_dir)
            self._own_folders.remove(version_dir)

    def _attempts(self) -> list[re.Match]:
        return [
            match
            for name in files.list_dir(self.spark, self.path)
            if (match := _VERSION_DIR_PATTERN.fullmatch(name))
        ]

    def _write(self, df: DataFrame, version_dir: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(version_dir)
        self._schema = df.schema
        self._own_folders.append(version_dir)
        self.remove_own_old_versions(self.KEPT_VERSIONS)
        return self._scan(version_dir)

    def _scan(self, *version_dirs: str) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*version_dirs)


@dataclass(frozen=True)
class HighWaterMark:
    """A monotonically increasing timestamp, persisted in the names of empty marker files."""

    spark: SparkSession
    path: str

    def read(self) -> datetime | None:
        markers = files.list_dir(self.spark, self.path)
        return (
            datetime.fromisoformat(markers[-1].replace("_", ":")) if markers else None
        )

    def advance(self, timestamp: datetime) -> None:
        marker = (
            to_naive_utc(timestamp).isoformat(timespec="microseconds").replace(":", "_")
        )
        files.touch(self.spark, f"{self.path}/{marker}")
