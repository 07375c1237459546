"""A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright

from changelake import files
from changelake.operators.frames import any_of, join_null_safe
from changelake.operators.latest import first_per_key
from changelake.sinks.stored import VersionedTable


class KeyedTable(VersionedTable):
    """A base snapshot plus incremental patches, each committed atomically.

    The first column in ``keys`` is an ID. Rows that fail the SQL predicate ``lasting`` are tombstones:
    they only mask earlier versions and are dropped from each new base.
    """

    MAX_PATCHES = 16
    MAX_ID_RANGES = 32

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], lasting: str = "true"
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.lasting = lasting

    def read(self) -> DataFrame:
        """Read the merged table. For small patches, Spark broadcasts their keys and avoids shuffling the base."""
        base, *patches = self.folders() or [self.location()]
        if not patches or self._have_outgrown(patches, base):
            return self._fold([base, *patches])
        unchanged_df = join_null_safe(
            self._scan(base), self._scan(*patches), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._fold(patches))

    def versions_of(self, changes: DataFrame) -> DataFrame:
        """Return all stored versions of the IDs in the cached ``changes``, each with its ``_file``.

        IDs increase over time and recent rows change most often, so a batch's IDs tend to cluster in a
        few ranges. The files are sorted, so Parquet statistics can skip data outside those ranges.
        Spark knows the size of a cached batch and broadcasts its IDs if it is small.
        """
        id_column = col(self.keys[0])
        versions_df = self._versions(self.folders())
        min_max_exprs = F.min(id_column).alias("low"), F.max(id_column).alias("high")
        id_ranges = (
            changes.groupBy(shiftright(id_column, 24))
            .agg(*min_max_exprs)
            .take(self.MAX_ID_RANGES + 1)
        )
        if len(id_ranges) <= self.MAX_ID_RANGES:
            range_filters = [
                (
                    id_column.isNull()
                    if bounds.low is None
                    else id_column.between(bounds.low, bounds.high)
                )
                for bounds in id_ranges
            ]
            versions_df = versions_df.filter(any_of(range_filters))
        return join_null_safe(
            versions_df, changes.select(id_column), self.keys[:1], "left_semi"
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new base snapshot, sorted so that the files cover non-overlapping ID ranges."""
        return super().replace(df.filter(self.lasting).orderBy(self.keys[0]))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows."""
        if not self.exists():
            return self.replace(df)
        self._compact()
        return self._write(df, self.new_folder(first=None))

    def _compact(self) -> None:
        """At ``MAX_PATCHES`` patches, compact them into one, or into a new base if they are large."""
        base, *patches = self.folders()
        if len(patches) < self.MAX_PATCHES:
            return
        if self._have_outgrown(patches, base):
            self.replace(self._fold([base, *patches]))
        else:
            first_version = int(patches[0].rpartition("-")[2])
            self._write(self._fold(patches), self.new_folder(first_version))

    def _have_outgrown(self, patches: Sequence[str], base: str) -> bool:
        """Return whether the patches total at least a quarter of the base's size."""
        return 4 * sum(
            files.size_of(self.spark, patch) for patch in patches
        ) >= files.size_of(self.spark, base)

    def _versions(self, version_dirs: Sequence[str]) -> DataFrame:
        """Read every row in ``version_dirs`` with its ``_file`` path. Paths sort in write order."""
        return self._scan(*version_dirs).withColumn("_file", col("_metadata.file_path"))

    def _fold(self, version_dirs: Sequence[str]) -> DataFrame:
        """Merge ``version_dirs``, keeping the most recently written row per key."""
        if len(version_dirs) == 1:
            return self._scan(*version_dirs)
        return first_per_key(
            self._versions(version_dirs), self.keys, [desc("_file")]
        ).drop("_file")
