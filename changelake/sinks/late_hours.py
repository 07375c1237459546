"""Track hourly bronze partitions that received late data, for jobs that have already read past them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake import files
from changelake.functions.times import hour_start
from changelake.sources.parquet import scan_all


@dataclass(frozen=True)
class LatePartitionTracker:
    """A log of late writes, stored in a hidden directory of the table.

    Each consumer records the entries it has processed in its own checkpoint directory.
    """

    spark: SparkSession
    bronze_path: str

    def note(self, df: DataFrame) -> None:
        """Record the ingestion hours of the newly written bronze rows in ``df``."""
        hours_df = df.select(
            hour_start("date(_ingested_at)", "hour(_ingested_at)").alias("hour")
        ).distinct()
        hours_df.coalesce(1).write.parquet(self._path(uuid.uuid4().hex))

    def unseen(self, checkpoint_dir: str) -> list[str]:
        entry_ids = set(files.list_dir(self.spark, self._path(""))) - set(
            files.list_dir(self.spark, checkpoint_dir)
        )
        return [
            entry_id
            for entry_id in sorted(entry_ids)
            if files.exists(self.spark, f"{self._path(entry_id)}/_SUCCESS")
        ]

    def hours_in(self, entry_ids: Sequence[str]) -> list[datetime]:
        hours_df = scan_all(
            self.spark,
            [self._path(entry_id) for entry_id in entry_ids],
            "hour timestamp_ntz",
        )
        return [hour for (hour,) in hours_df.distinct().collect()]

    def mark_seen(self, checkpoint_dir: str, entry_ids: Sequence[str]) -> None:
        for entry_id in entry_ids:
            files.touch(self.spark, f"{checkpoint_dir}/{entry_id}")

    def _path(self, entry_id: str) -> str:
        return f"{self.bronze_path}/_late/{entry_id}"
