"""Running totals updated incrementally from streaming micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changelake.sinks.stored import VersionedTable


class RunningTotals:
    """A persisted table of sums per key. Tracks the last applied batch ID to make updates idempotent."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.stored = VersionedTable(spark, path)
        self.keys = keys

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add the non-key columns of ``increments`` to the totals, skipping batches already applied."""
        if self.stored.exists():
            if not self.stored.read().filter(col("batch_id") >= batch_id).isEmpty():
                return
            increments = increments.unionByName(self.read())
        sum_exprs = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in self.keys
        ]
        totals = increments.groupBy(*self.keys).agg(*sum_exprs)
        self.stored.replace(totals.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def read(self) -> DataFrame:
        return self.stored.read().drop("batch_id")
