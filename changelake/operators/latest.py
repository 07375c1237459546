"""Deduplicate bronze change records to one row per key.

Spark applies a top-1 window within each input partition before the shuffle, like a partial aggregation,
so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by, struct

from changelake.tables import DELETE, CHANGE_ORDER_COLUMNS


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys are grouped together."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes.

    If all ordering columns tie, a row with a ``_topic`` takes precedence over one from older files without it.
    """
    order_by = (
        (*CHANGE_ORDER_COLUMNS, "_topic")
        if "_topic" in changes.columns
        else CHANGE_ORDER_COLUMNS
    )
    return first_per_key(changes, keys, [desc(column) for column in order_by])


def aggregate_latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`newest` as an aggregation, which a streaming query can maintain in its state store."""
    latest_change = max_by(struct(*changes.columns), struct(*CHANGE_ORDER_COLUMNS))
    return changes.groupBy(*keys).agg(latest_change.alias("change")).select("change.*")


def exclude_deletes(changes: DataFrame) -> DataFrame:
    """Filter out delete records."""
    return changes.filter(f"_op != '{DELETE}'")


def get_current_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, omitting keys whose latest change is a delete."""
    return exclude_deletes(newest(changes, keys))


def deduplicate_messages(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest ingested copy of each message. ``within`` distinguishes the topics of unioned tables."""
    return first_per_key(changes, ["_offset", "_partition", *within], ["_ingested_at"])
