"""Publish rejected messages to the dead-letter queue (DLQ) topics and replay them once they can be decoded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from changelake.functions import wire
from changelake.lake import Lake
from changelake.operators.envelopes import PARSE_ERROR, Schemas, filter_accepted, decode
from changelake.operators.frames import union_all
from changelake.operators.latest import first_per_key
from changelake.operators.routing import dead_letters, route
from changelake.operators.skew import ensure_parallelism
from changelake.plans.bronze.load import write_to_bronze, read_bronze_union
from changelake.sources.dataset import Dataset
from changelake.sources.topics import FileTopics
from changelake.tables import CHANGE_TOPICS, DEAD_LETTER_TOPICS, TABLES, Table
from changelake.workspace import cached, new_workspace


def replay(
    dlq_messages: DataFrame, registry: Schemas, lake: Lake
) -> dict[Table, datetime]:
    """Reprocess dead letters, writing accepted ones to bronze and storing the rest with a new error reason.

    A recovered change is ordered by its :func:`~changelake.functions.wire.dead_letter_origin`, so it
    supersedes older changes but not newer ones, as if it had never been rejected. Replaying a message
    again adds no bronze rows. Returns the earliest ingestion time of the recovered changes per table.
    """
    routed = route(dlq_messages, registry, origin=wire.dead_letter_origin())
    # Deduplicate by origin, since a broker may hold several dead letters for the same message.
    with cached(
        first_per_key(routed, ["topic", "origin"], ["msg_offset", "msg_partition"])
    ) as deduped:
        earliest = dict(
            filter_accepted(deduped)
            .groupBy("table_name")
            .agg(F.min("origin.ingested_at"))
            .collect()
        )
        write_to_bronze(deduped, lake, FileTopics(lake.unrecovered), late=True)
    return {table: earliest[table.name] for table in TABLES if table.name in earliest}


def read_replay_outcomes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row per dead letter replayed into ``lake``, read from the stored output.

    A dead letter with origin metadata is listed under its original partition and offset.
    """
    join_keys = ["table_name", "_partition", "_offset"]
    recovered = (
        read_bronze_union(spark, lake)
        .filter(col("_topic").isin(*DEAD_LETTER_TOPICS))
        .selectExpr(*join_keys, "true AS recovered", "_op", "row_id", "_ingested_at")
    )
    origin = wire.dead_letter_origin()
    rejected = FileTopics(lake.unrecovered).read(spark, DEAD_LETTER_TOPICS)
    rejected = rejected.select(
        wire.table_name(), origin["partition"], origin["offset"]
    ).toDF(*join_keys)
    unrecovered = rejected.join(recovered, join_keys, "left_anti").selectExpr(
        *join_keys, "false AS recovered"
    )
    return (
        union_all([recovered, unrecovered])
        .withColumn("_partition", expr("greatest(_partition, -1 - _partition)"))
        .withColumnsRenamed({"_partition": "msg_partition", "_offset": "msg_offset"})
    )


def dead_letter_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected change messages to the DLQ and return them with their error category."""
    dataset = Dataset(spark, data_dir)
    topics = FileTopics(new_workspace(spark, "dead-letters"))
    messages = ensure_parallelism(dataset.messages(*CHANGE_TOPICS), "msg_offset")
    topics.forward(
        dead_letters(
            decode(messages, dataset.registry()).withColumn(
                "origin", wire.message_origin()
            )
        )
    )
    return (
        topics.read(spark, DEAD_LETTER_TOPICS)
        .withColumn("reason", wire.stated_reason())
        .selectExpr(
            "topic AS dlq_topic",
            "msg_partition",
            "msg_offset",
            "msg_value AS raw_value",
            f"IF(startswith(reason, '{PARSE_ERROR}: '), '{PARSE_ERROR}', reason) AS error_reason",
        )
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all dead letters into bronze and report which were recovered."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "replay"))
    replay(dataset.dead_letters(*DEAD_LETTER_TOPICS), dataset.registry(), lake)
    return read_replay_outcomes(spark, lake)
