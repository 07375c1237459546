"""Audits of change topic contents, including envelope details that are not available in bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    map_keys,
    size,
    split,
    transform,
    when,
)

from changelake.functions import wire
from changelake.functions.fields import get_field, has_value, read_field, parse_row
from changelake.operators.envelopes import (
    filter_accepted,
    declared_columns,
    decode,
    per_table,
)
from changelake.operators.frames import differing_columns
from changelake.operators.latest import first_per_key
from changelake.operators.sequences import KeyedSequences, offset_blocks
from changelake.operators.skew import ensure_parallelism, has_hot_key
from changelake.sources.dataset import Dataset
from changelake.sources.topics import MESSAGE_ID
from changelake.tables import CHANGE_TOPICS, ORDERS, TABLES, Table, get_distinct_fields

# Excluded from the audit trail because they change with every update.
_UPDATE_AUDIT_COLUMNS = ("modified_at", "modified_by")


def summarize_wire_formats(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count messages and bytes per topic, wire format and Avro schema without decoding payloads."""
    return (
        messages.groupBy(
            "topic",
            wire.wire_format().alias("wire_format"),
            wire.extract_schema_id().alias("schema_id"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum(wire.value_length()).alias("total_bytes"),
        )
        .join(registry, "schema_id", "left")
        .select(
            "topic",
            "wire_format",
            "schema_id",
            "subject",
            "schema_version",
            "messages",
            "total_bytes",
        )
    )


def detect_schema_drift(decoded: DataFrame) -> DataFrame:
    """Report how often and when payload fields are 'undeclared', 'missing' or hold a 'bad_value'.

    Messages are pre-aggregated by payload shape, so only the few distinct shapes are exploded.
    """
    invalid_fields = [
        when(
            read_field("payload", field).isNull()
            & has_value(get_field("payload", field.name)),
            field.name,
        )
        for field in get_distinct_fields(TABLES)
    ]
    shapes = (
        filter_accepted(decoded)
        .groupBy(
            "table_name",
            map_keys("payload").alias("sent"),
            concat_ws(",", *invalid_fields).alias("unreadable"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("since"),
            F.max("msg_timestamp").alias("until"),
        )
    )
    actual_fields = transform("sent", lower)
    declared_fields = declared_columns()
    findings = {
        "undeclared": array_except(actual_fields, declared_fields),
        "missing": array_except(declared_fields, actual_fields),
        "bad_value": array_intersect(declared_fields, split("unreadable", ",")),
    }
    return (
        shapes.withColumns(findings)
        .unpivot(
            ["table_name", "messages", "since", "until"],
            list(findings),
            "finding",
            "field_names",
        )
        .withColumn("field_name", explode("field_names"))
        .groupBy("table_name", "field_name", "finding")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
    )


def changed_columns(decoded: DataFrame) -> DataFrame:
    """List the columns whose typed values changed in each update with both before and after images."""
    audited_fields = [
        field
        for field in get_distinct_fields(TABLES)
        if field.name not in _UPDATE_AUDIT_COLUMNS
    ]

    def diff_images(table: Table) -> Column:
        return differing_columns(
            "old",
            "new",
            [name for name in table.columns if name not in _UPDATE_AUDIT_COLUMNS],
        )

    return (
        decoded.filter("_op = 'u' AND size(before) > 0")
        .withColumns(
            {
                "old": parse_row("before", audited_fields),
                "new": parse_row("payload", audited_fields),
            }
        )
        .select(
            "table_name",
            "msg_partition",
            "msg_offset",
            per_table(lambda table: col("new")[table.id_column]).alias("row_id"),
            per_table(diff_images).alias("changed_columns"),
        )
    )


def find_before_image_mismatches(decoded_orders: DataFrame) -> DataFrame:
    """Find order messages whose before image differs from the after image of that order's previous message."""
    changes = filter_accepted(decoded_orders).select(
        "msg_partition",
        "msg_offset",
        "op",
        wire.value_digest().alias("digest"),
        parse_row("payload", ORDERS.fields).alias("row"),
        when(size("before") > 0, parse_row("before", ORDERS.fields)).alias("found"),
    )
    deduped = first_per_key(
        changes, ["digest", "msg_partition"], ["msg_offset"]
    ).selectExpr(
        "msg_partition",
        "msg_offset",
        "row.order_id",
        "found",
        "IF(op = 'd', NULL, row) AS left_behind",
    )
    return (
        KeyedSequences(
            ["order_id", "msg_partition"], ["msg_offset"], offset_blocks("msg_offset")
        )
        .with_previous(
            deduped.filter("order_id IS NOT NULL"), "msg_offset", "left_behind"
        )
        .filter(
            "previous IS NOT NULL AND found IS NOT NULL AND NOT (previous.left_behind <=> found)"
        )
        .selectExpr(
            "msg_partition",
            "msg_offset",
            "order_id",
            "previous.msg_offset AS previous_offset",
            "previous.left_behind.order_status AS expected_status",
            "found.order_status AS found_status",
        )
    )


def classify_tombstones(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Flag whether each tombstone (null-valued message) directly follows a valid delete for its key.

    Messages are classified during the scan, so the sort by key carries flags instead of payloads.
    """
    filtered = messages.filter("msg_key IS NOT NULL OR msg_value IS NULL")
    keys = ["msg_key", "msg_partition", "topic"]
    flagged = decode(ensure_parallelism(filtered, "msg_offset"), registry).selectExpr(
        *MESSAGE_ID,
        "msg_key",
        "msg_value IS NULL AS is_tombstone",
        "_op IS NOT NULL AND op <=> 'd' AS is_delete",
    )
    return (
        KeyedSequences(
            keys,
            ["msg_offset"],
            offset_blocks("msg_offset") if has_hot_key(messages, keys) else None,
        )
        .with_previous(flagged, "msg_offset", "is_delete")
        .filter("is_tombstone")
        .selectExpr(
            *MESSAGE_ID,
            "IF(msg_key IS NULL, NULL, previous.msg_offset) AS previous_offset",
            "msg_key IS NOT NULL AND previous.is_delete <=> true AS follows_delete",
        )
    )


def summarize_transactions(decoded: DataFrame) -> DataFrame:
    """Return one row per source transaction, counting duplicate messages as a single change."""
    changes = (
        filter_accepted(decoded)
        .filter("tx_id IS NOT NULL")
        .groupBy("tx_id", "table_name", "op", wire.value_digest())
        .agg(F.min("msg_timestamp").alias("sent"))
    )
    # Count topics with a bitmask to avoid the extra shuffle of a distinct count.
    topic_bit = per_table(lambda table: lit(1 << TABLES.index(table)))
    return changes.groupBy("tx_id").agg(
        count("*").alias("changes"),
        expr("count_if(op = 'd') AS deletes"),
        bit_count(bit_or(topic_bit)).cast("bigint").alias("tables_touched"),
        F.min("sent").alias("first_sent"),
        F.max("sent").alias("last_sent"),
    )


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, *topics: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return decode(
        ensure_parallelism(dataset.messages(*topics), "msg_offset"), dataset.registry()
    )


def wire_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wire formats and schema versions on each topic, including unregistered schemas."""
    dataset = Dataset(spark, data_dir)
    return summarize_wire_formats(dataset.messages(), dataset.registry())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between payloads and the declared columns of their tables."""
    return detect_schema_drift(_read_decoded_messages(spark, data_dir, *CHANGE_TOPICS))


def update_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of the updates on all change topics."""
    return changed_columns(_read_decoded_messages(spark, data_dir, *CHANGE_TOPICS))


def before_image_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets in the orders topic where a change was lost or arrived out of order."""
    return find_before_image_mismatches(
        _read_decoded_messages(spark, data_dir, ORDERS.topic)
    )


def tombstone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tombstones follow a delete and which are orphaned."""
    dataset = Dataset(spark, data_dir)
    return classify_tombstones(dataset.messages(*CHANGE_TOPICS), dataset.registry())


def source_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes and tables in each source transaction to identify bulk and cross-table commits."""
    return summarize_transactions(
        _read_decoded_messages(spark, data_dir, *CHANGE_TOPICS)
    )
