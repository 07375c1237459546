"""Column expressions for Kafka topic names, message values and headers. Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    split,
    struct,
    when,
)

from changelake.functions.times import to_epoch_micros, from_epoch_micros

# Header that holds a dead letter's failure reason.
REASON_HEADER = "kafka_dlt-exception-message"
UNKNOWN_REASON = "unknown"
# Header that holds the rejected message's source position and ingestion time, as "partition:offset:microseconds".
ORIGIN_HEADER = "origin"

# The character that decode_utf8_lossy substitutes for invalid UTF-8 sequences.
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def table_name(topic: str = "topic") -> Column:
    """Extract the table name from a CDC or dead-letter topic: its last segment, lowercased."""
    return expr(f"lower(substring_index({topic}, '.', -1))")


def wire_format(value: str = "msg_value") -> Column:
    """Detect the wire format from the leading bytes: 'null', 'empty', 'json', 'short_frame' or 'avro'.

    An Avro frame consists of the magic byte 0, a four-byte big-endian schema id, and the payload.
    """
    return expr(f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN length({value}) = 0 THEN 'empty'
        WHEN substring({value}, 1, 1) != X'00' THEN 'json'
        WHEN length({value}) < 5 THEN 'short_frame'
        ELSE 'avro'
    END""")


def extract_schema_id(value: str = "msg_value") -> Column:
    """Return the unsigned schema id of an Avro frame, or null for other values."""
    schema_id = expr(f"CAST(conv(hex(substring({value}, 2, 4)), 16, 10) AS bigint)")
    return when(wire_format(value) == "avro", schema_id)


def extract_avro_payload(value: str = "msg_value") -> Column:
    """Return the bytes after the header of an Avro frame."""
    return expr(f"substring({value}, 6)")


def value_length(value: str = "msg_value") -> Column:
    """Return the length of a value, or 0 if it is null."""
    return expr(f"coalesce(length({value}), 0)")


def value_digest(value: str = "msg_value") -> Column:
    """Return the SHA-256 digest of a value, used to avoid shuffling the full payload."""
    return expr(f"unhex(sha2({value}, 256))")


def decode_utf8_lossy(value: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return expr(f"make_valid_utf8(CAST({value} AS string))")


def stated_reason(headers: str = "headers") -> Column:
    """Return the failure reason from a dead letter's last reason header, defaulting to 'unknown'."""
    return coalesce(
        decode_utf8_lossy(_last_header_sql(headers, REASON_HEADER)), lit(UNKNOWN_REASON)
    )


def message_origin(ingested_at: str = "msg_timestamp") -> Column:
    """Build the struct of ``partition``, ``offset`` and ``ingested_at`` used to order changes in bronze."""
    return expr(
        f"struct(msg_partition AS partition, msg_offset AS offset, {ingested_at} AS ingested_at)"
    )


def dead_letter_origin(headers: str = "headers") -> Column:
    """Parse the original message's :func:`message_origin` from a dead letter's headers.

    Dead letters from other producers lack the origin header and fall back to their own timestamp and
    position. Their partition p is mapped to -1 - p so they can't be mistaken for redeliveries from the CDC topic.
    """
    parts = split(decode_utf8_lossy(_last_header_sql(headers, ORIGIN_HEADER)), ":")
    partition, offset, micros = (
        get(parts, i).try_cast(dtype)
        for i, dtype in enumerate(("int", "bigint", "bigint"))
    )
    parsed = {
        "partition": partition,
        "offset": offset,
        "ingested_at": from_epoch_micros(micros),
    }
    has_origin = (
        partition.isNotNull() & offset.isNotNull() & parsed["ingested_at"].isNotNull()
    )
    fallback = message_origin().withField("partition", -1 - col("msg_partition"))
    return when(
        has_origin, struct(*[value.alias(name) for name, value in parsed.items()])
    ).otherwise(fallback)


def build_dead_letter_headers(reason: str, origin: str = "origin") -> Column:
    """Build dead-letter headers from a failure reason and a :func:`message_origin`."""
    origin_text = concat_ws(
        ":",
        f"{origin}.partition",
        f"{origin}.offset",
        to_epoch_micros(f"{origin}.ingested_at"),
    )
    values = {REASON_HEADER: expr(reason), ORIGIN_HEADER: origin_text}
    headers = [
        struct(lit(key).alias("key"), text.cast("binary").alias("value"))
        for key, text in values.items()
    ]
    return array(*headers)


def _last_header_sql(headers: str, key: str) -> str:
    return (
        f"try_element_at(filter({headers}, header -> header.key = '{key}'), -1).value"
    )
