"""Split change messages into typed bronze rows and dead letters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, upper, when

from changelake.functions import wire
from changelake.functions.fields import parse_row, undeclared_fields
from changelake.operators.envelopes import (
    Schemas,
    filter_accepted,
    decode,
    per_table,
    rejected,
)
from changelake.operators.skew import ensure_parallelism
from changelake.tables import (
    DEAD_LETTER_PREFIX,
    TABLES,
    TOPIC_PREFIX,
    Table,
    get_distinct_fields,
)


def route(
    messages: DataFrame,
    registry: Schemas,
    tables: Sequence[Table] = TABLES,
    origin: Column | None = None,
) -> DataFrame:
    """Decode the messages of ``tables`` once for both :func:`bronze_rows` and :func:`dead_letters`.

    Accepted messages keep their typed ``row`` and rejected ones their raw bytes, which makes the result
    compact enough to cache between writes. Both keep their ``origin``, which defaults to the message's
    position and timestamp. If ``messages`` is cached, it is cheap to scan twice, so its Avro frames
    are decoded separately.
    """
    decoded = decode(
        ensure_parallelism(messages, "msg_offset"),
        registry,
        frames_apart=messages.is_cached,
    )
    return decoded.withColumns(
        {
            "origin": wire.message_origin() if origin is None else origin,
            "row": parse_row("payload", get_distinct_fields(tables)),
            "_extra": per_table(
                lambda table: undeclared_fields("payload", table.columns), tables
            ),
            "msg_value": when(isnotnull("error_reason"), col("msg_value")),
        }
    ).drop("headers", "op", "payload", "before", "tx_id")


def bronze_rows(routed: DataFrame, table: Table) -> DataFrame:
    """Return the accepted messages of ``table`` as bronze rows.

    In addition to the bronze columns, ``_topic`` holds the source topic and
    ``_extra`` holds undeclared payload fields as JSON.
    """
    return (
        filter_accepted(routed)
        .filter(col("table_name") == table.name)
        .selectExpr(
            *[f"row.{column}" for column in table.columns],
            "_op",
            "origin.ingested_at AS _ingested_at",
            "origin.partition AS _partition",
            "origin.offset AS _offset",
            "topic AS _topic",
            "_extra",
        )
    )


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Format rejected messages for their dead-letter topics, with the original bytes, error reason and origin."""
    return rejected(decoded).select(
        concat(lit(DEAD_LETTER_PREFIX + TOPIC_PREFIX), upper("table_name")).alias(
            "topic"
        ),
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        "msg_key",
        coalesce("msg_value", lit(b"")).alias("msg_value"),
        wire.build_dead_letter_headers("error_reason").alias("headers"),
    )
