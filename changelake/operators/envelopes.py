"""Decode change data capture (CDC) messages.

Each message value is a JSON or framed Avro envelope with an ``op`` and the row images
``before`` and ``after``. Its payload is ``before`` for a delete and ``after`` otherwise. A message
is accepted if it decodes to an object whose payload is a non-empty object.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    format_string,
    is_valid_utf8,
    isnull,
    lit,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from changelake.functions import wire
from changelake.functions.avro import avro_to_json
from changelake.functions.fields import IMAGE_TYPE, read_text
from changelake.functions.json_text import once, with_parsed_json
from changelake.tables import DELETE, TABLES, Table

# A schema registry table, or a mapping from schema ID to Avro schema text.
Schemas = DataFrame | Mapping[int, str]

PARSE_ERROR = "ParseError"

# A registry with up to this many schemas (a few megabytes) is sent to the tasks in full.
MAX_SHIPPED_SCHEMAS = 1000

# JSON values treated as a missing payload, as serialized by to_json.
_BLANK_PAYLOADS = ("null", "{}", "[]", '""', "0", "0.0", "-0.0", "false")


def decode(
    messages: DataFrame, registry: Schemas, frames_apart: bool = False
) -> DataFrame:
    """Add each message's decoded fields or rejection reason. Malformed values never raise an error.

    Adds these columns:

    - ``table_name``: the table that the topic maps to
    - ``error_reason``: null for accepted messages
    - ``op``: the raw op from the envelope
    - ``_op``: 'delete' for op 'd', 'r' if the op is missing, otherwise the op; null for rejected messages
    - ``payload``, ``before``: row images for :mod:`changelake.functions.fields`, null if not objects
    - ``tx_id``: the source transaction ID

    Only the bytes of Avro frames are sent to Python. With ``frames_apart``, the other rows bypass
    that stage entirely, at the cost of scanning ``messages`` twice.
    """
    before, after = (
        try_variant_get("_parsed", f"$[0].{image}", IMAGE_TYPE)
        for image in ("before", "after")
    )
    op = col("op")
    normalized_op = when(op == "d", DELETE).when(op != "", op).otherwise("r")
    is_accepted = size("payload") > 0
    return (
        messages.transform(
            _with_json_payload, resolve_schemas(messages, registry), frames_apart
        )
        .transform(with_parsed_json, "_json", "_parsed")
        .withColumn("op", try_variant_get("_parsed", "$[0].op", "string"))
        .withColumn("payload", once(when(op == "d", before).otherwise(after)))
        .select(
            *messages.columns,
            wire.table_name().alias("table_name"),
            when(is_accepted, None)
            .otherwise(_rejection_reason())
            .alias("error_reason"),
            "op",
            when(is_accepted, normalized_op).alias("_op"),
            "payload",
            before.alias("before"),
            read_text(try_variant_get("_parsed", "$[0].source.txId", "variant")).alias(
                "tx_id"
            ),
        )
    )


def resolve_schemas(messages: DataFrame, registry: Schemas) -> Mapping[int, str]:
    """Return schema texts by ID. For a large registry table, collect only those referenced by ``messages``."""
    if not isinstance(registry, DataFrame):
        return registry
    schemas = registry.select("schema_id", "schema_text")
    schema_rows = schemas.take(MAX_SHIPPED_SCHEMAS + 1)
    if len(schema_rows) > MAX_SHIPPED_SCHEMAS:
        referenced_ids = messages.select(
            wire.extract_schema_id().alias("schema_id")
        ).distinct()
        schema_rows = schemas.join(referenced_ids, "schema_id", "left_semi").collect()
    return dict(schema_rows)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter("_op IS NOT NULL")


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter("_op IS NULL")


def per_table(
    build_expr: Callable[[Table], Column], tables: Sequence[Table] = TABLES
) -> Column:
    """Return a column that evaluates ``build_expr(table)`` for each decoded message's table."""
    return coalesce(
        *[
            when(expr(f"table_name = '{table.name}'"), build_expr(table))
            for table in tables
        ]
    )


def declared_columns() -> Column:
    """Return the declared column names of each decoded message's table."""
    return per_table(lambda table: lit(table.columns))


def _with_json_payload(
    messages: DataFrame, schemas: Mapping[int, str], frames_apart: bool
) -> DataFrame:
    """Add ``_json``: the message value as a string, or its Avro frame converted to JSON."""
    schema_id = col("_schema_id")
    is_registered = schema_id.isNotNull() & schema_id.isin(*schemas)
    messages = messages.withColumn("_schema_id", wire.extract_schema_id())
    messages = messages.withColumn(
        "_is_unregistered", schema_id.isNotNull() & ~is_registered
    )
    plain_json = when(schema_id.isNull(), col("msg_value")).cast("string")
    if not schemas:
        return messages.withColumn("_json", plain_json)
    avro_json = avro_to_json(
        when(is_registered, wire.extract_avro_payload()), schema_id, schemas
    ).cast("string")
    if not frames_apart:
        return messages.withColumn("_json", coalesce(plain_json, avro_json))
    avro_messages = messages.filter(is_registered).withColumn("_json", avro_json)
    return avro_messages.union(
        messages.filter(~is_registered).withColumn("_json", plain_json)
    )


@cache
def _rejection_reason() -> Column:
    """Return the first matching rejection reason. Dead-letter consumers depend on this exact wording."""
    is_delete = col("op") == "d"
    payload_path = when(is_delete, "$[0].before").otherwise("$[0].after")
    payload_text = to_json(try_variant_get("_parsed", payload_path, "variant"))
    envelope_type = _json_type_name(lit("$[0]"))
    payload_type = _json_type_name(payload_path)
    return (
        when(isnull("msg_value"), "null message value")
        .when(
            isnull("_parsed"),
            format_string(f"{PARSE_ERROR}: %s", _parse_error_detail()),
        )
        .when(
            envelope_type != "dict",
            format_string("envelope is not a dict (got %s)", envelope_type),
        )
        .when(
            ~payload_text.isin(*_BLANK_PAYLOADS),
            format_string("payload is not a dict (got %s)", payload_type),
        )
        .when(is_delete, "delete op missing 'before' payload")
        .otherwise(
            format_string("no 'after' payload for op='%s'", coalesce("op", lit("None")))
        )
    )


def _parse_error_detail() -> Column:
    """Describe why a message value failed to decode."""
    schema_id = col("_schema_id")
    return (
        when(wire.wire_format() == "empty", "empty value")
        .when(wire.wire_format() == "short_frame", "short frame")
        .when(col("_is_unregistered"), format_string("unknown schema %d", schema_id))
        .when(
            isnull("_json"),
            format_string("unreadable Avro data of schema %d", schema_id),
        )
        .when(is_valid_utf8("_json"), "not exactly one JSON value")
        .otherwise("invalid UTF-8")
    )


def _json_type_name(path: Column) -> Column:
    """Return the Python type name of the JSON value at ``path``. Only the raw text distinguishes 1.0 from 1."""
    type_names = expr(
        "map('OBJECT', 'dict', 'ARRAY', 'list', 'STRING', 'str', 'BOOLEAN', 'bool', 'VOID', 'NoneType')"
    )
    json_type = substring_index(
        schema_of_variant(try_variant_get("_parsed", path, "variant")), "<", 1
    )
    number_text = call_function(
        "get_json_object", expr("concat('[', _json, ']')"), path
    )
    number_type = when(number_text.rlike("^-?[0-9]+$"), "int").otherwise("float")
    return coalesce(try_element_at(type_names, json_type), number_type)
