"""Repair dead letters with malformed message values.

Each applicable repair method produces a candidate value. Candidates go through the standard
decoder, and the first to yield a row with a non-null key is selected. Rows with missing columns or
characters are reported but never queued for replay, as they would overwrite valid data in silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    map_contains_key,
    map_filter,
    map_keys,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    unhex,
    when,
)

from changelake.functions import wire
from changelake.functions.avro import avro_to_json
from changelake.functions.fields import get_field, has_value, read_id
from changelake.functions.json_text import get_json_path
from changelake.functions.mending import (
    TRUNCATION_SUFFIX,
    TRUNCATION_MARKER,
    repair_truncated_json,
    python_repr_to_json,
    unwrap_variant,
)
from changelake.lake import Lake
from changelake.operators.envelopes import (
    declared_columns,
    decode,
    per_table,
    rejected,
    resolve_schemas,
)
from changelake.operators.latest import first_per_key
from changelake.operators.skew import ensure_parallelism
from changelake.sinks.stored import VersionedTable
from changelake.sources.dataset import Dataset
from changelake.sources.topics import MESSAGE_ID, FileTopics
from changelake.tables import DEAD_LETTER_PREFIX, DEAD_LETTER_TOPICS, DELETE
from changelake.workspace import cached, new_workspace

_DEAD_LETTER_COLUMNS = (*MESSAGE_ID, "msg_timestamp", "msg_key", "origin")


def filter_malformed(dead_letters_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return dead letters with a non-empty value that still fails to decode. The rest need at most a replay."""
    non_empty_df = ensure_parallelism(
        dead_letters_df.filter(wire.value_length() > 0), "msg_offset"
    )
    return (
        rejected(decode(non_empty_df, registry))
        .withColumn("origin", wire.dead_letter_origin())
        .select(*_DEAD_LETTER_COLUMNS, "msg_value")
    )


def repair_dead_letters(malformed_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one repair result per message from :func:`filter_malformed`. The input is read more than once.

    ``outcome`` is 'repaired' for a complete row, 'lost' if no row is recoverable, and 'partial' for
    a row with ``missing_columns``, replacement characters, a truncated payload or an unknown op.
    ``op_is_inferred`` is true if the op was lost to truncation. ``envelope`` holds the repaired JSON.
    """
    candidates_df = _text_repair_candidates(malformed_df).unionByName(
        _avro_repair_candidates(malformed_df, registry)
    )
    attempts_df = (
        decode(_with_placeholder_op(candidates_df), registry)
        .withColumn("_op", _infer_original_operation())
        .select(
            *_DEAD_LETTER_COLUMNS,
            "table_name",
            "preference",
            _repair_result().alias("fix"),
        )
    )
    has_data_loss = (col("fix.missing_columns") != "") | col("fix.envelope").contains(
        wire.REPLACEMENT_CHAR
    )
    outcome = (
        when(isnull("fix"), "lost")
        .when(has_data_loss | col("fix.is_cut"), "partial")
        .otherwise("repaired")
    )
    best_attempts_df = first_per_key(
        attempts_df, MESSAGE_ID, [isnull("fix"), "preference"]
    )
    return best_attempts_df.select(
        *_DEAD_LETTER_COLUMNS, "table_name", outcome.alias("outcome"), "fix.*"
    ).drop("is_cut")


def repair(dead_letters_df: DataFrame, registry: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the :func:`repair_dead_letters` report, and queue fully repaired messages for replay."""
    with cached(filter_malformed(dead_letters_df, registry)) as malformed_df:
        report_df = VersionedTable(
            dead_letters_df.sparkSession, lake.report("repairs")
        ).replace(repair_dead_letters(malformed_df, registry))
    replayable_df = report_df.filter("outcome = 'repaired'").select(
        *_DEAD_LETTER_COLUMNS,
        col("envelope").cast("binary").alias("msg_value"),
        wire.build_dead_letter_headers("concat('repaired: ', method)").alias("headers"),
    )
    FileTopics(lake.repaired).forward(replayable_df)
    return report_df


def _text_repair_candidates(malformed_df: DataFrame) -> DataFrame:
    """Generate candidate values for non-Avro messages in priority order, or a null value if no method applies."""
    text, json = col("text"), col("json")
    is_malformed_object = json.isNull() & text.rlike(r"^\s*\{")
    images = [
        unwrap_variant(get_json_path(json, f"$.{image}")).alias(image)
        for image in ("before", "after")
    ]
    methods = {
        "bad_encoding": when(~is_valid_utf8(col("msg_value").cast("string")), text),
        "trailing_text": to_json(json),
        "wrapped_envelope": to_json(
            coalesce(get_json_path(json, "$.payload"), unwrap_variant(json))
        ),
        "wrapped_row": when(
            json.isNotNull(),
            to_json(struct(get_json_path(json, "$.op").alias("op"), *images)),
        ),
        "wrong_quotes": when(is_malformed_object, python_repr_to_json(text)),
        "cut_off_text": when(is_malformed_object, repair_truncated_json(text)),
    }
    candidates = [
        struct(lit(name).alias("method"), value.alias("text"))
        for name, value in methods.items()
    ]
    applicable_candidates = F.filter(
        array(*candidates), lambda candidate: candidate["text"].isNotNull()
    )
    return (
        malformed_df.filter(wire.wire_format() != "avro")
        .withColumn("text", wire.decode_utf8_lossy("msg_value"))
        .withColumn("json", try_parse_json("text"))
        .select(
            *_DEAD_LETTER_COLUMNS,
            posexplode_outer(applicable_candidates).alias("preference", "proposal"),
        )
        .selectExpr(
            *_DEAD_LETTER_COLUMNS,
            "preference",
            "proposal.method",
            "binary(proposal.text) AS msg_value",
        )
    )


def _avro_repair_candidates(malformed_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Generate Avro candidates: decode up to the last complete field, or try each topic schema if the ID is unknown."""
    avro_df = malformed_df.withColumn("schema_id", wire.extract_schema_id()).filter(
        "schema_id IS NOT NULL"
    )
    partial_json = avro_to_json(
        wire.extract_avro_payload(),
        col("schema_id"),
        resolve_schemas(malformed_df, registry),
        TRUNCATION_SUFFIX,
    )
    truncated_df = avro_df.select(
        *_DEAD_LETTER_COLUMNS,
        lit(0).alias("preference"),
        lit("cut_off_frame").alias("method"),
        partial_json.alias("msg_value"),
    )
    schema_versions = registry.filter(col("subject").endswith("-value")).select(
        concat(lit(DEAD_LETTER_PREFIX), regexp_replace("subject", "-value$", "")).alias(
            "topic"
        ),
        col("schema_version").alias("preference"),
        unhex(lpad(F.hex("schema_id"), 10, "0")).alias("header"),
    )
    fallback_schema_df = (
        avro_df.join(registry, "schema_id", "left_anti")
        .join(schema_versions, "topic")
        .withColumns(
            {
                "method": lit("other_schema"),
                "msg_value": concat("header", wire.extract_avro_payload()),
            }
        )
    )
    return truncated_df.union(fallback_schema_df.select(*truncated_df.columns))


def _with_placeholder_op(candidates_df: DataFrame) -> DataFrame:
    """Add a placeholder delete op to truncated candidates with no op or after image, so the before image is decoded.

    The op is serialized last, so truncation removes it. Only an explicit null ``after`` confirms a
    delete; a message truncated before that field may have been an update.
    """
    text = col("msg_value").cast("string")
    json = col("cut_json")
    is_op_missing = json.isNotNull() & get_json_path(json, "$.op").isNull()
    treat_as_delete = is_op_missing & ~has_value(get_json_path(json, "$.after"))
    delete_envelope = regexp_replace(text, r"^\s*\{", '{"op":"d",').cast("binary")
    return (
        candidates_df.withColumn(
            "cut_json", when(col("method").startswith("cut_off"), try_parse_json(text))
        )
        .withColumns(
            {
                "op_is_inferred": is_op_missing,
                "op_is_unknown": is_op_missing
                & get_json_path(json, "$.after").isNull(),
                "msg_value": when(treat_as_delete, delete_envelope).otherwise(
                    col("msg_value")
                ),
            }
        )
        .drop("cut_json")
    )


def _infer_original_operation() -> Column:
    """Infer a missing op from the row images. Snapshot reads look like inserts, but silver treats both the same."""
    upsert_op = when(size("before") > 0, "u").otherwise("c")
    is_inferred_upsert = col("op_is_inferred") & (col("_op") != DELETE)
    return (
        when(col("op_is_unknown"), None)
        .when(is_inferred_upsert, upsert_op)
        .otherwise(col("_op"))
    )


def _repair_result() -> Column:
    """Build the result struct for a decoded candidate, or null if it fails validation or has no key."""
    method = col("method")
    is_delete = col("_op") == DELETE
    # A payload can decode successfully with the wrong schema, so validate the trailing fields.
    has_valid_trailing_fields = col("_op").isin("r", "c", "u", DELETE) & isnotnull(
        "tx_id"
    )
    is_valid = when(method == "other_schema", has_valid_trailing_fields).otherwise(
        method.isNotNull()
    )
    row_id = read_id(per_table(lambda table: get_field("payload", table.id_column)))
    missing_columns = array_except(
        declared_columns(), transform(map_keys(_complete_fields("payload")), lower)
    )
    envelope = struct(
        when(is_delete, "d").otherwise(col("_op")).alias("op"),
        _complete_fields("before").alias("before"),
        when(~is_delete, _complete_fields("payload")).alias("after"),
    )
    result = struct(
        method,
        "_op",
        "op_is_inferred",
        row_id.alias("row_id"),
        array_join(missing_columns, ",").alias("missing_columns"),
        (col("op_is_unknown") | map_contains_key("payload", TRUNCATION_MARKER)).alias(
            "is_cut"
        ),
        to_json(envelope, {"ignoreNullFields": "false"}).alias("envelope"),
    )
    return when(is_valid & row_id.isNotNull(), result)


def _complete_fields(image: str) -> Column:
    return map_filter(
        image,
        lambda name, value: (name != TRUNCATION_MARKER)
        & get_json_path(value, f"$.{TRUNCATION_MARKER}").isNull(),
    )


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to repair every malformed dead letter, and queue fully repaired messages for replay."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(new_workspace(spark, "repair"))
    return repair(
        dataset.dead_letters(*DEAD_LETTER_TOPICS), dataset.registry(), lake
    ).drop("msg_key", "origin")
