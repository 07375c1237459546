"""Dead-letter summaries for diagnosing why messages are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    is_valid_utf8,
    isnull,
    lit,
    max_by,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from changelake.functions import wire
from changelake.functions.json_text import with_parsed_json
from changelake.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from changelake.operators.skew import ensure_parallelism, join_dimension
from changelake.sources.dataset import Dataset
from changelake.sources.topics import MESSAGE_ID
from changelake.workspace import materialize, new_workspace

# Shorter reasons are not fuzzy matched, since a one-word difference indicates a different error.
_MIN_WORDS_FOR_FUZZY_MATCH = 4


def summarize_reasons(dlq_messages: DataFrame) -> DataFrame:
    """Aggregate dead letters by day, topic and error category (the reason text before the first colon)."""
    reason_kind = substring_index(wire.stated_reason(), ":", 1)
    digest = when(wire.value_length() > 0, wire.value_digest())
    return (
        dlq_messages.select(
            "topic",
            "msg_timestamp",
            reason_kind.alias("reason_kind"),
            digest.alias("digest"),
        )
        .groupBy(expr("date(msg_timestamp) AS letter_date"), "topic", "reason_kind")
        .agg(
            count("*").alias("letters"),
            count_distinct("digest").alias("distinct_values"),
            count_if(isnull("digest")).alias("empty_values"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def with_failure_signature(dlq_messages: DataFrame) -> DataFrame:
    """Add a failure signature to each dead letter, ignoring message-specific details.

    ``reason`` is the reported error with numbers and quoted arguments masked, or null if it is missing,
    empty or corrupt. ``payload_shape`` classifies the message value. ``signature`` is a hash of both.
    """
    return (
        dlq_messages.withColumns(
            {
                "_stated": trim(wire.stated_reason()),
                "_text": col("msg_value").cast("string"),
            }
        )
        .transform(with_parsed_json, "_text", "_only_value")
        .withColumn("_json", try_parse_json("_text"))
        .select(
            *dlq_messages.columns,
            _masked_reason().alias("reason"),
            _payload_shape().alias("payload_shape"),
        )
        .withColumn("signature", xxhash64("payload_shape", "reason"))
    )


def _masked_reason() -> Column:
    reason = col("_stated")
    is_usable = ~(
        reason.isin("", wire.UNKNOWN_REASON) | reason.contains(wire.REPLACEMENT_CHAR)
    )
    without_arguments = regexp_replace(reason, r"(?<==)'[^']*'", "?")
    return when(is_usable, regexp_replace(without_arguments, r"\b\w*\d\w*", "N"))


def _payload_shape() -> Column:
    wire_format = wire.wire_format()
    text = col("_text")
    json = col("_json")
    payload_path = when(
        try_variant_get(json, "$.op", "string") == "d", "$.before"
    ).otherwise("$.after")
    json_type = schema_of_variant(json)
    payload_type = coalesce(
        schema_of_variant(try_variant_get(json, payload_path, "variant")), lit("VOID")
    )
    return (
        when(wire_format.isin("null", "empty"), "no value")
        .when(wire_format == "short_frame", "short frame")
        .when(wire_format == "avro", "Avro frame")
        .when(~is_valid_utf8(text), "not UTF-8")
        .when(json.isNull() & text.rlike(r"^\s*\{\s*'"), "single-quoted object")
        .when(json.isNull() & text.rlike(r"^\s*\{"), "broken object")
        .when(json.isNull(), "plain text")
        .when(isnull("_only_value"), "JSON with trailing text")
        .when(json_type.startswith("ARRAY"), "JSON list")
        .when(json_type == "STRING", "JSON string")
        .when(~json_type.startswith("OBJECT"), "JSON scalar")
        .when(payload_type.isin("VOID", "OBJECT<>"), "envelope without a row")
        .when(payload_type.startswith("OBJECT"), "envelope with a row")
        .otherwise("envelope with a mistyped row")
    )


def cluster_signatures(dlq_messages: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per failure signature with its ``cluster_id``, message count and earliest message.

    Signatures with the same payload shape are linked if their reasons differ by one word, and each
    connected component is a cluster. Messages without a usable reason are clustered with the most
    frequent reason for their shape. Join the result to :func:`with_failure_signature` to get the
    cluster of each message.
    """
    failures = with_failure_signature(ensure_parallelism(dlq_messages, "msg_offset"))
    signatures = failures.groupBy("signature", "payload_shape", "reason").agg(
        count("*").alias("letters"),
        F.min(struct("msg_timestamp", *MESSAGE_ID)).alias("first_letter"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    signatures = materialize(signatures, f"{scratch_dir}/signatures")
    edges = _build_similar_reason_edges(signatures).union(
        _build_missing_reason_edges(signatures)
    )
    components = connected_components(
        edges, f"{scratch_dir}/components"
    ).withColumnRenamed("node", "signature")
    clustered = join_dimension(signatures, components, "signature")
    return clustered.withColumn("cluster_id", coalesce("component", "signature")).drop(
        "component"
    )


def _build_similar_reason_edges(signatures: DataFrame) -> DataFrame:
    """Build edges between signatures with the same payload shape whose reasons differ by one word.

    XORing one word out of the combined hash gives a leave-one-out blocking key that only such reasons
    share, which avoids pairwise comparison.
    """
    word_hashes = transform(split("reason", r"\s+"), lambda word, i: xxhash64(word, i))
    combined_hash = aggregate(
        "words", lit(0).cast("bigint"), lambda acc, word_hash: acc.bitwiseXOR(word_hash)
    )
    blocking_keys = (
        signatures.withColumn("words", word_hashes)
        .filter(size("words") >= _MIN_WORDS_FOR_FUZZY_MATCH)
        .withColumn("all_words", combined_hash)
        .withColumn("word", explode("words"))
        .selectExpr("signature", "payload_shape", "all_words ^ word AS outline")
    )
    return build_edges_by_shared_value(
        blocking_keys, "signature", ["payload_shape", "outline"]
    )


def _build_missing_reason_edges(signatures: DataFrame) -> DataFrame:
    """Link each signature with a null reason to the most frequent one with a reason and the same payload shape."""
    most_frequent = max_by("signature", struct("letters", "signature")).alias("a")
    top_signatures = (
        signatures.filter("reason IS NOT NULL")
        .groupBy("payload_shape")
        .agg(most_frequent)
    )
    return (
        signatures.filter("reason IS NULL")
        .join(top_signatures, "payload_shape")
        .selectExpr("a", "signature AS b")
    )


def failure_clusters(dlq_messages: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per likely root cause, largest cluster first, with a typical reason and an example message."""
    return (
        cluster_signatures(dlq_messages, scratch_dir)
        .groupBy("cluster_id", "payload_shape")
        .agg(
            expr(
                "max_by(reason, struct(reason IS NOT NULL, letters, reason)) AS typical"
            ),
            count("reason").alias("reason_variants"),
            F.sum("letters").alias("letters"),
            expr("sum(IF(reason IS NULL, letters, 0)) AS unexplained_letters"),
            F.min("first_letter").alias("example"),
            F.max("last_seen").alias("last_seen"),
        )
        .selectExpr(
            "cluster_id",
            f"coalesce(typical, '{wire.UNKNOWN_REASON}') AS typical_reason",
            "payload_shape",
            "letters",
            "reason_variants",
            "unexplained_letters",
            "example.msg_timestamp AS first_seen",
            "last_seen",
            "example.topic AS example_topic",
            "example.msg_partition AS example_partition",
            "example.msg_offset AS example_offset",
        )
        .orderBy(desc("letters"), "cluster_id")
    )


def dead_letter_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by day, topic and error category."""
    return summarize_reasons(Dataset(spark, data_dir).dead_letters())


def dead_letter_failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all dead letters into likely root causes by error reason and payload shape."""
    return failure_clusters(
        Dataset(spark, data_dir).dead_letters(),
        new_workspace(spark, "failure-clusters"),
    )
