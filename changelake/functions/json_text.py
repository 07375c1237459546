"""Parsing text as exactly one JSON value, with numbers of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode_outer,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(0|[1-9]\d*+)(\.\d++)?([eE][-+]?\d++)?"

# Spark's parser rejects numbers with more digits than this. Any such number has a digit run at least a third as long.
_MAX_PARSER_DIGITS = 1000
# An integer of this many digits overflows every numeric type, so longer ones can be truncated to this length.
_OVERFLOW_DIGITS = 400


def get_json_path(value: Column, path: str) -> Column:
    """Extract the variant at a JSON ``path``, or null if the path doesn't exist."""
    return try_variant_get(value, path, "variant")


def with_parsed_json(rows: DataFrame, text: str, parsed: str) -> DataFrame:
    """Add column ``parsed``: a variant array whose first element is the JSON value in ``text``, or null if invalid.

    Spark's parser ignores content after a complete value, so the text is parsed as
    ``[text, hash of text]``. The hash is the second element only if there is no trailing content.
    Numbers in ``text`` that are too long for the parser are replaced with shorter ones that parse equivalently.
    """
    sentinel = col("_seal")
    wrapped_text = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return (
        rows.withColumn(text, _shorten_long_numbers(col(text)))
        .withColumn("_seal", xxhash64(text))
        .withColumn(
            "_sealed", once(when(is_valid_utf8(text), try_parse_json(wrapped_text)))
        )
        .withColumn(
            parsed,
            when(
                try_variant_get("_sealed", "$[1]", "bigint") == sentinel, col("_sealed")
            ),
        )
    )


def once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown can't evaluate it twice."""
    return explode_outer(array(expr))


def _shorten_long_numbers(text: Column) -> Column:
    def shorten(token: Column) -> Column:
        is_long_number = (length(token) > _MAX_PARSER_DIGITS) & token.rlike(
            rf"\A{_JSON_NUMBER}\z"
        )
        nearest_double = regexp_replace(
            token.try_cast("double").cast("string"), "Infinity", f"1E{_OVERFLOW_DIGITS}"
        )
        shortened = when(token.rlike("[.eE]"), nearest_double).otherwise(
            substring(token, 1, _OVERFLOW_DIGITS)
        )
        return when(is_long_number, shortened).otherwise(token)

    has_long_digit_run = (octet_length(text) > _MAX_PARSER_DIGITS) & text.rlike(
        f"[0-9]{{{_MAX_PARSER_DIGITS // 3}}}"
    )
    tokens = regexp_extract_all(
        text, lit(rf'(?s){JSON_STRING}|[-+.\w]++|[^-+.\w"]++|".*+'), 0
    )
    return when(
        has_long_digit_run & is_valid_utf8(text),
        array_join(transform(tokens, shorten), ""),
    ).otherwise(text)
