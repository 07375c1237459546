"""Column expressions that repair malformed JSON. Each handles one kind of corruption."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    schema_of_variant,
    transform,
    try_parse_json,
    when,
)

from changelake.functions.json_text import JSON_STRING, get_json_path

# The key that flags an object as truncated, and the suffix that adds it and closes the object.
TRUNCATION_MARKER = "_cut"
TRUNCATION_SUFFIX = f',"{TRUNCATION_MARKER}":true}}'

_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"

# Map Python repr escapes and literals to their JSON equivalents. Escaped backslashes are converted
# to Unicode escapes first, so they can't be mistaken for the start of another escape sequence.
_UNICODE_ESCAPE_PREFIX = r"\u"
_PYTHON_ESCAPES = {
    r"\\": f"{_UNICODE_ESCAPE_PREFIX}005c",
    r"\'": "'",
    r"\"": '"',
    '"': r"\"",
    r"\x": f"{_UNICODE_ESCAPE_PREFIX}00",
}
_PYTHON_LITERALS = {"None": "null", "True": "true", "False": "false"}


def unwrap_variant(value: Column) -> Column:
    """Unwrap a double-encoded JSON string or a single-element array. Other values are returned unchanged."""
    only_element = when(
        get_json_path(value, "$[1]").isNull(), get_json_path(value, "$[0]")
    )
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string, try_parse_json(value.cast("string"))).otherwise(
        coalesce(only_element, value)
    )


def python_repr_to_json(text: Column) -> Column:
    """Convert the repr of a Python dict to JSON, handling string literals and other tokens separately."""
    tokens = regexp_extract_all(
        text, lit(f"(?s){_SINGLE_QUOTED}|{JSON_STRING}|[^'\"]++|."), 0
    )

    def convert_token(token: Column) -> Column:
        content = token.substr(lit(2), length(token) - 2)
        json_string = concat(lit('"'), _replace_all(content, _PYTHON_ESCAPES), lit('"'))
        return when(token.rlike("(?s)^['\"]."), json_string).otherwise(
            _replace_all(token, _PYTHON_LITERALS)
        )

    return array_join(transform(tokens, convert_token), "")


def repair_truncated_json(text: Column) -> Column:
    """Trim truncated JSON to its last complete member, then flag and close any open objects.

    A number is kept only if a comma or brace follows it, since a truncated number still looks valid.
    """
    last_member_pattern = (
        rf"\s*{JSON_STRING}\s*:\s*(?:{JSON_STRING}|null|true|false)\s*$"
    )
    complete_prefix = regexp_extract(
        text, rf'^(?:(?:{JSON_STRING}|[^",}}]++)*+[,}}])*+(?:{last_member_pattern})?', 0
    )
    without_strings = regexp_replace(complete_prefix, JSON_STRING, "")
    depth = regexp_count(without_strings, lit(r"\{")) - regexp_count(
        without_strings, lit(r"\}")
    )
    return concat(
        regexp_replace(complete_prefix, ",$", ""), repeat(lit(TRUNCATION_SUFFIX), depth)
    )


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
