"""Parse the fields of a CDC row image into their declared column types.

A row image is a ``map<string, variant>``. Parsing is strict but never raises: a value that is
missing, malformed, of the wrong JSON type or out of range becomes null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    call_function,
    coalesce,
    concat,
    conv,
    expr,
    format_string,
    greatest,
    is_variant_null,
    least,
    left,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract_all,
    repeat,
    right,
    rpad,
    rtrim,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    translate,
    unbase64,
    when,
    zip_with,
)

from changelake.functions.json_text import get_json_path
from changelake.functions.times import from_epoch_micros
from changelake.tables import (
    ID_TYPE,
    PRICE_TYPE,
    QUANTITY,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    Field,
)

IMAGE_TYPE = "map<string, variant>"

# Maximum number of digits in an ID.
_ID_DIGITS = 19
_PRICE_SCALE = 2
_HEX_DIGITS = "0123456789ABCDEF"


def parse_row(image: str, fields: Iterable[Field]) -> Column:
    """Parse ``fields`` from the ``image`` column into a struct of typed values."""
    return struct(*[read_field(image, field) for field in fields])


@cache
def read_field(image: str, field: Field) -> Column:
    """Parse a field into its declared type. Cached to avoid rebuilding the expression for every micro-batch."""
    return _PARSERS_BY_TYPE[field.type](get_field(image, field.name)).alias(field.name)


def get_field(image: str, name: str) -> Column:
    """Return a field as a variant. The source sends uppercase names; other producers send lowercase."""
    return expr(f"coalesce({image}['{name.upper()}'], {image}['{name}'])")


def has_value(value: Column) -> Column:
    """Return whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def undeclared_fields(image: str, columns: Iterable[str]) -> Column:
    """Return the fields of ``image`` that aren't in ``columns`` as a JSON object, or null if there are none."""
    declared_names = ", ".join(f"'{name.upper()}', '{name}'" for name in columns)
    extra_fields = expr(
        f"map_filter({image}, (name, value) -> name NOT IN ({declared_names}))"
    )
    return _let(extra_fields, lambda fields: when(size(fields) > 0, to_json(fields)))


def read_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def read_quantity(value: Column) -> Column:
    return parse_integer(value).try_cast(QUANTITY)


def read_time(value: Column) -> Column:
    """Parse a timestamp from integer epoch microseconds."""
    return from_epoch_micros(parse_integer(value))


def read_id(value: Column) -> Column:
    """Parse an ID from an integer or a ``{scale, value}`` decimal with no fractional part."""
    scale = get_json_path(value, "$.scale")
    unscaled = get_json_path(value, "$.value")
    scaled = _parse_scaled_decimal(unscaled, read_quantity(scale), _to_exact_integer)
    return when(scale.isNull(), parse_integer(value)).otherwise(scaled)


def read_price(value: Column) -> Column:
    """Parse a price from a number or Avro decimal (rounded half up), or from base64 bytes with an implied scale of 2."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_decimal = get_json_path(value, "$.logicalType").isNotNull()
    unscaled = when(is_decimal, get_json_path(value, "$.value")).otherwise(value)
    scale = when(is_decimal, read_quantity(get_json_path(value, "$.scale"))).otherwise(
        _PRICE_SCALE
    )
    return when(is_number, value.try_cast(PRICE_TYPE)).otherwise(
        _parse_scaled_decimal(unscaled, scale, _to_rounded_price)
    )


_PARSERS_BY_TYPE = {
    ID_TYPE: read_id,
    QUANTITY: read_quantity,
    TEXT_TYPE: read_text,
    PRICE_TYPE: read_price,
    TIMESTAMP_TYPE: read_time,
}


def _parse_scaled_decimal(
    unscaled: Column, scale: Column, convert: Callable[[Column, Column], Column]
) -> Column:
    """Decode a variant of base64-encoded big-endian two's-complement bytes and return ``convert(digits, scale)``."""

    def from_hex(number: Column) -> Column:
        return _let(
            _signed_hex_to_decimal(number["nibbles"], number["scale"]),
            lambda digits: convert(digits, number["scale"]),
        )

    return _let(
        struct(
            _let(read_text(unscaled), _base64_to_hex).alias("nibbles"),
            scale.alias("scale"),
        ),
        from_hex,
    )


def _to_exact_integer(digits: Column, scale: Column) -> Column:
    """Return ``digits / 10**scale`` if it is an integer that fits the ID type, otherwise null."""
    trailing_zeros = length(digits) - length(rtrim(digits, lit("0")))
    scaled = (
        format_string("%sE%d", digits, -scale)
        .try_cast(f"decimal({_ID_DIGITS})")
        .try_cast(ID_TYPE)
    )
    skip_scaling = (scale == 0) | (scale.isNotNull() & (digits == "0"))
    return when(skip_scaling, digits.try_cast(ID_TYPE)).when(
        scale.between(-_ID_DIGITS, trailing_zeros), scaled
    )


def _to_rounded_price(digits: Column, scale: Column) -> Column:
    """Round ``digits / 10**scale`` to the price type.

    The scale is clamped to keep the cast cheap: beyond these bounds, any value rounds to zero or overflows.
    """
    clamped_scale = greatest(
        least(scale, length(digits) + _PRICE_SCALE + 1), lit(-_ID_DIGITS)
    )
    return when(
        scale.isNotNull(),
        concat(digits, lit("E"), (-clamped_scale).cast("string")).try_cast(PRICE_TYPE),
    )


def _signed_hex_to_decimal(nibbles: Column, scale: Column) -> Column:
    """Convert a two's-complement hex string of any width to a decimal string.

    Returns null if the width alone shows that the scaled value would overflow every column type,
    and the placeholder 1 if it shows that the scaled magnitude is far below 0.01.
    """
    is_negative = nibbles >= "8"
    sign_nibble = when(is_negative, "F").otherwise("0")
    int64_digits = conv(lpad(right(nibbles, lit(16)), 16, sign_nibble), 16, -10)
    width = length(ltrim(nibbles, sign_nibble))
    magnitude = width * math.log10(16) - scale
    unsigned_digits = _let(
        when(is_negative, _negate_hex(nibbles)).otherwise(nibbles),
        _unsigned_hex_to_decimal,
    )
    return (
        when((length(nibbles) <= 16) | (width < 16), int64_digits)
        .when(magnitude < -_ID_DIGITS, "1")
        .when(
            magnitude < 2 * _ID_DIGITS,
            concat(when(is_negative, "-").otherwise(""), unsigned_digits),
        )
    )


def _unsigned_hex_to_decimal(nibbles: Column) -> Column:
    """Convert unsigned hex to a decimal string, seven hex digits at a time, using little-endian base-10**9 limbs."""
    factor, base = 16**7, 10**9

    def get_carry(value: Column) -> Column:
        return call_function("div", value, lit(base))

    def accumulate_chunk(limbs: Column, chunk: Column) -> Column:
        """Compute ``limbs * factor + chunk``, propagating each carry by one limb only.

        Limbs stay small enough to avoid overflow until the final pass normalizes them.
        """
        carries = transform(limbs, lambda limb: get_carry(limb * factor))
        incoming_carries = array_prepend(carries, conv(chunk, 16, 10).cast("bigint"))
        return zip_with(
            limbs,
            incoming_carries,
            lambda limb, carry: coalesce(limb * factor % base, lit(0)) + carry,
        )

    def propagate_carry(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        digits = concat(lpad((total % base).cast("string"), 9, "0"), acc["digits"])
        return struct(digits.alias("digits"), get_carry(total).alias("carry"))

    significant = ltrim(nibbles, lit("0"))
    padded = concat(repeat(lit("0"), pmod(-length(significant), lit(7))), significant)
    limbs = aggregate(
        regexp_extract_all(padded, lit(".{7}"), 0),
        array().cast("array<bigint>"),
        accumulate_chunk,
    )
    return ltrim(
        aggregate(limbs, expr("struct('' AS digits, 0L AS carry)"), propagate_carry)[
            "digits"
        ],
        lit("0"),
    )


def _negate_hex(nibbles: Column) -> Column:
    """Negate a two's-complement hex string.

    Trailing zeros are unchanged, the last nonzero digit ``d`` becomes ``16 - d``, and earlier digits become ``15 - d``.
    """
    trimmed = rtrim(nibbles, lit("0"))
    leading_digits = translate(
        left(trimmed, length(trimmed) - 1), _HEX_DIGITS, _HEX_DIGITS[::-1]
    )
    last_digit = translate(right(trimmed, lit(1)), _HEX_DIGITS[1:], _HEX_DIGITS[:0:-1])
    return rpad(concat(leading_digits, last_digit), length(nibbles), "0")


def _base64_to_hex(text: Column) -> Column:
    """Convert non-empty, padded base64 to hex, otherwise return null. Spark's ``unbase64`` alone is more lenient."""
    is_valid_base64 = text.rlike(r"\A[A-Za-z0-9+/]+={0,2}\z") & (length(text) % 4 == 0)
    return when(is_valid_base64, F.hex(unbase64(text)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    This also bypasses whole-stage code generation, where a wide row would generate a single method
    too large for the JVM to compile.
    """
    return transform(array(value), body)[0]
