"""Tests for parsing payload fields into typed columns. The malformed values are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import parse_json

from changelake.functions.fields import IMAGE_TYPE, read_field, undeclared_fields
from changelake.tables import (
    ID_TYPE,
    PRICE_TYPE,
    QUANTITY,
    TABLES,
    TEXT_TYPE,
    TIMESTAMP_TYPE,
    Field,
    get_distinct_fields,
)
from tests.brute_force import coerce_value
from tests.building import encode_variable_scale_decimal

AVRO_DECIMAL = {"logicalType": "decimal"}

# JSON inputs and their expected parsed values, by column type.
CASES = {
    ID_TYPE: {
        "7": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        '"7"': None,
        "[7]": None,
        "true": None,
        "null": None,
        json.dumps(encode_variable_scale_decimal(2**63 - 1)): 2**63 - 1,
        json.dumps(encode_variable_scale_decimal(2**63)): None,
        json.dumps(encode_variable_scale_decimal(-129)): -129,
        json.dumps(encode_variable_scale_decimal(1200, 2)): 12,
        json.dumps(encode_variable_scale_decimal(1250, 2)): None,
        json.dumps(encode_variable_scale_decimal(12, -3)): 12_000,
        json.dumps(encode_variable_scale_decimal(-(2**62) * 1000, 3)): -(2**62),
        json.dumps(encode_variable_scale_decimal(5 * 10**37, 30)): 50_000_000,
        json.dumps(encode_variable_scale_decimal(-256 * 10**400, 400)): -256,
        json.dumps(encode_variable_scale_decimal(10**400 + 1, 400)): None,
        json.dumps(encode_variable_scale_decimal(10**400)): None,
        json.dumps(encode_variable_scale_decimal(10**400, 2**31 - 1)): None,
        json.dumps({"scale": -40, "value": "AAAA" * 9}): 0,
        json.dumps({"scale": 0, "value": "////" * 9}): -1,
        json.dumps(encode_variable_scale_decimal(0, 2**31 - 1)): 0,
        json.dumps(encode_variable_scale_decimal(1, -(2**31))): None,
        '{"scale": "0", "value": "Bw=="}': None,
        '{"scale": 0, "value": "Bw"}': None,
        '{"scale": 0, "value": ""}': None,
        '{"scale": 0, "value": 7}': None,
        '{"value": "Bw=="}': None,
    },
    QUANTITY: {
        "-3": -3,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        '"many"': None,
        "1e2": None,
        "{}": None,
    },
    TEXT_TYPE: {
        r'" a\t\"b\" "': ' a\t"b" ',
        '""': "",
        '"null"': "null",
        '"😀"': "😀",
        "12": None,
        '["a"]': None,
    },
    PRICE_TYPE: {
        "12": Decimal("12.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049": Decimal("1.00"),
        "1.5e2": Decimal("150.00"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e400": None,
        json.dumps(encode_variable_scale_decimal(1999)["value"]): Decimal("19.99"),
        json.dumps(encode_variable_scale_decimal(-250)["value"]): Decimal("-2.50"),
        json.dumps(encode_variable_scale_decimal(10**10)["value"]): None,
        json.dumps(AVRO_DECIMAL | encode_variable_scale_decimal(19_995, 3)): Decimal(
            "20.00"
        ),
        json.dumps(
            AVRO_DECIMAL | encode_variable_scale_decimal(-(10**50) // 8, 50)
        ): Decimal("-0.13"),
        json.dumps(
            AVRO_DECIMAL | encode_variable_scale_decimal(10**400, 999)
        ): Decimal("0.00"),
        json.dumps(AVRO_DECIMAL | encode_variable_scale_decimal(7, -2)): Decimal(
            "700.00"
        ),
        json.dumps(
            AVRO_DECIMAL | encode_variable_scale_decimal(7, 2**31 - 1)
        ): Decimal("0.00"),
        json.dumps(AVRO_DECIMAL | encode_variable_scale_decimal(7, -(2**31))): None,
        json.dumps(encode_variable_scale_decimal(1999, 2)): None,
        '"19.99"': None,
        "false": None,
    },
    TIMESTAMP_TYPE: {
        "0": datetime(1970, 1, 1),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "1710037800000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "253402300799999999": datetime.max,
        "253402300800000000": None,
        "9223372036854775807": None,
        '"2024-03-10"': None,
    },
}


def make_images_df(spark, json_strings):
    df = spark.createDataFrame(list(enumerate(json_strings)), "place int, text string")
    return df.select("place", parse_json("text").cast(IMAGE_TYPE).alias("image"))


def read_field_values(spark, column_type, values):
    df = make_images_df(spark, [f'{{"X": {value}}}' for value in values])
    return [
        value
        for _, value in sorted(
            df.select("place", read_field("image", Field("x", column_type))).collect()
        )
    ]


@pytest.mark.parametrize("column_type", CASES)
def test_values_are_parsed_strictly(spark, column_type):
    cases = CASES[column_type]
    assert dict(zip(cases, read_field_values(spark, column_type, cases))) == cases


def test_scaled_ids_of_any_width_match_integer_arithmetic(spark):
    rng = random.Random(3)
    numbers = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 70) for _ in range(10)
    ]
    values = [
        encode_variable_scale_decimal(
            number * 10 ** rng.randrange(8), rng.randrange(-2, 8)
        )
        for number in numbers
    ]
    for number, exponent in zip(numbers, rng.choices(range(90), k=len(numbers))):
        values.append(
            encode_variable_scale_decimal(
                number * 10**exponent, exponent + rng.randrange(-1, 2)
            )
        )
    assert read_field_values(spark, ID_TYPE, map(json.dumps, values)) == [
        coerce_value(value, ID_TYPE) for value in values
    ]


def test_falls_back_to_lowercase_name_only_when_uppercase_is_absent(spark):
    json_strings = [
        '{"CITY": "A", "city": "b"}',
        '{"city": "b"}',
        '{"CITY": null, "city": "b"}',
        '{"City": "c"}',
    ]
    cities_df = (
        make_images_df(spark, json_strings)
        .orderBy("place")
        .select(read_field("image", Field("city", TEXT_TYPE)))
    )
    assert [row.city for row in cities_df.collect()] == ["A", "b", None, None]


def test_undeclared_fields_are_preserved_as_json(spark):
    json_strings = [
        '{"CITY": "A", "TIER": [1, {"a": null}], "_op": "z"}',
        '{"city": "A"}',
    ]
    with_extra, without_extra = (
        make_images_df(spark, json_strings)
        .orderBy("place")
        .select(undeclared_fields("image", ["city"]))
        .collect()
    )
    assert json.loads(with_extra[0]) == {"TIER": [1, {"a": None}], "_op": "z"}
    assert without_extra[0] is None


def test_shared_fields_have_consistent_types_across_tables():
    types = {field.name: field.type for field in get_distinct_fields(TABLES)}
    assert all(
        types[field.name] == field.type for table in TABLES for field in table.fields
    )
