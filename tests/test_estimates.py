"""Tests that sketch-based estimates stay within their error bounds."""

import math
from collections import Counter

import pytest

from changelake.plans.bronze import estimates
from changelake.tables import ENTITIES
from tests.brute_force import group_by
from tests.building import read_input


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request):
    """Return each test dataset, using the larger sample because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def group_rows_by_day(data_dir):
    for table in ENTITIES:
        rows_by_day = group_by(
            read_input(data_dir, f"bronze_{table.name}"),
            lambda row: row["_ingested_at"].date(),
        )
        yield from ((table, day, rows_by_day[day]) for day in sorted(rows_by_day))


def test_distinct_key_counts_are_within_five_percent(spark, data_dir):
    actual = {
        (name, day): metrics
        for name, day, *metrics in estimates.approx_changed_keys(
            spark, data_dir
        ).collect()
    }
    expected = {}
    seen_keys = {table: set() for table in ENTITIES}
    for table, day, rows in group_rows_by_day(data_dir):
        keys = {row[table.id_column] for row in rows} - {None}
        seen_keys[table] |= keys
        counts = [
            pytest.approx(len(key_set), rel=0.05)
            for key_set in (keys, seen_keys[table])
        ]
        expected[table.name, day] = [len(rows), *counts]
    assert actual == expected


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    ts_column_by_op = {"c": "created_at", "u": "modified_at"}
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_ingest_lag_quantiles(spark, data_dir).collect()
    }
    for table, day, rows in group_rows_by_day(data_dir):
        timestamps = [
            (row["_ingested_at"], row[ts_column_by_op[row["_op"]]])
            for row in rows
            if row["_op"] in ts_column_by_op
        ]
        lags = sorted(
            (ingested_at - changed_at).total_seconds()
            for ingested_at, changed_at in timestamps
            if changed_at
        )
        if not lags:
            continue
        count, *quantiles, max_lag = actual.pop((table.name, day))
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert lags[max(min_rank, 1) - 1] <= estimate <= lags[max_rank - 1]
    assert not actual


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, data_dir
):
    actual = group_by(
        estimates.approx_hot_keys(spark, data_dir).collect(), lambda row: row.key_column
    )
    for name in ("orders.customer_id", "orders.product_item_id", "products.item_id"):
        table, column = name.split(".")
        counts = Counter(
            row[column]
            for row in read_input(data_dir, f"bronze_{table}")
            if row[column] is not None
        )
        total = counts.total()
        assert {value for value in counts if counts[value] >= total / 100} <= {
            row.key_value for row in actual[name]
        }
        for row in actual[name]:
            assert row.total_rows == total
            assert counts[row.key_value] >= total / 200
            assert row.estimated_rows == pytest.approx(
                counts[row.key_value], abs=total / 1000
            )
