"""Tests for the shared transformations against plain Python reference results."""

import math
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, floor, when

from changelake.functions.times import timestamp_literal
from changelake.operators import skew
from changelake.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from changelake.operators.latest import (
    deduplicate_messages,
    newest,
    aggregate_latest_per_key,
)
from changelake.operators.quantiles import exact_percentiles
from changelake.operators.sequences import KeyedSequences, sampled_range_blocks
from changelake.session import configured
from changelake.sources.dataset import Dataset
from changelake.tables import LINKS
from tests.brute_force import group_by
from tests.building import NOON, change, to_dataframe
from tests.comparing import assert_same_rows


def test_window_and_aggregation_select_same_latest_rows(spark, awkward):
    links_df = Dataset(spark, awkward).bronze(LINKS)
    assert_same_rows(
        aggregate_latest_per_key(links_df, LINKS.key), newest(links_df, LINKS.key)
    )


def test_deduplication_keeps_earliest_ingested_message(spark):
    rows = [
        change("c", 1),
        change("c", 1, at=NOON),
        change("c", 1, at=NOON),
        change("c", 1, NOON, partition=1),
    ]
    actual_df = deduplicate_messages(to_dataframe(spark, "bronze_orders", rows)).select(
        "_partition", "_ingested_at"
    )
    assert_same_rows(actual_df, [(0, NOON), (1, NOON)])


@pytest.mark.parametrize("block_size", [None, 1, 7, 1000])
def test_lag_lead_and_running_aggregates_are_independent_of_block_size(
    spark, block_size
):
    rng = random.Random(block_size)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), ts, rng.choice([None, ts % 37]))
        for ts in range(150)
    ]
    sequences = KeyedSequences(
        ["key"], ["at"], block_size and floor(col("at") / block_size)
    )
    actual_df = spark.createDataFrame(rows, "key int, at int, value int")
    actual_df = sequences.with_next(sequences.with_previous(actual_df, "at"), "at")
    actual_df = sequences.with_running_max(
        sequences.with_running_count(actual_df, "place"), "peak", col("value")
    )

    expected = []
    for history in group_by(rows, lambda row: row[0]).values():
        times = [None, *(ts for _, ts, _ in history), None]
        running_maxima = accumulate(
            (value for *_, value in history),
            lambda acc, x: max({acc, x} - {None}, default=None),
        )
        expected += [
            (times[n], times[n - 1], times[n + 1], n, maximum)
            for n, maximum in enumerate(running_maxima, 1)
        ]
    assert_same_rows(
        actual_df.select("at", "previous.at", "next.at", "place", "peak"), expected
    )


def test_range_blocks_stay_small_and_ordered_with_tied_timestamps(spark):
    ingested_at = when(
        col("id") >= 1000, timestamp_literal(NOON.replace(microsecond=123_456))
    )
    df = spark.range(20_000).withColumn("landed", ingested_at)
    blocks = [
        block
        for _, block in sorted(
            df.select("id", sampled_range_blocks(df, ["landed", "id"])).collect()
        )
    ]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < len(blocks) / 4


@pytest.mark.parametrize("bucket_bits", [0, 4, 40])
def test_percentiles_are_exact_for_any_bucket_size(spark, bucket_bits):
    rng = random.Random(bucket_bits)
    groups = {
        "one": [5],
        "same": [3] * 40,
        "wide": [rng.randrange(-500, 500) for _ in range(333)],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )

    def compute_expected_stats(values):
        quantiles = [
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            for percent in percentiles.values()
        ]
        return len(values), sum(values) / len(values), *quantiles

    actual_df = exact_percentiles(df, ["key"], "value", percentiles, bucket_bits)
    assert_same_rows(
        actual_df,
        [(key, *compute_expected_stats(values)) for key, values in groups.items()],
    )


def test_finds_connected_components_across_partitions(spark, tmp_path):
    chain = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(-100, 50)),
        (2**62, 7000),
        (7000, 2**62),
        (60, 60),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), str(tmp_path)
        )
    expected = (
        dict.fromkeys(chain, 1000)
        | dict.fromkeys(range(-100, 51), -100)
        | {2**62: 7000, 7000: 7000, 60: 60}
    )
    assert_same_rows(actual_df, expected.items())
    assert 1 < len(list(tmp_path.iterdir())) < 20


def test_nodes_sharing_a_value_form_a_star_graph(spark):
    node_values_df = spark.range(1000).selectExpr(
        "id AS node", "IF(id < 900, -1, id) AS value"
    )
    assert_same_rows(
        build_edges_by_shared_value(node_values_df, "node", ["value"]),
        [(0, node) for node in range(1, 900)],
    )


def test_hot_key_is_detected_only_in_skewed_data(spark):
    df = spark.range(0, 600_000, numPartitions=4).selectExpr(
        "id", "IF(id < 200000, NULL, id) AS skewed"
    )
    assert skew.has_hot_key(df, ["skewed"])
    assert not skew.has_hot_key(df, ["id"])
    assert not skew.has_hot_key(df.filter("id < 0"), ["id"])


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert skew.ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert (
        skew.ensure_parallelism(
            spark.range(0, 100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
