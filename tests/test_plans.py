"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from changelake.operators import skew
from changelake.operators.routing import bronze_rows, route
from changelake.plans.feed import audits
from changelake.plans.marts import orders, products
from changelake.plans.quality import checks
from changelake.plans.refresh import topics_to_silver_refresh
from changelake.plans.silver.models import build_current_state, order_history
from changelake.session import configured
from changelake.sources.dataset import Dataset
from changelake.tables import CUSTOMERS, ORDERS, CHANGE_ORDER_COLUMNS
from changelake.workspace import cached


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_current_state_applies_window_group_limit_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(
        build_current_state(Dataset(spark, awkward).bronze(CUSTOMERS), CUSTOMERS)
    )
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_order_history_shuffles_once_unless_skew_requires_map_side_limit(
    spark, awkward, plan_of, monkeypatch
):
    bronze_df = Dataset(spark, awkward).bronze(ORDERS)
    assert (
        count_shuffles(
            plan_of(
                order_history(skew.repartition_unless_skewed(bronze_df, "order_id"))
            )
        )
        == 1
    )
    assert count_shuffles(plan_of(orders.build_fulfilment_facts(bronze_df))) == 1

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2)
    plan = plan_of(order_history(skew.repartition_unless_skewed(bronze_df, "order_id")))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_order_id_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    assert "EqualTo(order_id,1)" in plan_of(checks.check_order_history(spark, sample))


def test_quality_check_prunes_unused_columns(spark, sample, plan_of):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        plan_of(checks.check_status_distribution(spark, sample)),
    )
    assert set(re.findall(r"(\w+)#", columns)) == {
        "order_id",
        "order_status",
        "_op",
        *CHANGE_ORDER_COLUMNS,
    }


def test_each_message_is_parsed_once(spark, sample, plan_of):
    dataset = Dataset(spark, sample)
    bronze_df = bronze_rows(route(dataset.messages(), dataset.registry()), ORDERS)
    for df in (
        bronze_df,
        audits.update_changed_columns(spark, sample),
        audits.before_image_breaks(spark, sample),
    ):
        plan = plan_of(df)
        assert (
            plan.count("parseJson"),
            plan.count("ArrowEvalPython"),
            plan.count("BatchEvalPython"),
        ) == (1, 1, 0)


def test_only_avro_messages_in_batch_reach_python_udf(spark, sample, plan_of):
    dataset = Dataset(spark, sample)
    with cached(
        dataset.messages().repartition(spark.sparkContext.defaultParallelism)
    ) as batch_df:
        assert re.search(
            r"ArrowEvalPython .*\n.* Project .*\n.* Filter .*0x00",
            plan_of(route(batch_df, dataset.registry())),
        )
        assert "Python" not in plan_of(route(batch_df, {}))


def test_tombstones_are_audited_in_one_scan_without_a_join(spark, sample, plan_of):
    plan = plan_of(audits.tombstone_audit(spark, sample))
    assert (
        plan.count("FileScan"),
        plan.count("Join"),
        plan.count("Exchange hashpartitioning(msg_key"),
    ) == (1, 0, 1)


def test_refresh_totals_read_materialized_silver_without_a_window(
    spark, awkward, plan_of
):
    plan = plan_of(topics_to_silver_refresh(spark, awkward))
    assert "stg_orders" in plan and "Window" not in plan


def test_prices_are_matched_to_orders_without_a_join(spark, sample, plan_of):
    assert "Join" not in plan_of(products.orders_priced_at_creation(spark, sample))


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, plan_of):
    fact_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 1, id) AS key", "xxhash64(id) AS load"
    )
    dimension_df = (
        spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_join_conf):
        totals_df = skew.join_dimension(fact_df, dimension_df, "key").selectExpr(
            "max(load)", "sum(count)"
        )
        totals_df.collect()
    assert "skew=true" in plan_of(totals_df)
