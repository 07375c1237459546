"""Tests that the models outperform a naive baseline on held-out orders, without data leakage."""

import math
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from changelake.plans.marts import forecasts
from changelake.plans.marts.forecasts import DEFAULT_CUTOFF
from changelake.sources.dataset import Dataset
from changelake.tables import ORDERS
from tests.brute_force import group_by, position
from tests.building import NOON, change, read_input, to_dataframe, write_dataset
from tests.comparing import assert_same_rows

QUERIES = [forecasts.order_cancellation_model, forecasts.delivery_time_model]


def get_order_histories(rows):
    """Return the changes for each order, oldest first, skipping orders whose first change is not an insert."""
    histories = group_by(sorted(rows, key=position), lambda row: row["order_id"])
    return {
        order_id: rows
        for order_id, rows in histories.items()
        if order_id is not None and rows[0]["_op"] == "c"
    }


def get_orders_since_cutoff(data_dir):
    histories = get_order_histories(read_input(data_dir, "bronze_orders"))
    return {
        order_id: rows
        for order_id, rows in histories.items()
        if rows[0]["_ingested_at"] >= DEFAULT_CUTOFF
    }


def delivery_hours(histories):
    for order_id, rows in histories.items():
        delivery_times = [
            row["modified_at"]
            for row in rows
            if row["order_status"] == "DELIVERED" and row["modified_at"]
        ]
        if delivery_times and rows[0]["created_at"]:
            yield order_id, (min(delivery_times) - rows[0]["created_at"]) / timedelta(
                hours=1
            )


def test_cancelled_orders_score_higher_than_delivered_orders(spark, sample, tmp_path):
    forecast = forecasts.forecast_cancellations(
        Dataset(spark, sample).bronze(ORDERS), DEFAULT_CUTOFF, str(tmp_path)
    )
    scores = dict(forecast.predictions.collect())
    statuses_by_order = {
        order_id: {row["order_status"] for row in rows}
        for order_id, rows in get_orders_since_cutoff(sample).items()
    }
    cancelled = [
        scores[order_id]
        for order_id, statuses in statuses_by_order.items()
        if "CANCELLED" in statuses
    ]
    delivered = [
        scores[order_id]
        for order_id, statuses in statuses_by_order.items()
        if "DELIVERED" in statuses and "CANCELLED" not in statuses
    ]
    auc = (np.sign(np.subtract.outer(cancelled, delivered)).mean() + 1) / 2

    assert auc > 0.75
    assert forecast.report.first() == (
        len(cancelled + delivered),
        len(cancelled),
        pytest.approx(auc, abs=1e-3),
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == len(
        forecast.model.stages
    )


def test_delivery_time_model_outperforms_median_baseline(spark, sample, tmp_path):
    forecast = forecasts.forecast_delivery_times(
        Dataset(spark, sample).bronze(ORDERS), DEFAULT_CUTOFF, str(tmp_path)
    )
    predicted = dict(forecast.predictions.collect())
    actual = dict(delivery_hours(get_orders_since_cutoff(sample)))
    training_histories = get_order_histories(
        row
        for row in read_input(sample, "bronze_orders")
        if row["_ingested_at"] < DEFAULT_CUTOFF
    )
    median = statistics.median(hours for _, hours in delivery_hours(training_histories))
    model_mae = statistics.mean(
        abs(hours - predicted[order_id]) for order_id, hours in actual.items()
    )
    baseline_mae = statistics.mean(abs(hours - median) for hours in actual.values())

    assert model_mae < 0.8 * baseline_mae
    assert forecast.report.first() == pytest.approx(
        (len(actual), model_mae, baseline_mae), rel=1e-3
    )


@pytest.mark.parametrize("query", QUERIES)
def test_predictions_ignore_changes_after_order_creation(
    spark, sample, tmp_path, query
):
    holdout_histories = get_orders_since_cutoff(sample)
    training_rows = [
        row
        for row in read_input(sample, "bronze_orders")
        if row["_ingested_at"] < DEFAULT_CUTOFF
    ]
    truncated_dir = write_dataset(
        tmp_path,
        bronze_orders=training_rows + [rows[0] for rows in holdout_histories.values()],
    )
    predictions = query(spark, sample).collect()
    assert (
        sorted(order_id for order_id, _ in predictions)
        == sorted(holdout_histories)
        != []
    )
    assert_same_rows(query(spark, truncated_dir), predictions)


@pytest.mark.parametrize("query", QUERIES)
def test_orders_are_scored_without_training_data(spark, awkward, tmp_path, query):
    rows = [
        row
        for row in read_input(awkward, "bronze_orders")
        if row["_ingested_at"] >= DEFAULT_CUTOFF
    ]
    predictions = dict(
        query(spark, write_dataset(tmp_path, bronze_orders=rows)).collect()
    )
    assert predictions.keys() == get_order_histories(rows).keys()
    assert all(0 <= value < math.inf for value in predictions.values())


def test_rare_categories_and_large_quantities_affect_predictions(spark, tmp_path):
    # Each training example is (country, quantity, hours to delivery).
    examples = [(f"country {n // 2}", 30, 20) for n in range(1200)] + [
        ("rare", 30, 400),
        ("country 0", 3000, 200),
    ]
    rows = []
    for order_id, (country, quantity, hours) in enumerate(examples):
        row = {
            "order_id": order_id,
            "country": country,
            "ordered_quantity": quantity,
            "created_at": NOON,
        }
        delivery = {
            "order_status": "DELIVERED",
            "modified_at": NOON + timedelta(hours=hours),
        }
        rows += [
            change("c", 2 * order_id, NOON, **row),
            change("u", 2 * order_id + 1, NOON, **row, **delivery),
        ]
    for order_id, (country, quantity) in enumerate(
        [("country 1", 30), ("rare", 30), ("country 1", 3000)], len(examples)
    ):
        rows.append(
            change(
                "c",
                2 * order_id,
                DEFAULT_CUTOFF,
                order_id=order_id,
                country=country,
                ordered_quantity=quantity,
            )
        )
    forecast = forecasts.forecast_delivery_times(
        to_dataframe(spark, "bronze_orders", rows), DEFAULT_CUTOFF, str(tmp_path)
    )
    typical_hours, rare_country_hours, large_order_hours = (
        hours for _, hours in sorted(forecast.predictions.collect())
    )
    assert min(rare_country_hours, large_order_hours) > 5 * typical_hours


def test_orders_are_scored_after_session_has_used_an_observation(spark, sample):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        forecasts.order_cancellation_model(spark, sample)
        .agg(F.max("cancel_probability"))
        .first()[0]
        < 1
    )
