"""Predict cancellation probability and delivery time at the moment an order is placed.

Both models train only on data ingested before a cutoff, and score orders placed from the cutoff
onward using only their first row. Orders with identical features are aggregated into one weighted
example, so the cost of fitting does not depend on the number of orders.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from changelake.functions.times import timestamp_literal, seconds_between
from changelake.sources.dataset import Dataset
from changelake.tables import ORDERS, CHANGE_ORDER_COLUMNS
from changelake.workspace import materialize, new_workspace

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2024, 12, 23)

_FEATURE_COLUMNS = ("created_by", "country", "city", "street", "ordered_quantity")
# Every feature token is hashed into one of these buckets, so none is dropped regardless of cardinality.
_NUM_HASH_FEATURES = 2**13
_REGULARIZATION = 0.01


@dataclass(frozen=True)
class Forecast:
    """A fitted model, its predictions for post-cutoff orders, and a one-row evaluation report."""

    model: PipelineModel
    predictions: DataFrame
    report: DataFrame


def build_labeled_orders(bronze_orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row of features (``traits``) and labels for each order whose first change is an insert.

    For orders placed before ``cutoff`` (``is_past``), labels use only changes ingested before the cutoff.
    ``cancelled`` is 1 if cancelled, 0 if delivered or null if still open. ``hours`` is the delivery time.
    """
    status = col("order_status")
    pre_cutoff = col("_ingested_at") < timestamp_literal(cutoff)

    def get_labels(mask: Column) -> Column:
        cancelled = when(status == "CANCELLED", 1.0).when(status == "DELIVERED", 0.0)
        delivered_at = when(status == "DELIVERED", col("modified_at"))
        return struct(
            F.max(when(mask, cancelled)).alias("cancelled"),
            F.min(when(mask, delivered_at)).alias("delivered_at"),
        )

    return (
        bronze_orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(
                struct(*CHANGE_ORDER_COLUMNS, "_op", "created_at", *_FEATURE_COLUMNS)
            ).alias("placed"),
            bool_or(pre_cutoff).alias("is_past"),
            when(bool_or(pre_cutoff), get_labels(pre_cutoff))
            .otherwise(get_labels(lit(True)))
            .alias("outcome"),
        )
        .filter("placed._op = 'c'")
        .select(
            "order_id",
            "is_past",
            _feature_tokens(col("placed")).alias("traits"),
            # asinh behaves like a logarithm for large quantities but is also defined for zero and negative values.
            asinh(zeroifnull("placed.ordered_quantity")).alias("log_quantity"),
            "outcome.cancelled",
            (seconds_between("placed.created_at", "outcome.delivered_at") / 3600).alias(
                "hours"
            ),
        )
    )


def _feature_tokens(order: Column) -> Column:
    """Return the categorical feature tokens for an order."""
    return array(
        concat_ws("=", lit("country"), order["country"]),
        concat_ws("=", lit("channel"), order["created_by"]),
        when(order["city"].isNull(), "no city").otherwise("city"),
        when(order["street"].isNull(), "no street").otherwise("street"),
        when(order["ordered_quantity"].isNull(), "no quantity").otherwise("quantity"),
    )


def forecast_cancellations(
    bronze_orders: DataFrame, cutoff: datetime, location: str
) -> Forecast:
    """Fit a logistic regression and save it with its ROC AUC report under ``location``."""
    orders = materialize(
        build_labeled_orders(bronze_orders, cutoff).drop("hours"), f"{location}/orders"
    )
    examples = (
        orders.filter("is_past AND cancelled IS NOT NULL")
        .groupBy("traits", "log_quantity", "cancelled")
        .count()
    )
    model = _fit_and_save_model(
        examples, LogisticRegression(), assumed_labels=[0.0, 1.0], location=location
    )
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    scored = model.transform(orders.filter("NOT is_past")).withColumn(
        "cancel_probability", probability
    )
    report = _publish_report(compute_roc_auc(scored), location)
    return Forecast(model, scored.select("order_id", "cancel_probability"), report)


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC over orders with a known outcome. The AUC is null unless both classes are present."""
    label_counts = (
        scored.filter("cancelled IS NOT NULL")
        .groupBy("cancel_probability", "cancelled")
        .count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability", labelCol="cancelled", weightCol="count"
    )
    auc = None if label_counts.isEmpty() else evaluator.evaluate(label_counts)
    return label_counts.select(
        expr("coalesce(sum(count), 0) AS decided_orders"),
        expr(
            "coalesce(sum(count) FILTER (WHERE cancelled = 1), 0) AS cancelled_orders"
        ),
        when(F.min("cancelled") < F.max("cancelled"), lit(auc).cast("double")).alias(
            "area_under_roc"
        ),
    )


def forecast_delivery_times(
    bronze_orders: DataFrame, cutoff: datetime, location: str
) -> Forecast:
    """Fit a linear regression on log delivery hours and save it with its error report under ``location``.

    Inverting the log transform approximates the conditional median, which minimizes mean absolute
    error (MAE). The report compares the model's MAE with a baseline that predicts the overall median.
    """
    orders = materialize(
        build_labeled_orders(bronze_orders, cutoff).drop("cancelled"),
        f"{location}/orders",
    )
    by_features = orders.filter("is_past AND hours >= 0").groupBy(
        "traits", "log_quantity"
    )
    examples = by_features.agg(avg(log1p("hours")), count("*"))
    model = _fit_and_save_model(
        examples, LinearRegression(), assumed_labels=[math.log1p(24)], location=location
    )
    predicted_hours = expr("round(greatest(expm1(prediction), 0D), 4)")
    scored = model.transform(orders.filter("NOT is_past")).withColumn(
        "predicted_hours", predicted_hours
    )
    median = orders.filter("is_past").agg(percentile_approx("hours", 0.5)).scalar()
    report = scored.withColumn("median_hours", median).selectExpr(
        "count(hours) AS delivered_orders",
        "avg(abs(hours - predicted_hours)) AS model_error_hours",
        "avg(abs(hours - median_hours)) AS median_error_hours",
    )
    return Forecast(
        model,
        scored.select("order_id", "predicted_hours"),
        _publish_report(report, location),
    )


def _fit_and_save_model(
    observed: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    assumed_labels: list[float],
    location: str,
) -> PipelineModel:
    """Fit and save a model on (traits, log quantity, label, weight) rows.

    Synthetic examples built from ``assumed_labels`` act as priors, so the model can be fitted without history.
    """
    priors = observed.sparkSession.range(1).select(
        array(), lit(0.0), explode(lit(assumed_labels)), lit(1)
    )
    examples = observed.union(priors).toDF("traits", "log_quantity", "label", "weight")
    examples = materialize(examples, f"{location}/examples")
    stages = [
        HashingTF(
            inputCol="traits", outputCol="hashed_traits", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(
            inputCols=["hashed_traits", "log_quantity"], outputCol="features"
        ),
        estimator.setParams(weightCol="weight", regParam=_REGULARIZATION),
    ]
    Pipeline(stages=stages).fit(examples).save(f"{location}/model")
    # Reload because a freshly fitted model references the session, which can't always be serialized to executors.
    return PipelineModel.load(f"{location}/model")


def _publish_report(report: DataFrame, location: str) -> DataFrame:
    saved_report = materialize(report, f"{location}/report")
    log.info("Quality of the model in %s: %s", location, saved_report.first().asDict())
    return saved_report


def order_cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each order placed at or after ``cutoff``."""
    orders = Dataset(spark, data_dir).bronze(ORDERS)
    return forecast_cancellations(
        orders, cutoff, new_workspace(spark, "cancellations")
    ).predictions


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the hours to delivery of each order placed at or after ``cutoff``."""
    orders = Dataset(spark, data_dir).bronze(ORDERS)
    return forecast_delivery_times(
        orders, cutoff, new_workspace(spark, "delivery-times")
    ).predictions
