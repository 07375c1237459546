"""Estimate the probability that an open order is delivered or cancelled from its product's status transitions.

The observed transitions of each product form a Markov chain. Each open status is a row of the transition
matrix, stored as an array column with one weight per target status and one for the absorbing ``STUCK`` state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from changelake.operators.latest import deduplicate_messages, exclude_deletes
from changelake.operators.sequences import KeyedSequences
from changelake.sources.dataset import Dataset
from changelake.tables import OPEN_STATUSES, ORDERS, STATUSES

_STUCK = "STUCK"
_TARGET_STATES = (*STATUSES, _STUCK)


def status_moves(bronze_orders: DataFrame) -> DataFrame:
    """Return transitions from an open status to a different status, with the order's product at the time."""
    changes = exclude_deletes(deduplicate_messages(bronze_orders)).filter(
        isnotnull("order_id")
        & isnotnull("product_item_id")
        & col("order_status").isin(*STATUSES)
    )
    return (
        KeyedSequences.of(bronze_orders, ["order_id"])
        .with_next(changes, "order_status")
        .selectExpr(
            "product_item_id",
            "order_status AS from_status",
            "next.order_status AS to_status",
        )
        .filter(
            col("from_status").isin(*OPEN_STATUSES)
            & (col("from_status") != col("to_status"))
        )
    )


def compute_outcome_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute transition counts and absorption probabilities per product and open status with outgoing transitions.

    State elimination gives exact results for paths of any length, including cycles, without iterating to convergence.
    """

    def count_transitions(src: str) -> Column:
        counts = [
            f"double(count_if(from_status = '{src}' AND to_status = '{dst}'))"
            for dst in _TARGET_STATES
        ]
        return array(*map(expr, counts)).alias(src)

    chains = transitions.groupBy("product_item_id").agg(
        *map(count_transitions, OPEN_STATUSES)
    )
    chains = chains.withColumns(
        {f"moves_from_{status}": _total(col(status)) for status in OPEN_STATUSES}
    )
    for status in OPEN_STATUSES:
        chains = _eliminate_state(chains, status)
    outcomes = [
        struct(
            lit(status).alias("order_status"),
            col(f"moves_from_{status}").cast("bigint").alias("moves"),
            col(status)[_TARGET_STATES.index("DELIVERED")].alias("p_delivered"),
            col(status)[_TARGET_STATES.index("CANCELLED")].alias("p_cancelled"),
        )
        for status in OPEN_STATUSES
    ]
    return chains.select("product_item_id", inline(array(*outcomes))).filter(
        "moves > 0"
    )


def _eliminate_state(chains: DataFrame, status: str) -> DataFrame:
    """Eliminate ``status`` as a target by redistributing its incoming weight across its outgoing transitions."""
    state_idx = _TARGET_STATES.index(status)

    def mask_state(src: str) -> Column:
        return transform(
            src, lambda weight, i: when(i == state_idx, 0.0).otherwise(weight)
        )

    def redistribute_weights(src: str) -> Column:
        return zip_with(
            mask_state(src),
            status,
            lambda weight, prob: weight + col(src)[state_idx] * prob,
        )

    outgoing_weight = _total(mask_state(status))
    exit_probs = transform(mask_state(status), lambda weight: weight / outgoing_weight)
    stuck_probs = lit([float(target == _STUCK) for target in _TARGET_STATES])
    chains = chains.withColumn(
        status, when(outgoing_weight > 0, exit_probs).otherwise(stuck_probs)
    )
    return chains.withColumns(
        {src: redistribute_weights(src) for src in OPEN_STATUSES if src != status}
    )


def _total(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)


def order_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery and cancellation probabilities for open orders of each product."""
    return compute_outcome_probabilities(
        status_moves(Dataset(spark, data_dir).bronze(ORDERS))
    )
