"""Predict payment failure probability from features available when the order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import safe_log1p
from orderloom.models.logistic import predict_probability
from orderloom.sources.scratch import materialize
from orderloom.staging.orders import is_placed

# Event columns required by the model.
EVENT_INPUTS = (
    "event_id",
    "event_type",
    "order_date",
    "order_total",
    "channel",
    "payment_method",
    "payment_status",
)


def predict_payment_failures(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on settled orders dated before ``cutoff`` and score those dated on or after it."""
    features = {
        "payment_method": F.col("payment_method"),
        "channel": F.col("channel"),
        "order_size": safe_log1p(F.col("order_total")),
        "has_total": F.isnotnull("order_total"),
    }
    settled_orders = events.filter(
        is_placed() & F.col("payment_status").isin("success", "failed")
    )
    labeled_df = materialize(
        settled_orders.filter(F.isnotnull("event_id")).select(
            "event_id",
            "order_date",
            (F.col("payment_status") == "failed").alias("failed"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    is_before_cutoff = F.col("order_date") < cutoff
    train_df = labeled_df.filter(is_before_cutoff)
    scoring_df = labeled_df.filter(~is_before_cutoff)
    scored = predict_probability(
        train_df, scoring_df, list(features), "failed", "failure_probability"
    )
    return scored.select("event_id", "failed", "failure_probability")
