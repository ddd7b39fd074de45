"""Model jobs that read an input directory and return predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.buyers import PURCHASE_COLUMNS, compute_rfm_metrics
from orderloom.defaults import AS_OF, FORECAST_START, TRAINING_CUTOFF
from orderloom.marts.facts import build_facts_from_raw
from orderloom.models import (
    anomalies,
    buyers,
    categories,
    demand,
    payments,
    recommendations,
)
from orderloom.sources.inputs import Inputs
from orderloom.staging.orders import current_events, paid_lines, placed_lines
from orderloom.staging.products import product_master


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a payment failure model on historical orders and score newer orders."""
    events = current_events(Inputs(spark, data_dir).raw_orders, payments.EVENT_INPUTS)
    return payments.predict_payment_failures(events, cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict which buyers will order again within 90 days, to identify churn risk."""
    purchases = paid_lines(Inputs(spark, data_dir).raw_orders, PURCHASE_COLUMNS)
    return buyers.predict_repeat_purchases(purchases, cutoff)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    purchases = paid_lines(Inputs(spark, data_dir).raw_orders, PURCHASE_COLUMNS)
    return buyers.assign_rfm_clusters(compute_rfm_metrics(purchases, as_of))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each buyer based on purchase history."""
    columns = ["customer_id", "order_id", "product_id", "order_date"]
    purchases = paid_lines(Inputs(spark, data_dir).raw_orders, columns)
    return recommendations.recommend(purchases, cutoff)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories for uncategorised products so that reports can attribute their revenue."""
    return categories.impute_categories(
        product_master(Inputs(spark, data_dir).raw_products)
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily units per category for four weeks, with actuals for comparison."""
    columns = ["category", "order_date", "payment_status", "quantity"]
    return demand.forecast_demand(
        build_facts_from_raw(Inputs(spark, data_dir), columns), start
    )


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank orders that pass the data quality rules by anomaly score, with the main reason."""
    inputs = Inputs(spark, data_dir)
    lines = placed_lines(inputs.raw_orders)
    products = product_master(inputs.raw_products)
    return anomalies.score_orders(lines, products, as_of)
