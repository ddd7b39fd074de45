"""Approximate aggregation jobs. Each reads an input directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.estimates import sketches
from orderloom.marts.facts import build_facts_from_raw
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse
from orderloom.staging.orders import order_lines, paid_lines


def approx_sales_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and orders by month, channel group and category, with subtotals."""
    dimensions = ["order_date", "channel_group", "category"]
    columns = [*dimensions, "payment_status", "customer_id", "order_id"]
    return sketches.estimate_sales_reach(
        build_facts_from_raw(Inputs(spark, data_dir), columns)
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches per channel and use them to estimate rolling distinct buyers."""
    paid_df = paid_lines(
        Inputs(spark, data_dir).raw_orders, ["channel", "order_date", "customer_id"]
    )
    daily_df = sketches.build_daily_buyer_sketches(paid_df)
    return sketches.estimate_rolling_buyers(
        Warehouse(spark, output_dir).publish("daily_buyers", daily_df)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, since the mean can mislead."""
    columns = ["order_id", "channel", "currency_code", "net_amount"]
    return sketches.estimate_order_value_quantiles(
        paid_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and cities that appear in at least 1% of order lines."""
    columns = ["customer_id", "product_id", "city"]
    return sketches.find_hot_keys(
        order_lines(Inputs(spark, data_dir).raw_orders, columns), columns
    )


def approx_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staged order lines: null, empty-string and distinct counts."""
    lines = order_lines(Inputs(spark, data_dir).raw_orders)
    return sketches.profile_columns(lines, amounts=["net_amount"])
