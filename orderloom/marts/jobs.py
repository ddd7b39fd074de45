"""Jobs that fully rebuild a mart from an input directory. Use a build to run several at once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import AS_OF
from orderloom.marts import customers, facts, reports
from orderloom.quality import rules
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse
from orderloom.staging.orders import order_lines, placed_lines
from orderloom.staging.products import product_master


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placed order lines with product attributes and a discount flag."""
    inputs = Inputs(spark, data_dir)
    lines = order_lines(inputs.raw_orders)
    products = product_master(inputs.raw_products)
    return facts.enrich_orders(lines, products)


def order_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    show_margin: bool = False,
) -> DataFrame:
    """Rebuild the fact table, partitioned by order month, and check its minimum row count."""
    fact_rows = facts.build_facts_from_raw(
        Inputs(spark, data_dir), facts.get_fact_columns(show_margin)
    )
    published = Warehouse(spark, output_dir).publish(
        "order_facts", fact_rows, facts.FACT_LAYOUT
    )
    rules.run_tests("order_facts", published, rules.fact_rules())
    return published


def order_facts_with_margin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with each line's margin after discount."""
    return order_facts(spark, data_dir, output_dir, show_margin=True)


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute order count, revenue, recency and segment for each customer profile."""
    return customers.build_customer_summary(
        order_lines(Inputs(spark, data_dir).raw_orders), as_of
    )


def customer_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the customer dimension and validate its average order value."""
    summary = customer_summary(spark, data_dir, as_of)
    dimension = customers.customer_dimension(
        summary, Inputs(spark, data_dir).country_config
    )
    published = Warehouse(spark, output_dir).publish("customer_dimension", dimension)
    rules.run_tests("customer_dimension", published, rules.dimension_rules())
    return published


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer id with the latest non-empty attributes and lifetime totals."""
    return customers.build_current_customers(
        order_lines(Inputs(spark, data_dir).raw_orders)
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly report of orders, revenue, discounts, top category and top channel."""
    lines = facts.build_facts_from_raw(
        Inputs(spark, data_dir), reports.MONTHLY_INPUT_COLUMNS
    )
    report = reports.monthly_revenue(lines)
    return Warehouse(spark, output_dir).publish("monthly_revenue", report)


def channel_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily report of orders, payment success and revenue per sales channel."""
    lines = placed_lines(
        Inputs(spark, data_dir).raw_orders, reports.CHANNEL_INPUT_COLUMNS
    )
    report = reports.channel_performance(lines)
    return Warehouse(spark, output_dir).publish("channel_performance", report)


def product_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the report of units and revenue per product, ranked within each category."""
    lines = facts.build_facts_from_raw(Inputs(spark, data_dir), reports.PRODUCT_INPUTS)
    report = reports.product_performance(lines)
    return Warehouse(spark, output_dir).publish("product_performance", report)


def category_pivot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Sequence[str] = reports.MAIN_CATEGORIES,
) -> DataFrame:
    """Rebuild the report of each customer's revenue, with one column per listed category."""
    lines = facts.build_facts_from_raw(Inputs(spark, data_dir), reports.PIVOT_INPUTS)
    report = reports.category_pivot(lines, categories)
    return Warehouse(spark, output_dir).publish("category_pivot", report)
