"""Analytics jobs. Each reads from an input directory and returns a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import (
    baskets,
    buyers,
    closes,
    currencies,
    inventory,
    journeys,
    revenue,
)
from orderloom.defaults import AS_OF
from orderloom.marts.facts import build_facts_from_raw
from orderloom.sources.inputs import Inputs
from orderloom.staging import products
from orderloom.staging.fields import select_fields
from orderloom.staging.orders import current_events, order_lines, paid_lines


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's events into checkout, placement, payment and cancellation times."""
    columns = ["order_id", "event_type", "occurred_at", "payment_status"]
    return journeys.order_lifecycle(
        current_events(Inputs(spark, data_dir).raw_orders, columns)
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step: page view, cart, checkout and order."""
    columns = ["customer_id", "event_id", "event_type", "occurred_at", "channel"]
    return journeys.compute_conversion_funnel(
        current_events(Inputs(spark, data_dir).raw_orders, columns)
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that a customer added to the cart but did not order within 24 hours."""
    columns = ["customer_id", "product_id", "event_type", "occurred_at"]
    return journeys.find_abandoned_carts(
        order_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    columns = ["customer_id", "order_date", "net_amount"]
    return buyers.compute_cohort_retention(
        paid_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value."""
    lines = paid_lines(Inputs(spark, data_dir).raw_orders, buyers.PURCHASE_COLUMNS)
    return buyers.compute_rfm_scores(buyers.compute_rfm_metrics(lines, as_of))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids linked by shared emails or phone numbers to a single identity."""
    columns = ["customer_id", "email", "phone"]
    return buyers.resolve_customer_identities(
        current_events(Inputs(spark, data_dir).raw_orders, columns)
    )


def revenue_after_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly paid revenue net of cancellations, which the fact table does not reflect."""
    raw_orders = Inputs(spark, data_dir).raw_orders
    return revenue.compute_revenue_after_cancellations(
        paid_lines(
            raw_orders, ["order_id", "order_date", "currency_code", "net_amount"]
        ),
        current_events(raw_orders, ["order_id", "event_type"]),
    )


def revenue_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly paid revenue in USD, using the exchange rate as of each order date."""
    inputs = Inputs(spark, data_dir)
    lines = paid_lines(inputs.raw_orders, currencies.LINE_COLUMNS)
    return currencies.compute_monthly_revenue_usd(lines, inputs.exchange_rates)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's paid revenue as of every monthly close, with its restatements."""
    inputs = Inputs(spark, data_dir)
    return closes.compute_restatements(
        inputs.raw_orders, closes.get_monthly_closes(inputs.run_log)
    )


def regional_revenue_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid revenue and tax by country and region, separately for each currency."""
    inputs = Inputs(spark, data_dir)
    columns = ["order_id", "country_code", "currency_code", "net_amount"]
    return revenue.compute_regional_tax(
        paid_lines(inputs.raw_orders, columns), inputs.country_config
    )


def revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue by channel with rolling 7-day, 28-day and month-to-date totals."""
    columns = ["channel", "order_date", "net_amount"]
    return revenue.compute_daily_trends(
        paid_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def discount_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and margin by category and discount band."""
    measures = [
        "quantity",
        "discount_pct",
        "gross_amount",
        "net_amount",
        "effective_margin_pct",
    ]
    facts = build_facts_from_raw(
        Inputs(spark, data_dir), ["category", "payment_status", *measures]
    )
    return revenue.compute_discount_margins(facts)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of paid revenue."""
    columns = ["product_id", "net_amount"]
    return inventory.assign_abc_classes(
        paid_lines(Inputs(spark, data_dir).raw_orders, columns)
    )


def stock_cover(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each product's days of stock cover and flag products to reorder."""
    inputs = Inputs(spark, data_dir)
    lines = paid_lines(inputs.raw_orders, ["product_id", "order_date", "quantity"])
    return inventory.compute_stock_cover(
        products.product_master(inputs.raw_products), lines, as_of
    )


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each warehouse's stock per category, at cost and at list price."""
    return inventory.compute_stock_valuation(
        products.product_master(Inputs(spark, data_dir).raw_products)
    )


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each product stayed at or below its reorder level."""
    stock_fields = select_fields(
        products.DETAIL_FIELDS, ["qty_on_hand", "reorder_level"]
    )
    readings = products.readings(Inputs(spark, data_dir).raw_products, stock_fields)
    return inventory.find_low_stock_periods(readings)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequently co-purchased products for each product."""
    lines = paid_lines(Inputs(spark, data_dir).raw_orders, ["order_id", "product_id"])
    return baskets.get_top_product_pairs(baskets.get_basket_items(lines))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as candidates for bundling."""
    lines = paid_lines(Inputs(spark, data_dir).raw_orders, ["order_id", "product_id"])
    return baskets.find_frequent_itemsets(baskets.get_basket_items(lines))
