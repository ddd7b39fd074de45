"""Paid revenue by cancellation status, region, day and discount band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import (
    units_to_bigint,
    to_decimal,
    mean,
    net_revenue,
    to_high_precision_decimal,
    total,
    sum_units,
)
from orderloom.functions.text import is_true
from orderloom.operators.joins import join_lookup
from orderloom.staging.orders import is_paid

# Inclusive upper bound of each discount band, in percent. Larger discounts are "high".
DISCOUNT_BANDS = {"none": 0, "low": 10, "medium": 30}


def compute_revenue_after_cancellations(
    paid_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Split paid revenue into cancelled and retained amounts, by month and currency."""
    cancellations = (
        events.filter(F.col("event_type") == "order_cancelled")
        .select("order_id", F.lit(True).alias("is_cancelled"))
        .distinct()
    )
    orders = paid_lines.groupBy(
        month_start("order_date").alias("order_month"), "currency_code", "order_id"
    ).agg(F.sum(to_decimal("net_amount")).alias("net_amount"))
    is_cancelled = is_true(F.col("is_cancelled"))
    return (
        join_lookup(orders, cancellations, ["order_id"])
        .groupBy("order_month", "currency_code")
        .agg(
            F.count("order_id").alias("paid_orders"),
            F.count_if(is_cancelled).alias("cancelled_orders"),
            net_revenue().alias("paid_revenue"),
            net_revenue(is_cancelled).alias("cancelled_revenue"),
            net_revenue(~is_cancelled).alias("kept_revenue"),
        )
    )


def compute_regional_tax(paid_lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute paid revenue and tax by country, with region and currency subtotals."""
    orders = paid_lines.groupBy("currency_code", "country_code", "order_id").agg(
        F.sum(to_decimal("net_amount")).alias("net_amount"), F.count("*").alias("lines")
    )
    group_cols = ("currency_code", "region", "country_code")
    levels = ("country", "region", "currency")
    level_index = (F.grouping("region") + F.grouping("country_code")).cast("int")
    tax = F.col("net_amount").cast("double") * F.col("tax_rate_pct") / 100
    report = (
        join_lookup(orders, countries, ["country_code"])
        .withColumn("tax", tax)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.lit(list(levels))[level_index].alias("level"),
            F.count_distinct("order_id").alias("orders"),
            net_revenue().alias("net_revenue"),
            total(to_high_precision_decimal("tax")).cast("double").alias("tax_amount"),
            total(F.when(F.isnull("tax_rate_pct"), F.col("lines"))).alias(
                "unrated_lines"
            ),
        )
    )
    return report.select(
        "level", *group_cols, "orders", "net_revenue", "tax_amount", "unrated_lines"
    )


def compute_daily_trends(paid_lines: DataFrame) -> DataFrame:
    """Compute daily revenue by channel, with trailing totals and the week-over-week ratio."""
    daily_revenue = (
        paid_lines.filter(F.isnotnull("order_date"))
        .groupBy("channel", "order_date")
        .agg(total(to_decimal("net_amount")).alias("revenue"))
    )
    channel_window = Window.partitionBy("channel").orderBy(F.unix_date("order_date"))
    mtd_window = Window.partitionBy("channel", month_start("order_date")).orderBy(
        "order_date"
    )

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("revenue")
            .over(channel_window.rangeBetween(start_offset, end_offset))
            .cast("double")
        )

    revenue = F.col("revenue").cast("double")
    return daily_revenue.select(
        "channel",
        "order_date",
        revenue.alias("net_revenue"),
        sum_revenue_between(-6, 0).alias("revenue_7d"),
        sum_revenue_between(-27, 0).alias("revenue_28d"),
        F.sum("revenue").over(mtd_window).cast("double").alias("month_to_date"),
        F.try_divide(revenue, sum_revenue_between(-7, -7)).alias("week_ratio"),
    )


def compute_discount_margins(facts_with_margin: DataFrame) -> DataFrame:
    """Compute sales and average effective margin by category and discount band."""
    discount = F.col("discount_pct")
    band = F.when(discount.isNull(), "unknown")
    for name, upper_bound in DISCOUNT_BANDS.items():
        band = band.when(discount <= upper_bound, name)
    return (
        facts_with_margin.filter(is_paid())
        .groupBy("category", band.otherwise("high").alias("discount_band"))
        .agg(
            F.count("*").alias("line_count"),
            units_to_bigint(sum_units(F.zeroifnull("quantity"))).alias("units"),
            total("gross_amount").alias("gross_revenue"),
            net_revenue().alias("net_revenue"),
            mean("effective_margin_pct").alias("avg_effective_margin_pct"),
        )
    )
