"""Customer order metrics, aggregated by profile and by customer id."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import to_decimal, sum_if
from orderloom.functions.numbers import divide_and_round
from orderloom.operators.aggregates import count_where, latest_non_empty
from orderloom.operators.joins import join_lookup
from orderloom.staging.orders import CUSTOMER_DETAILS, is_paid, is_placed

PROFILE_COLUMNS = ("customer_id", *CUSTOMER_DETAILS)

# Minimum order count for each segment, regardless of payment status.
SEGMENT_MIN_ORDERS = {"Platinum": 10, "Gold": 5, "Silver": 2, "Bronze": 0}


def assign_segment(
    order_count: Column, min_orders: Mapping[str, int] = SEGMENT_MIN_ORDERS
) -> Column:
    """Return the highest segment whose threshold the order count meets."""
    segments_desc = sorted(min_orders, key=min_orders.get, reverse=True)
    return F.coalesce(
        *(F.when(order_count >= min_orders[name], name) for name in segments_desc)
    )


def build_customer_summary(lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate orders by profile. A customer whose details changed has multiple rows.

    Order counts and revenue cover paid orders; recency and segment use all placed orders.
    Pre-aggregating by order avoids distinct counts and reduces skew from large accounts.
    """
    order_totals = (
        lines.filter(is_placed())
        .groupBy(*PROFILE_COLUMNS, "order_id")
        .agg(
            F.bool_or(is_paid()).alias("has_paid"),
            sum_if(is_paid(), F.col("gross_amount")).alias("gross"),
            sum_if(is_paid(), to_decimal("net_amount")).alias("net"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    paid_order_count = count_where("order_id", F.col("has_paid"))
    return order_totals.groupBy(*PROFILE_COLUMNS).agg(
        paid_order_count.alias("total_orders"),
        F.sum("gross").alias("total_gross_revenue"),
        F.sum("net").cast("double").alias("total_net_revenue"),
        divide_and_round(F.sum("net"), paid_order_count).alias("avg_order_value"),
        F.datediff(F.lit(as_of), F.max("last_order_date")).alias(
            "days_since_last_order"
        ),
        assign_segment(F.count("order_id")).alias("customer_segment"),
    )


def customer_dimension(summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Join country attributes to each profile summary, with nulls for unmatched countries."""
    return join_lookup(summary, countries, ["country_code"]).select(
        *PROFILE_COLUMNS,
        "country_name",
        "region",
        "currency_default",
        "tax_rate_pct",
        "total_orders",
        "total_gross_revenue",
        "total_net_revenue",
        "avg_order_value",
        "customer_segment",
        "days_since_last_order",
    )


def build_current_customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer id with the latest non-empty attributes and lifetime totals."""
    profiles_and_orders = (
        lines.filter(is_placed() & F.isnotnull("customer_id"))
        .groupingSets(
            [PROFILE_COLUMNS, ("customer_id", "order_id")], *PROFILE_COLUMNS, "order_id"
        )
        .agg(
            (F.grouping("order_id") == 1).alias("is_profile"),
            F.max("_loaded_at").alias("last_loaded_at"),
            F.bool_or(is_paid()).alias("has_paid"),
            sum_if(is_paid(), to_decimal("net_amount")).alias("net"),
        )
    )
    return profiles_and_orders.groupBy("customer_id").agg(
        *(
            latest_non_empty(name, by="last_loaded_at").alias(name)
            for name in CUSTOMER_DETAILS
        ),
        F.count_if("is_profile").alias("profiles"),
        count_where("order_id", F.col("has_paid")).alias("total_orders"),
        sum_if(F.col("is_profile"), F.col("net"))
        .cast("double")
        .alias("total_net_revenue"),
        assign_segment(F.count("order_id")).alias("customer_segment"),
    )
