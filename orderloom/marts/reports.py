"""The four mart reports. Each scans the facts once, using grouping sets for multiple grains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import (
    units_to_bigint,
    to_decimal,
    mean,
    to_high_precision_decimal,
    sum_if,
    sum_units,
)
from orderloom.functions.numbers import divide_and_round
from orderloom.marts.facts import PRODUCT_ATTRIBUTES
from orderloom.operators.aggregates import count_where, pivot_sums, argmax_where
from orderloom.operators.ranking import rank_within_group
from orderloom.staging.orders import is_paid

# Default categories to pivot into revenue columns.
MAIN_CATEGORIES = ("Electronics", "Apparel", "Home Goods")

_PRODUCT_COLUMNS = ("product_id", *PRODUCT_ATTRIBUTES)

# The fact columns that each report reads.
_ORDER_AMOUNT_COLUMNS = (
    "order_id",
    "order_date",
    "payment_status",
    "gross_amount",
    "net_amount",
)
MONTHLY_INPUT_COLUMNS = (*_ORDER_AMOUNT_COLUMNS, "channel", "category", "discount_pct")
CHANNEL_INPUT_COLUMNS = (*_ORDER_AMOUNT_COLUMNS, "channel", "payment_method")
PRODUCT_INPUTS = (
    *_PRODUCT_COLUMNS,
    "payment_status",
    "quantity",
    "discount_pct",
    "net_amount",
)
PIVOT_INPUTS = ("customer_id", "category", "net_amount")


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate paid orders, revenue and discounts by month, with the top category and channel.

    The top category has the highest paid revenue. The top channel and average discount include
    all payment statuses. Lines with a null date form one row with no top category or channel.
    """
    month_keys = ("order_year", "order_month")
    gross, net = F.col("gross_amount"), F.col("net")
    aggregates = {
        "gross": sum_if(is_paid(), gross, otherwise=0),
        "net": sum_if(is_paid(), net, otherwise=0),
        "given": sum_if(is_paid(), gross - net, otherwise=0),
        "paid_net": sum_if(is_paid(), net),
        "paid_lines": F.count_if(is_paid()),
        "discount_sum": F.sum(to_high_precision_decimal("discount_pct")),
        "discounts": F.count("discount_pct"),
    }
    lines = facts.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "net": to_decimal("net_amount"),
        }
    )
    grains = [
        (*month_keys, "order_id"),
        (*month_keys, "channel", "order_id"),
        (*month_keys, "category"),
    ]
    grain = (
        F.when(F.grouping("category") == 0, "category")
        .when(F.grouping("channel") == 0, "channel")
        .otherwise("month")
    )
    subtotals = lines.groupingSets(
        grains, *month_keys, "order_id", "channel", "category"
    ).agg(
        grain.alias("grain"), *(expr.alias(name) for name, expr in aggregates.items())
    )
    has_paid = F.col("paid_lines") > 0
    grain_totals = subtotals.groupBy(*month_keys, "grain", "channel", "category").agg(
        F.count("order_id").alias("orders"),
        count_where("order_id", has_paid).alias("paid_orders"),
        *(F.sum(name).alias(name) for name in aggregates),
    )

    def sum_monthly(column: str) -> Column:
        return sum_if(F.col("grain") == "month", F.col(column))

    def is_dated_at_grain(grain_name: str) -> Column:
        return (F.col("grain") == grain_name) & F.isnotnull("order_year")

    avg_discount = F.try_divide(
        sum_monthly("discount_sum").cast("double"), sum_monthly("discounts")
    )
    return grain_totals.groupBy(*month_keys).agg(
        sum_monthly("paid_orders").alias("total_orders"),
        sum_monthly("gross").alias("total_gross_revenue"),
        sum_monthly("net").cast("double").alias("total_net_revenue"),
        sum_monthly("given").cast("double").alias("total_discount_given"),
        avg_discount.alias("avg_discount_pct"),
        argmax_where(
            "category", "paid_net", is_dated_at_grain("category") & has_paid
        ).alias("top_category"),
        argmax_where("channel", "orders", is_dated_at_grain("channel")).alias(
            "top_channel"
        ),
    )


def channel_performance(facts: DataFrame) -> DataFrame:
    """Aggregate orders, payment success and revenue (all payment statuses) by day and channel.

    ``cancelled_orders`` counts orders with a failed payment; the facts exclude cancellation events.
    The most used payment method is chosen by line count, and is null if the date or channel is.
    """
    group_keys = ("order_date", "channel")
    grains = [(*group_keys, "order_id"), (*group_keys, "payment_method")]
    lines = facts.select(*CHANNEL_INPUT_COLUMNS, to_decimal("net_amount").alias("net"))
    subtotals = lines.groupingSets(
        grains, *group_keys, "order_id", "payment_method"
    ).agg(
        (F.grouping("order_id") == 1).alias("of_method"),
        F.count("*").alias("lines"),
        F.bool_or(is_paid()).alias("has_paid"),
        F.bool_or(F.col("payment_status") == "failed").alias("has_failed"),
        F.sum("gross_amount").alias("gross"),
        F.sum("net").alias("net"),
    )

    is_method_grain = F.col("of_method")
    order_count = F.count("order_id")
    paid_order_count = count_where("order_id", F.col("has_paid"))
    net_revenue = sum_if(is_method_grain, F.col("net"))
    has_group_keys = F.isnotnull("order_date") & F.isnotnull("channel")
    return subtotals.groupBy(*group_keys).agg(
        order_count.alias("total_orders"),
        paid_order_count.alias("successful_orders"),
        count_where("order_id", F.col("has_failed")).alias("cancelled_orders"),
        divide_and_round(paid_order_count * 100, order_count).alias("success_rate_pct"),
        sum_if(is_method_grain, F.col("gross")).alias("total_gross_revenue"),
        net_revenue.cast("double").alias("total_net_revenue"),
        divide_and_round(net_revenue, order_count).alias("avg_order_value"),
        argmax_where("payment_method", "lines", is_method_grain & has_group_keys).alias(
            "most_used_payment_method"
        ),
    )


def product_performance(facts: DataFrame) -> DataFrame:
    """Aggregate paid units and revenue by product, and rank by revenue within each category.

    The average discount includes all payment statuses. A product's attributes can differ between
    loads; each distinct set of attributes is aggregated and ranked separately.
    """
    units_sold = sum_units(F.when(is_paid(), F.col("quantity")).otherwise(0))
    totals = facts.groupBy(*_PRODUCT_COLUMNS).agg(
        units_to_bigint(units_sold).alias("total_units_sold"),
        sum_if(is_paid(), to_decimal("net_amount"), otherwise=0).alias(
            "total_net_revenue"
        ),
        mean("discount_pct").alias("avg_discount_pct"),
    )
    return rank_within_group(
        totals, ["category"], "total_net_revenue", "revenue_rank"
    ).withColumns(
        {
            "total_net_revenue": F.col("total_net_revenue").cast("double"),
            "revenue_rank": F.col("revenue_rank").cast("int"),
        }
    )


def category_pivot(
    facts: DataFrame, categories: Sequence[str] = MAIN_CATEGORIES
) -> DataFrame:
    """Pivot net revenue per customer (all payment statuses) into ``<category>_revenue`` columns."""
    revenue_by_category = pivot_sums("category", categories, to_decimal("net_amount"))
    return facts.groupBy("customer_id").agg(
        *(
            revenue.cast("double").alias(
                f"{category.lower().replace(' ', '_')}_revenue"
            )
            for category, revenue in revenue_by_category.items()
        )
    )


REPORTS = {
    "monthly_revenue": monthly_revenue,
    "channel_performance": channel_performance,
    "product_performance": product_performance,
    "category_pivot": category_pivot,
}
