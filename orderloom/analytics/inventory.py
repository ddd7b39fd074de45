"""Inventory analytics: ABC classification, stock cover, valuation and low-stock periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import units_to_bigint, to_decimal, total, sum_units
from orderloom.functions.text import is_true
from orderloom.operators.ranking import running_totals
from orderloom.operators.timeline import with_next
from orderloom.sources.scratch import materialize
from orderloom.staging.products import is_low_stock

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
CLASS_A_PCT = 80
CLASS_B_PCT = 95

SALES_WINDOW_DAYS = 28
MIN_COVER_DAYS = 14


def assign_abc_classes(paid_lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and classify them by cumulative share."""
    products = materialize(
        paid_lines.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(F.sum(to_decimal("net_amount")).alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = running_totals(
        products,
        by=[],
        order=[F.desc("revenue"), F.asc("product_id")],
        totals={"revenue_position": F.lit(1), "through": F.col("revenue")},
    )
    total_revenue = F.lit(products.agg(F.sum("revenue")).first()[0]).cast(
        "decimal(38,6)"
    )
    preceding_revenue_x100 = (F.col("through") - F.col("revenue")) * 100
    return ranked.select(
        "product_id",
        F.col("revenue").cast("double").alias("net_revenue"),
        "revenue_position",
        (F.col("through").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_revenue_x100 < total_revenue * CLASS_A_PCT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PCT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def compute_stock_cover(
    products: DataFrame, paid_lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute each product's days of cover from its sales in the four weeks before ``as_of``."""
    start_date = as_of - timedelta(days=SALES_WINDOW_DAYS)
    sales = (
        paid_lines.filter(
            F.col("order_date").between(start_date, as_of - timedelta(days=1))
        )
        .groupBy("product_id")
        .agg(sum_units("quantity").alias("units_28d"))
    )
    stock = products.filter(F.isnotnull("product_id")).select(
        "product_id", "warehouse_code", "qty_on_hand", "reorder_level", "is_low_stock"
    )
    units_sold = F.zeroifnull("units_28d")
    days_of_cover = F.when(
        units_sold > 0,
        F.col("qty_on_hand").cast("double") * SALES_WINDOW_DAYS / units_sold,
    )
    return stock.join(sales, "product_id", "left").withColumns(
        {
            "units_28d": units_to_bigint(units_sold),
            "days_of_cover": days_of_cover,
            "needs_restock": F.col("is_low_stock")
            | is_true(days_of_cover < MIN_COVER_DAYS),
        }
    )


def compute_stock_valuation(products: DataFrame) -> DataFrame:
    """Value stock on hand at cost and list price, by warehouse and category.

    Only in-stock products are included. A product adds units but no value unless both of its
    prices are positive.
    """
    is_priced = is_true((F.col("cost_price") > 0) & (F.col("list_price") > 0))

    def sum_stock_value(price_col: str) -> Column:
        return total(
            F.when(is_priced, F.try_multiply("qty_on_hand", to_decimal(price_col)))
        ).cast("double")

    return (
        products.filter(F.isnotnull("product_id") & (F.col("qty_on_hand") > 0))
        .groupBy("warehouse_code", "category")
        .agg(
            F.count("*").alias("products"),
            F.count_if(~is_priced).alias("unpriced_products"),
            units_to_bigint(sum_units("qty_on_hand")).alias("units"),
            sum_stock_value("cost_price").alias("cost_value"),
            sum_stock_value("list_price").alias("list_value"),
        )
    )


def find_low_stock_periods(readings: DataFrame) -> DataFrame:
    """Group each product's consecutive low-stock readings into periods by next recovery time."""
    valid_readings = materialize(readings).dropna(
        subset=["qty_on_hand", "reorder_level"]
    )
    recovered_at = F.when(~is_low_stock(), F.col("_loaded_at"))
    return (
        with_next(
            valid_readings, ["product_id"], "_loaded_at", recovered_at, "ended_at"
        )
        .filter(is_low_stock())
        .groupBy("product_id", "ended_at")
        .agg(
            F.min("_loaded_at").alias("started_at"),
            F.count("*").alias("readings"),
            F.min("qty_on_hand").alias("min_qty_on_hand"),
        )
        .select("product_id", "started_at", "ended_at", "readings", "min_qty_on_hand")
    )
