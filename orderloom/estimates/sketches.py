"""Approximate distinct counts, quantiles and heavy hitters using fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import to_decimal
from orderloom.staging.orders import is_paid

# 2**14 registers use 8 KB with a 0.8% standard error, so a 5% error is six standard deviations.
HLL_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many values bounds each count's error to 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000

ROLLING_DAYS = (1, 7, 28)


def build_hll_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def estimate_sales_reach(facts: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders by month, channel group and category, with subtotals.

    Sketches are built only at the finest grain and then merged to compute all subtotals.
    """
    dimensions = ("order_month", "channel_group", "category")
    base_sketches = (
        facts.filter(is_paid())
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("lines"),
            build_hll_sketch(F.col("customer_id")).alias("customers"),
            build_hll_sketch(F.col("order_id")).alias("orders"),
        )
    )
    cube = base_sketches.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    return cube.select(
        "rolled_up", *dimensions, "line_count", "approx_customers", "approx_orders"
    )


def build_daily_buyer_sketches(paid_lines: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of buyers per channel and day."""
    return (
        paid_lines.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))
        .groupBy("channel", "order_date")
        .agg(
            F.count("*").alias("line_count"),
            build_hll_sketch(F.col("customer_id")).alias("buyers"),
        )
    )


def estimate_rolling_buyers(
    daily_sketches: DataFrame, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct buyers over each day's trailing windows by merging the daily sketches."""
    date_window = Window.partitionBy("channel").orderBy(F.unix_date("order_date"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("buyers").over(date_window.rangeBetween(1 - days, 0))
        ).alias(f"buyers_{days}d")
        for days in window_days
    ]
    return daily_sketches.select("channel", "order_date", "line_count", *estimates)


def estimate_order_value_quantiles(paid_lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per channel and currency."""
    group_keys = ("channel", "currency_code")
    orders = (
        paid_lines.filter(F.isnotnull("order_id"))
        .groupBy(*group_keys, "order_id")
        .agg(F.sum(to_decimal("net_amount")).cast("double").alias("value"))
        .filter(F.isnotnull("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy(*group_keys).agg(
        F.count("*").alias("orders"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_hot_keys(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find string column values with a relative frequency of at least ``min_support``, in one pass.

    Values somewhat below the threshold are also returned, to avoid false negatives from
    underestimated counts.
    """
    relaxed_support = 0.75 * min_support
    top_k = int(1 / relaxed_support) + 1
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"approx_top_k(`{name}`, {top_k}, {MAX_TRACKED_VALUES})").alias(
                "leaders"
            ),
        )
        for name in columns
    ]
    return (
        rows.agg(
            F.count("*").alias("total_lines"), F.array(*top_k_exprs).alias("per_column")
        )
        .select("total_lines", F.inline("per_column"))
        .select("column_name", F.inline("leaders"), "total_lines")
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("total_lines") * relaxed_support)
        )
        .withColumnsRenamed({"item": "key_value", "count": "approx_lines"})
    )


def profile_columns(rows: DataFrame, amounts: Sequence[str] = ()) -> DataFrame:
    """Compute null, empty-string and approximate distinct counts for each column.

    Columns in ``amounts`` are rounded to 6 decimal places before counting distinct values.
    """

    def build_profile(name: str, dtype: str) -> Column:
        value = to_decimal(name) if name in amounts else F.col(name)
        is_empty = F.col(name) == "" if dtype == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
            F.hll_sketch_estimate(build_hll_sketch(value)).alias("approx_distinct"),
        )

    profiles = F.array(*(build_profile(name, dtype) for name, dtype in rows.dtypes))
    return rows.agg(profiles.alias("profiles")).select(F.inline("profiles"))
