"""Revenue converted to USD. The other reports sum amounts without currency conversion."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import deterministic_sum
from orderloom.operators.joins import join_point_in_time
from orderloom.operators.latest import latest_per_key
from orderloom.sources.scratch import materialize

LINE_COLUMNS = ("order_id", "order_date", "currency_code", "gross_amount", "net_amount")


def build_rate_periods(exchange_rates: DataFrame) -> DataFrame:
    """Build validity intervals that carry each valid rate forward over weekends and other gaps.

    Rates are deduplicated by latest load time, with ties broken by the highest rate. That leaves
    one row per currency and day, so a plain window is enough to order them.
    """
    valid_rates = exchange_rates.filter(
        (F.col("rate") > 0) & (F.col("rate") <= sys.float_info.max)
    )
    daily_rates = latest_per_key(
        valid_rates, ["currency_code", "rate_date"], ["_loaded_at", "rate"]
    )
    start = F.col("rate_date").cast("timestamp_ntz")
    end = F.lead(start).over(Window.partitionBy("currency_code").orderBy("rate_date"))
    return daily_rates.select(
        "currency_code", "rate", start.alias("valid_from"), end.alias("valid_to")
    )


def with_usd_rate(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add each line's exchange ``rate`` as of its order date, or null if none was in effect."""
    dated_lines = lines.withColumn("_day", F.col("order_date").cast("timestamp_ntz"))
    periods = materialize(build_rate_periods(exchange_rates))
    lines_with_rate = join_point_in_time(
        dated_lines, periods, ["currency_code"], "_day", slots=1000
    )
    rate = F.when(F.col("currency_code") == "USD", 1.0).otherwise(F.col("rate"))
    return lines_with_rate.select(*lines.columns, rate.alias("rate"))


def compute_monthly_revenue_usd(
    paid_lines: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Compute monthly revenue in USD and count the lines that could not be converted."""

    def sum_in_usd(amount_col: str) -> Column:
        return deterministic_sum(
            F.col(amount_col).cast("double") * F.col("rate"), decimals=12
        )

    return (
        with_usd_rate(paid_lines, exchange_rates)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count_distinct("order_id").alias("paid_orders"),
            F.count("*").alias("paid_lines"),
            F.count_if(F.isnull("rate")).alias("unconverted_lines"),
            sum_in_usd("gross_amount").alias("gross_revenue_usd"),
            sum_in_usd("net_amount").alias("net_revenue_usd"),
        )
    )
