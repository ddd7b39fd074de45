"""Daily demand forecasts per category: a linear trend with multiplicative weekday seasonality.

All categories are fitted at once using grouped aggregates. Seasonality is pooled across categories
because estimates for small ones would be too noisy. The full history is used, with sample weights
that smoothly downweight older days and outliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import units_to_bigint, total, sum_units
from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import materialize
from orderloom.staging.orders import is_paid

FORECAST_DAYS = 28
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 90

# The ridge penalty halves the slope at about this many days of history, and shrinks it less beyond.
HALF_SLOPE_DAYS = 56

# A day's weight halves at this multiple of 75th-percentile sales, and tends to zero beyond it.
OUTLIER_FACTOR = 3


def forecast_demand(
    facts: DataFrame, start: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily units from paid lines before ``start``, with a flat baseline and actuals."""
    daily_sales = materialize(
        facts.filter(is_paid() & F.isnotnull("category"))
        .groupBy("category", F.datediff("order_date", F.lit(start)).alias("day"))
        .agg(sum_units("quantity").alias("units"))
    )
    recent_units = total(
        F.when(F.col("day") >= -BASELINE_DAYS, F.col("units").cast("double"))
    )
    categories = (
        daily_sales.filter("day < 0")
        .groupBy("category")
        .agg(
            F.min("day").alias("first_day"),
            (recent_units / BASELINE_DAYS).alias("baseline_units"),
        )
    )
    date_spine = categories.withColumn(
        "day", F.explode(F.sequence("first_day", F.lit(horizon_days - 1)))
    )
    daily_series = join_lookup(
        date_spine, daily_sales, ["category", "day"]
    ).withColumns({"units": F.zeroifnull("units"), "weekday": F.pmod("day", F.lit(7))})

    history = _add_sample_weights(
        daily_series.filter("day < 0").withColumn("units", F.expr("double(units)"))
    )
    seasonality = _fit_weekday_seasonality(history)
    trends = _fit_category_trends(join_lookup(history, seasonality, ["weekday"]))

    future = join_lookup(
        join_lookup(daily_series.filter("day >= 0"), seasonality, ["weekday"]),
        trends,
        ["category"],
    )
    trend = F.col("level") + F.col("slope") * (F.col("day") - F.col("middle_day"))
    return future.select(
        "category",
        F.date_add(F.lit(start), F.col("day")).alias("forecast_date"),
        units_to_bigint(F.col("units")).alias("actual_units"),
        "baseline_units",
        F.greatest(trend * F.coalesce("factor", F.lit(1)), F.lit(0.0)).alias(
            "forecast_units"
        ),
    )


def _add_sample_weights(history: DataFrame) -> DataFrame:
    p75_units = F.percentile(F.nullif(F.abs("units"), F.lit(0)), 0.75)
    outlier_ratio = F.try_divide(
        "units", OUTLIER_FACTOR * p75_units.over(Window.partitionBy("category"))
    )
    recency_weight = F.pow(2.0, F.col("day") / HALF_LIFE_DAYS)
    return history.withColumn(
        "weight", recency_weight / (1 + F.pow(F.zeroifnull(outlier_ratio), 4))
    )


def _weighted_sum(value: Column | int) -> Column:
    return F.sum(F.col("weight") * value)


def _fit_weekday_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each weekday's ``factor``: its sales relative to the categories' daily averages."""
    units = F.col("units")
    window = Window.partitionBy("category")
    avg_units = F.try_divide(
        _weighted_sum(units).over(window), _weighted_sum(1).over(window)
    )
    factor = F.try_divide(_weighted_sum(units), _weighted_sum(F.col("usual")))
    return (
        history.withColumn("usual", avg_units)
        .groupBy("weekday")
        .agg(factor.alias("factor"))
    )


def _fit_category_trends(history: DataFrame) -> DataFrame:
    """Fit a linear trend to each category's deseasonalised sales by weighted ridge regression."""
    day = F.col("day").cast("double")
    adjusted_units = F.col("units") / F.col("factor")
    level = F.try_divide(_weighted_sum(adjusted_units), _weighted_sum(1))
    mean_day = F.try_divide(_weighted_sum(day), _weighted_sum(1))
    sum_cross_products = _weighted_sum(day * adjusted_units) - mean_day * _weighted_sum(
        adjusted_units
    )
    sum_squares = _weighted_sum(day * day) - mean_day * _weighted_sum(day)
    slope = sum_cross_products / (sum_squares + HALF_SLOPE_DAYS**3 / 12)
    by_category = history.filter("factor > 0").groupBy("category")
    return by_category.agg(
        level.alias("level"), mean_day.alias("middle_day"), slope.alias("slope")
    )
