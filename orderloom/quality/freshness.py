"""Checks for source freshness, load outages and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import hours_between, timestamp
from orderloom.functions.money import total
from orderloom.history.runs import (
    run_order_window,
    get_production_runs,
    get_run_times,
    with_next_run,
)
from orderloom.marts.facts import INITIAL_WATERMARK
from orderloom.operators.joins import join_lookup
from orderloom.operators.timeline import with_previous

# Freshness thresholds for the age of the latest raw order, in hours.
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24


def freshness(
    raw_df: DataFrame,
    checked_at: Sequence[datetime],
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age of the latest load at each check time. An empty table has status ``error``."""
    checks = raw_df.agg(F.max("_loaded_at").alias("max_loaded_at")).select(
        F.explode(F.array(*map(timestamp, checked_at))).alias("checked_at"),
        "max_loaded_at",
    )
    return _with_freshness_status(checks, "checked_at", warn_after, error_after)


def freshness_by_run(raw_orders: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the age of each source's latest load at the start of every logged run.

    Loads are grouped by source and the first run they are visible to. Each group's latest load is
    forward-filled up to the source's next group. The first group also emits rows for earlier runs.
    """
    logged_runs = get_run_times(run_log)
    # Add a sentinel future run to include sources first loaded after the last logged run.
    runs = logged_runs.unionByName(
        logged_runs.select("target_name").distinct(), allowMissingColumns=True
    )
    runs = runs.withColumn("run_number", F.row_number().over(run_order_window()))
    latest_loads = (
        with_next_run(raw_orders, runs)
        .groupBy("target_name", "_source", F.col("run_number").alias("first_seen"))
        .agg(F.max("_loaded_at").alias("loaded_at"))
    )

    source_window = Window.partitionBy("target_name", "_source").orderBy("first_seen")
    covered_runs = F.sequence(
        F.when(F.row_number().over(source_window) == 1, 1).otherwise(
            F.col("first_seen")
        ),
        F.coalesce(
            F.lead("first_seen").over(source_window) - 1, F.lit(run_log.count() + 1)
        ),
    )
    loads_by_run = latest_loads.withColumn("covered", covered_runs).withColumn(
        "run_number", F.explode("covered")
    )
    run_starts = run_log.withColumn("run_at", F.col("started_at")).withColumn(
        "run_number", F.dense_rank().over(run_order_window())
    )
    max_loaded_at = F.when(
        F.col("first_seen") <= F.col("run_number"), F.col("loaded_at")
    )
    checks = join_lookup(
        loads_by_run, run_starts, ["target_name", "run_number"], "inner"
    ).select("run_id", "_source", "started_at", max_loaded_at.alias("max_loaded_at"))
    return _with_freshness_status(
        checks, "started_at", WARN_AFTER_HOURS, ERROR_AFTER_HOURS
    )


def load_outages(
    raw_orders: DataFrame, threshold_hours: float = WARN_AFTER_HOURS
) -> DataFrame:
    """Return the gaps between a source's consecutive loads that exceed ``threshold_hours``."""
    loads = raw_orders.select("_source", "_loaded_at").distinct()
    load_gaps = with_previous(
        loads, ["_source"], "_loaded_at", F.col("_loaded_at"), "silent_since"
    )
    return load_gaps.select(
        "_source",
        "silent_since",
        F.col("_loaded_at").alias("resumed_at"),
        hours_between(F.col("silent_since"), F.col("_loaded_at")).alias("silent_hours"),
    ).filter(F.col("silent_hours") > threshold_hours)


def late_arrivals(placed_lines: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count each production run's new lines by how their order date compares to the watermark.

    The watermark is the latest order date from earlier runs. An incremental load on order date
    picks up only the newer lines and misses those in the other three counts.
    """
    runs = get_production_runs(run_log)
    counts_by_date = (
        with_next_run(placed_lines, runs)
        .groupBy("target_name", "run_at", "order_date")
        .agg(F.count("*").alias("lines"))
    )
    prior_runs_window = (
        Window.partitionBy("target_name")
        .orderBy("run_number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    watermark_expr = F.coalesce(
        F.max("order_date").over(prior_runs_window), F.lit(INITIAL_WATERMARK)
    )
    counts_with_watermark = (
        counts_by_date.unionByName(runs, allowMissingColumns=True)
        .withColumn("run_number", F.dense_rank().over(run_order_window()))
        .withColumn("mark_date", watermark_expr)
    )
    order_date = F.col("order_date")
    watermark = F.col("mark_date")
    conditions = {
        "newer_lines": order_date > watermark,
        "same_day_lines": order_date == watermark,
        "older_lines": order_date < watermark,
        "undated_lines": order_date.isNull(),
    }
    return counts_with_watermark.groupBy("run_at", "mark_date").agg(
        *(
            total(F.when(condition, F.col("lines"))).alias(name)
            for name, condition in conditions.items()
        )
    )


def _with_freshness_status(
    checks: DataFrame, time_column: str, warn_after: float, error_after: float
) -> DataFrame:
    age = hours_between(F.col("max_loaded_at"), F.col(time_column))
    status = (
        F.when(age <= warn_after, "pass")
        .when(age <= error_after, "warn")
        .otherwise("error")
    )
    return checks.withColumns({"age_hours": age, "status": status})
