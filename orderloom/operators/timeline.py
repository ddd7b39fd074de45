"""Skew-resistant time-series operators that avoid sending all rows of a key to one task.

Filling and sessionization both run in two stages. Rows are first processed per key and time bucket.
The per-key window then sorts only one summary row per bucket, so the time range bounds its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import time_bucket
from orderloom.operators.frames import union_all

_FILL_SLOT_DURATION = timedelta(hours=1)


def with_previous(
    rows: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add a column with the last non-null ``value`` from earlier rows of the same key.

    ``time_col`` must be non-null and unique within each key. The input is scanned twice.
    """
    return _fill_nearest_non_null(
        rows, keys, time_col, value, output_col, forwards=True
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Like :func:`with_previous`, but add the first non-null ``value`` from later rows."""
    return _fill_nearest_non_null(
        rows, keys, time_col, value, output_col, forwards=False
    )


def assign_session_numbers(
    intervals_df: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Sessionize each key's activity, starting a new session after inactivity longer than ``gap``.

    Intervals run from ``started_at`` to ``ended_at``, which are equal for single events. Intervals
    starting in the same gap-wide bucket always share a session, so the result has one row per key
    and bucket, with its ``started_at``, ``ended_at``, the ``aggregates`` and its ``session`` number.
    """
    buckets_df = intervals_df.groupBy(
        key, time_bucket(F.col("started_at"), gap).alias("_slot")
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *aggregates,
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    last_active_at = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "_after_pause", F.col("started_at") > last_active_at + F.lit(gap)
        )
        .withColumn("session", F.count_if("_after_pause").over(key_window))
        .drop("_slot", "_after_pause")
    )


def _fill_nearest_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    forwards: bool,
) -> DataFrame:
    sort_order, last_by = (
        (F.asc, F.max_by) if forwards else (F.desc_nulls_first, F.min_by)
    )

    def previous_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_order(order_col))
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucketed_df = rows.withColumns(
        {"_slot": time_bucket(F.col(time_col), _FILL_SLOT_DURATION), "_value": value}
    )
    bucket_keys = [*keys, "_slot"]
    # Seed each bucket from the preceding buckets. Seed rows have a null timestamp, so they sort first.
    seed_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(
            last_by("_value", F.when(F.isnotnull("_value"), F.col(time_col))).alias(
                "_value"
            )
        )
        .withColumn("_value", previous_non_null(keys, "_slot"))
        .filter(F.isnotnull("_value"))
    )
    return (
        union_all([bucketed_df, seed_df])
        .withColumn(output_col, previous_non_null(bucket_keys, time_col))
        .filter(F.isnotnull(time_col))
        .drop("_slot", "_value")
    )
