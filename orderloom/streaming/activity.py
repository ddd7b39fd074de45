"""Streaming queries for customer activity and source load monitoring.

Each delivered record is processed independently: no version of an event supersedes another.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.analytics.journeys import SESSION_GAP
from orderloom.functions.dates import hour_start, time_bucket
from orderloom.operators.joins import join_lookup
from orderloom.operators.merge import replace_keys
from orderloom.operators.timeline import assign_session_numbers
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Warehouse, monthly_layout
from orderloom.staging.fields import select_fields, extract_fields_with_validity
from orderloom.staging.orders import (
    EVENT_FIELDS,
    TEST_FIELD,
    is_placed,
    read_real_events,
)
from orderloom.streaming.runner import deduplicate_stream, start, start_upsert_stream

CHECKOUT_TIMEOUT = timedelta(hours=1)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

HOURLY_LAYOUT = monthly_layout("hour_start", "event_month")
CHECKOUT_LAYOUT = monthly_layout("checkout_at", "checkout_month")
# Session length is unbounded, so only the end time determines whether new events can extend it.
SESSION_LAYOUT = monthly_layout("ended_at", "end_month")


def start_hourly_events(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct event counts per hour, type and channel in ``hourly_events``."""
    group_keys = ["hour_start", "event_type", "channel"]

    def process_batch(tables: Warehouse, new_events: DataFrame) -> None:
        table = tables.table("hourly_events", HOURLY_LAYOUT)
        new_counts = new_events.groupBy(*group_keys).agg(
            F.count("*").alias("event_count")
        )
        affected_keys = new_counts.select(*group_keys)
        stored = (
            table.read(table.partitions_of(new_events))
            if table.exists()
            else new_counts.limit(0)
        )
        old_counts = join_lookup(
            stored, affected_keys, group_keys, "left_semi", match_nulls=True
        )
        totals = (
            new_counts.union(old_counts)
            .groupBy(*group_keys)
            .agg(F.sum("event_count").alias("event_count"))
        )
        replace_keys(table, affected_keys, totals)

    events = (
        _non_test_events(
            raw_orders, ["event_id", "occurred_at"], optional=["event_type", "channel"]
        )
        .withColumn("hour_start", hour_start(F.col("occurred_at")))
        .select(*group_keys, "event_id")
    )
    return start(
        deduplicate_stream(events), warehouse, "hourly_events", process_batch, every
    )


def start_sessions(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain customer sessions in ``sessions``, merging any that a late event connects.

    Spark's built-in session windows require a watermark, which would drop late events, and they
    sort all of a customer's events in one task. Instead, new events are merged with the stored
    sessions within ``gap`` of the customer's time range in the batch.
    """

    def process_batch(tables: Warehouse, intervals: DataFrame) -> None:
        table = tables.table("sessions", SESSION_LAYOUT)
        bounds = intervals.groupBy("customer_id").agg(
            (F.min("started_at") - F.lit(gap)).alias("reach_from"),
            (F.max("ended_at") + F.lit(gap)).alias("reach_to"),
        )
        overlaps = F.expr("ended_at >= reach_from and started_at <= reach_to")
        min_started_at = intervals.agg(F.min("started_at")).first()[0]
        recent = intervals.limit(0)
        if min_started_at and table.exists():
            recent = table.read_between(max(min_started_at, datetime.min + gap) - gap)
        overlapping = join_lookup(
            recent, bounds, ["customer_id"], "left_semi", where=overlaps
        )
        with staged(overlapping) as affected_sessions:
            merged = merge_sessions(intervals.unionByName(affected_sessions), gap)
            replace_keys(
                table, affected_sessions.select("customer_id", "started_at"), merged
            )

    activity = _non_test_events(raw_orders, ["customer_id", "event_id", "occurred_at"])
    new_activity = deduplicate_stream(activity).select(
        "customer_id",
        F.col("occurred_at").alias("started_at"),
        F.col("occurred_at").alias("ended_at"),
        F.lit(1).cast("bigint").alias("event_count"),
    )
    return start(new_activity, warehouse, "sessions", process_batch, every)


def merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's intervals that are at most ``gap`` apart and sum their event counts."""
    event_count = F.sum("event_count").alias("event_count")
    return (
        assign_session_numbers(intervals, "customer_id", gap, event_count)
        .groupBy("customer_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            event_count,
        )
        .drop("session")
    )


def start_checkout_outcomes(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    patience: timedelta = CHECKOUT_TIMEOUT,
) -> StreamingQuery:
    """Track in ``checkout_outcomes`` whether each checkout led to an order within ``patience``.

    A stream-stream outer join could not revise "abandoned" when the placement arrives weeks later.
    Instead, the state holds the distinct timestamps per order and time bucket. Each placement is
    added to its own bucket and the previous one, so all of a checkout's matches are in its bucket.
    """
    event_time = F.col("occurred_at")
    is_checkout = F.col("event_type") == "checkout"
    bucket = time_bucket(event_time, patience)
    bucketed_times = (
        _non_test_events(raw_orders, ["order_id", "occurred_at", "event_type"])
        .filter(is_checkout | is_placed())
        .withColumn(
            "slot", F.explode(F.sequence(bucket - is_placed().cast("int"), bucket))
        )
        .groupBy("order_id", "slot")
        .agg(
            F.collect_set(F.when(is_checkout, event_time)).alias("checkouts"),
            F.collect_set(F.when(is_placed(), event_time)).alias("placements"),
        )
    )
    checkout_at = F.col("checkout_at")
    placed_at = F.array_min(
        F.filter(
            "placements",
            lambda ts: ts.between(checkout_at, checkout_at + F.lit(patience)),
        )
    )
    outcomes = bucketed_times.withColumn("checkout_at", F.explode("checkouts")).select(
        "order_id",
        "checkout_at",
        placed_at.alias("placed_at"),
        F.when(placed_at.isNull(), "abandoned").otherwise("placed").alias("outcome"),
    )
    keys = ["order_id", "checkout_at"]
    return start_upsert_stream(
        outcomes, warehouse, "checkout_outcomes", keys, CHECKOUT_LAYOUT, every
    )


def start_load_monitor(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count total, invalid, test and late rows per source and 24-hour window in ``load_monitor``."""
    fields = TEST_FIELD | select_fields(EVENT_FIELDS, ["occurred_at"])
    parsed = extract_fields_with_validity(raw_orders, ORDER_PAYLOAD, fields)
    is_late = F.col("_loaded_at") > F.col("occurred_at") + F.lit(LATE_ARRIVAL_THRESHOLD)
    counts = parsed.groupBy(
        F.window("_loaded_at", "24 hours", "12 hours")["start"].alias("window_start"),
        "_source",
    ).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        F.count_if("is_test").alias("test_rows"),
        F.count_if(is_late).alias("late_rows"),
    )
    keys = ["window_start", "_source"]
    return start_upsert_stream(counts, warehouse, "load_monitor", keys, every=every)


def _non_test_events(
    raw_orders: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    columns = [*required, *optional]
    events = read_real_events(raw_orders, select_fields(EVENT_FIELDS, columns))
    return events.select(*columns).dropna(subset=list(required))
