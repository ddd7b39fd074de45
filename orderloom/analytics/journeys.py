"""Customer journey analytics: order lifecycle, conversion funnel and cart abandonment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import seconds_between
from orderloom.operators.timeline import assign_session_numbers, with_next
from orderloom.sources.scratch import materialize
from orderloom.staging.orders import is_paid, is_placed

SESSION_GAP = timedelta(minutes=30)
CART_ABANDONMENT_TIMEOUT = timedelta(hours=24)

# Funnel steps in order, mapping each output count column to its event type.
FUNNEL_STEPS = {
    "viewed": "page_view",
    "carted": "add_to_cart",
    "checked_out": "checkout",
    "ordered": "order_placed",
}


def order_lifecycle(events: DataFrame) -> DataFrame:
    """Return one row per order with its milestone timestamps and the furthest state reached."""
    milestones = {
        "checkout": F.col("event_type") == "checkout",
        "placed": is_placed(),
        "paid": is_placed() & is_paid(),
        "cancelled": F.col("event_type") == "order_cancelled",
    }
    timestamps = {
        name: F.min(F.when(condition, F.col("occurred_at")))
        for name, condition in milestones.items()
    }
    states_by_priority = [
        F.when(F.bool_or(condition), name)
        for name, condition in reversed(milestones.items())
    ]
    return (
        events.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            *(timestamp.alias(f"{name}_at") for name, timestamp in timestamps.items()),
            F.count_if(is_placed()).alias("placements"),
            seconds_between(timestamps["placed"], timestamps["paid"]).alias(
                "seconds_to_paid"
            ),
            F.coalesce(*states_by_priority, F.lit("other")).alias("state"),
        )
    )


def compute_conversion_funnel(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count the sessions that reach each funnel step in sequence, by day and channel.

    Session length is unbounded, so a session's events are never collected into one array. Each
    time bucket is reduced to a ``progress`` transition table that maps steps completed before the
    bucket to steps completed after it. A session applies these tables in order, starting from 0.
    """
    step = F.array_position(
        F.lit(list(FUNNEL_STEPS.values())), F.col("event_type")
    ).cast("int")
    activity = events.dropna(subset=["customer_id", "occurred_at"]).withColumns(
        {
            "started_at": F.col("occurred_at"),
            "ended_at": F.col("occurred_at"),
            "step": step,
        }
    )
    event_sort_key = F.struct(
        "occurred_at", F.isnull("event_id"), "event_id", "channel"
    )
    # Timestamps have second precision, so a bucket has at most a few thousand distinct entries.
    steps = F.collect_set(F.when(F.col("step") > 0, F.struct("occurred_at", "step")))
    time_buckets = assign_session_numbers(
        activity,
        "customer_id",
        session_gap,
        F.min(event_sort_key).alias("opening"),
        _compute_funnel_progress(F.sort_array(steps)["step"]).alias("progress"),
        F.bool_or(is_placed()).alias("has_order"),
    )

    transition_tables = F.sort_array(
        F.collect_list(F.struct("started_at", "progress"))
    )["progress"]
    sessions = time_buckets.groupBy("customer_id", "session").agg(
        F.min("opening").alias("opening"),
        F.aggregate(transition_tables, F.lit(0), lambda acc, table: table[acc]).alias(
            "steps_done"
        ),
        F.bool_or("has_order").alias("has_order"),
    )
    return sessions.groupBy(
        F.col("opening.occurred_at").cast("date").alias("session_date"),
        F.col("opening.channel").alias("channel"),
    ).agg(
        F.count("*").alias("sessions"),
        *(
            F.count_if(F.col("steps_done") >= step_number).alias(name)
            for step_number, name in enumerate(FUNNEL_STEPS, start=1)
        ),
        F.count_if("has_order").alias("with_order"),
    )


def find_abandoned_carts(
    lines: DataFrame, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Find add-to-cart events where the customer did not order the product within ``timeout``."""
    keys = ["customer_id", "product_id"]
    is_add_to_cart = F.col("event_type") == "add_to_cart"
    event_flags = materialize(
        lines.filter(is_add_to_cart | is_placed())
        .groupBy(*keys, "occurred_at")
        .agg(
            F.bool_or(is_add_to_cart).alias("added"),
            F.bool_or(is_placed()).alias("ordered"),
        )
    ).dropna(subset=[*keys, "occurred_at"])
    added_at = F.col("occurred_at")
    ordered_at = F.when(F.col("ordered"), added_at)
    next_order_at = F.coalesce(ordered_at, "later_order_at")
    return (
        with_next(event_flags, keys, "occurred_at", ordered_at, "later_order_at")
        .filter(
            F.col("added")
            & (next_order_at.isNull() | (next_order_at > added_at + F.lit(timeout)))
        )
        .select(*keys, added_at.alias("added_at"), next_order_at.alias("next_order_at"))
    )


def _compute_funnel_progress(steps: Column) -> Column:
    def advance_funnel(completed_steps: Column, step: Column) -> Column:
        return F.when(step == completed_steps + 1, step).otherwise(completed_steps)

    initial_states = F.sequence(F.lit(0), F.lit(len(FUNNEL_STEPS)))
    return F.transform(
        initial_states, lambda state: F.aggregate(steps, state, advance_funnel)
    )
