"""SCD Type 2 history of each customer's tier and city.

Built from all valid raw rows, including test orders and superseded versions. Each newer load
creates a version, even if tier and city are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import net_revenue
from orderloom.functions.text import trimmed_title
from orderloom.history.runs import get_production_runs, with_next_run
from orderloom.operators import scd
from orderloom.operators.joins import join_lookup, join_point_in_time
from orderloom.operators.latest import latest_per_key
from orderloom.operators.marks import get_pending_load, loaded_after
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.fields import Field, extract_fields

NO_RECORD = "(no record)"

STATE_FIELDS = {
    "customer_id": Field("customer.id", F.trim),
    "customer_tier": Field("customer.tier"),
    "city": Field("customer.address.city"),
}


def get_history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("customer_tier_history", scd.HISTORY_LAYOUT)


def upsert_latest_states(history: Table, raw_orders: DataFrame) -> None:
    """Upsert each customer's latest state from ``raw_orders`` into the history table."""
    record_parsed(history, extract_fields(raw_orders, ORDER_PAYLOAD, STATE_FIELDS))


def record_parsed(history: Table, rows: DataFrame) -> None:
    """Like :func:`upsert_latest_states`, for raw rows with ``STATE_FIELDS`` already extracted."""
    states = _get_latest_states(rows.filter(F.isnotnull("customer_id")))
    scd.update_history(history, states, "customer_id")


def snapshot(history: Table, raw_orders: DataFrame) -> None:
    """Update the history incrementally from the full raw log, skipping already processed loads."""
    pending_load = get_pending_load(history, raw_orders)
    upsert_latest_states(
        pending_load.table, loaded_after(raw_orders, pending_load.mark)
    )


def backfill(raw_orders: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rebuild the history in one pass, as if every logged production run had been replayed."""
    states = with_next_run(
        _extract_customer_states(raw_orders), get_production_runs(run_log)
    )
    return scd.build_history(_get_latest_states(states, per=["run_at"]), "customer_id")


def drop_unchanged_versions(history: DataFrame) -> DataFrame:
    """Collapse consecutive versions that have the same tier and city."""
    states = history.select(*STATE_FIELDS, "updated_at")
    return scd.build_history(states, "customer_id", tracked=["customer_tier", "city"])


def count_tier_transitions(history: DataFrame) -> DataFrame:
    """Count tier transitions and distinct customers by month, previous tier and new tier."""
    previous_tier = F.lag(F.struct("customer_tier")).over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return (
        history.withColumn("before", previous_tier)
        .filter(F.col("before") != F.struct("customer_tier"))
        .groupBy(
            month_start("valid_from").alias("change_month"),
            F.col("before.customer_tier").alias("from_tier"),
            F.col("customer_tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def compute_revenue_by_tier(paid_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate paid revenue by the customer's tier at order time and their current tier."""
    # Wrap the tier in a struct to distinguish a null tier from a missing version.
    tier = F.struct("customer_tier")
    versions = history.select(
        "customer_id", tier.alias("tier_then"), "valid_from", "valid_to"
    )
    current_tiers = history.filter(F.isnull("valid_to")).select(
        "customer_id", tier.alias("tier_now")
    )
    lines = join_point_in_time(
        paid_lines, versions, ["customer_id"], "occurred_at", scd.LOOKUP_SLOTS
    )
    tier_columns = [
        F.when(F.isnull(name), NO_RECORD)
        .otherwise(F.col(name)["customer_tier"])
        .alias(name)
        for name in ("tier_then", "tier_now")
    ]
    return (
        join_lookup(lines, current_tiers, ["customer_id"])
        .groupBy(*tier_columns)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            net_revenue().alias("net_revenue"),
        )
    )


def _extract_customer_states(raw_orders: DataFrame) -> DataFrame:
    """Extract the customer ID and the raw tier and city from each valid row."""
    return extract_fields(raw_orders, ORDER_PAYLOAD, STATE_FIELDS).filter(
        F.isnotnull("customer_id")
    )


def _get_latest_states(states: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    return latest_per_key(states, ["customer_id", *per]).select(
        "customer_id",
        trimmed_title(F.col("customer_tier")).alias("customer_tier"),
        trimmed_title(F.col("city")).alias("city"),
        "_loaded_at",
        F.col("_loaded_at").alias("updated_at"),
    )
