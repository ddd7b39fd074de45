"""Streaming queries that capture customer and price changes. Rows must arrive in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.history import customers
from orderloom.history.prices import TRACKED_FIELDS
from orderloom.operators.joins import join_lookup
from orderloom.operators.latest import latest_per_key
from orderloom.operators.merge import replace_keys
from orderloom.operators.timeline import with_previous
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Warehouse, monthly_layout
from orderloom.staging.products import readings
from orderloom.streaming.runner import start, read_or_empty

CHANGE_LAYOUT = monthly_layout("changed_at", "change_month")


def start_customer_history(
    raw_orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update ``customer_tier_history``, treating each micro-batch as one run."""

    def process_batch(tables: Warehouse, batch: DataFrame) -> None:
        customers.upsert_latest_states(customers.get_history_table(tables), batch)

    return start(raw_orders, warehouse, "customer_tier_history", process_batch, every)


def start_price_changes(
    raw_products: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each change of list price or availability to the table ``price_changes``."""

    def process_batch(tables: Warehouse, batch: DataFrame) -> None:
        state_table = tables.table("last_price_readings")
        with staged(readings(batch, TRACKED_FIELDS)) as new_readings:
            stored_readings = read_or_empty(state_table, like=new_readings)
            product_ids = new_readings.select("product_id").distinct()
            previous = join_lookup(
                stored_readings, product_ids, ["product_id"], "left_semi"
            )
            changes_table = tables.table("price_changes", CHANGE_LAYOUT)
            combined = new_readings.unionByName(previous)
            changes_table.write(price_changes(combined))
            latest = latest_per_key(combined, ["product_id"], ["_loaded_at"])
            replace_keys(state_table, product_ids, latest)

    return start(raw_products, warehouse, "price_changes", process_batch, every)


def price_changes(price_readings: DataFrame) -> DataFrame:
    """Return readings that differ from the product's previous reading, with the old values."""
    tracked_values = F.struct(*TRACKED_FIELDS)
    return (
        with_previous(
            price_readings, ["product_id"], "_loaded_at", tracked_values, "old"
        )
        .filter(F.col("old") != tracked_values)
        .select(
            "product_id",
            F.col("_loaded_at").alias("changed_at"),
            F.col("old.list_price").alias("old_list_price"),
            "list_price",
            F.col("old.is_available").alias("was_available"),
            "is_available",
        )
    )
