"""SCD Type 2 history of each product's list price and availability.

A new version is valid from the time of the first run that detects a change in either value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp
from orderloom.functions.text import parse_flag
from orderloom.history.runs import get_production_runs, with_next_run
from orderloom.operators import scd
from orderloom.operators.joins import join_point_in_time
from orderloom.operators.marks import (
    get_pending_load,
    last_run,
    loaded_after,
    with_run_metadata,
)
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.fields import Field
from orderloom.staging.products import DETAIL_FIELDS, latest_records

# Flag values the history treats as available. Unlike the product master, this excludes "y".
AVAILABLE_FLAG_VALUES = ("1", "yes", "true")

TRACKED_FIELDS = {
    "list_price": DETAIL_FIELDS["list_price"],
    "is_available": Field(
        "is_available", lambda flag: parse_flag(flag, AVAILABLE_FLAG_VALUES)
    ),
}

PRICED_LINE_COLUMNS = (
    "event_id",
    "order_id",
    "product_id",
    "occurred_at",
    "unit_price",
)


def history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("product_price_history", scd.HISTORY_LAYOUT)


def snapshot(
    history: Table,
    raw_products: DataFrame,
    run_at: datetime,
    reprocess_all: bool = False,
) -> None:
    """Merge new records, or all records if ``reprocess_all`` is set, into the history table.

    A run older than the latest run is a no-op. A rerun with the same timestamp cannot supersede
    the versions the first run created, so the next run processes its records again.
    """
    last_run_at = last_run(history)
    if run_at < last_run_at:
        return
    pending_load = get_pending_load(history, raw_products, reprocess_all)
    incoming_df = loaded_after(raw_products, pending_load.mark)
    if run_at > last_run_at:
        history = with_run_metadata(pending_load.table, run_at)
    records = latest_records(incoming_df, TRACKED_FIELDS).withColumn(
        "run_at", timestamp(run_at)
    )
    scd.update_history(
        history,
        _extract_price_states(records),
        "product_id",
        tracked=list(TRACKED_FIELDS),
    )


def backfill(raw_products: DataFrame, run_log: DataFrame) -> DataFrame:
    """Rebuild the history in one pass, as if every logged production run had been replayed."""
    products_with_run = with_next_run(raw_products, get_production_runs(run_log))
    states = _extract_price_states(
        latest_records(products_with_run, TRACKED_FIELDS, per=["run_at"])
    )
    return scd.build_history(states, "product_id", tracked=list(TRACKED_FIELDS))


def with_price_at_order_time(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order line to its point-in-time list price and compute unit minus list price."""
    return join_point_in_time(
        lines, history, ["product_id"], "occurred_at", scd.LOOKUP_SLOTS
    ).select(
        *PRICED_LINE_COLUMNS,
        "valid_from",
        *TRACKED_FIELDS,
        (F.col("unit_price").cast("double") - F.col("list_price")).alias("price_gap"),
    )


def _extract_price_states(records: DataFrame) -> DataFrame:
    valid_df = records.filter(F.isnotnull("product_id"))
    return valid_df.select(
        "product_id", *TRACKED_FIELDS, F.col("run_at").alias("updated_at")
    )
