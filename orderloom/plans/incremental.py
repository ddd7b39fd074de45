"""Incremental loads for the order line, product and fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.marts.facts import (
    INITIAL_WATERMARK,
    FACT_COLUMNS,
    FACT_LAYOUT,
    order_facts,
    with_product_attributes,
)
from orderloom.operators.marks import (
    get_pending_load,
    high_water_mark,
    last_run,
    loaded_after,
    with_run_metadata,
)
from orderloom.operators.merge import replace_keys, replace_where, upsert
from orderloom.plans.published import PRODUCT_RECORDS, read_dataset
from orderloom.sources.inputs import Inputs
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.orders import (
    LINE_LAYOUT,
    PRODUCTION,
    is_placed,
    latest_event_versions,
    lines_of,
    placed_lines_from_storage,
    staged_versions,
)
from orderloom.staging.products import latest_raw_records


def advance_lines(
    lines: Table, raw_orders: DataFrame, environment: str = PRODUCTION
) -> None:
    """Stage and merge the raw orders loaded after the line table's watermark.

    A redelivered event has all its existing lines removed, even if it is now a test or has no items.
    Null event IDs never match, so such lines from earlier runs are retained.
    """
    pending_df = loaded_after(raw_orders, high_water_mark(lines))
    merge_versions(lines, latest_event_versions(pending_df), environment)


def merge_versions(
    lines: Table, versions_df: DataFrame, environment: str = PRODUCTION
) -> None:
    """Like :func:`advance_lines`, but for new events already deduplicated to their latest version."""
    _merge_events(
        lines, versions_df, partial(lines_of, environment=environment), null_is_id=False
    )


def _merge_events(
    lines: Table,
    batch_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    null_is_id: bool,
) -> None:
    if not lines.exists():
        lines.overwrite(transform(batch_df))
        return
    with staged(batch_df) as versions_df:
        event_ids_df = versions_df.select("event_id")
        replace_keys(
            lines,
            event_ids_df if null_is_id else event_ids_df.dropna(),
            transform(versions_df),
        )


def upsert_facts(facts: Table, incoming_df: DataFrame, lookback_days: int = 0) -> None:
    """Upsert the rows dated after the table's latest order date minus the lookback.

    The initial load takes all rows. Later loads use a business date as the watermark, so they skip
    undated lines and late or corrected lines older than the lookback, and one future-dated order
    blocks all others. Use :func:`restate_period` to backfill missed rows.
    """
    if facts.exists():
        incoming_df = incoming_df.filter(is_in_load_window(facts, lookback_days))
    upsert(facts, incoming_df, ["order_line_key"])


def is_in_load_window(facts: Table, lookback_days: int = 0) -> Column:
    """Return a predicate for lines whose order date qualifies for the next incremental fact load."""
    latest_date = high_water_mark(facts)
    watermark = (
        INITIAL_WATERMARK
        if latest_date is None
        else F.date_sub(F.lit(latest_date.isoformat()), lookback_days)
    )
    return F.col("order_date") > watermark


def restate_period(
    facts: Table, rebuilt_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Replace the stored facts in an inclusive date range with the rebuilt rows."""
    replace_where(facts, F.col("order_date").between(start_date, end_date), rebuilt_df)


def upsert_products(
    warehouse: Warehouse, raw_products: DataFrame, full_refresh: bool = False
) -> DataFrame:
    """Upsert newly loaded product records and return the updated product master view."""
    pending_load = get_pending_load(
        warehouse.table(PRODUCT_RECORDS), raw_products, full_refresh
    )
    latest_df = latest_raw_records(loaded_after(raw_products, pending_load.mark))
    if pending_load.mark is None:
        pending_load.table.overwrite(latest_df)
    else:
        upsert(pending_load.table, latest_df, ["product_id"])
    return read_dataset(warehouse, "product_master")


def facts_table(warehouse: Warehouse) -> Table:
    return warehouse.table("order_facts", FACT_LAYOUT)


def load_facts(
    inputs: Inputs,
    warehouse: Warehouse,
    run_at: datetime,
    lookback_days: int = 0,
    columns: Sequence[str | Column] = FACT_COLUMNS,
) -> None:
    """Run a standalone fact load, unless this run or a later one has already been applied.

    After a run, the watermark covers every line it processed, so without a lookback only newly
    loaded events can qualify. A lookback also needs earlier events, so it keeps a staging table.
    """
    facts = facts_table(warehouse)
    if run_at <= last_run(facts):
        return

    def load(table: Table, lines: DataFrame) -> None:
        enriched_df = with_product_attributes(
            lines, upsert_products(warehouse, inputs.raw_products)
        )
        incoming_df = order_facts(enriched_df, inputs.channel_mapping, columns)
        upsert_facts(with_run_metadata(table, run_at), incoming_df, lookback_days)

    if lookback_days:
        load(facts, _all_placed_lines(inputs.raw_orders, warehouse))
    else:
        pending_load = get_pending_load(facts, inputs.raw_orders)
        load(
            pending_load.table,
            placed_lines_from_storage(
                loaded_after(inputs.raw_orders, pending_load.mark)
            ),
        )


def _all_placed_lines(raw_orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    def extract_placed_lines(versions_df: DataFrame) -> DataFrame:
        return lines_of(versions_df.filter(is_placed()))

    pending_load = get_pending_load(
        warehouse.table("fact_source_lines", LINE_LAYOUT), raw_orders
    )
    with staged_versions(loaded_after(raw_orders, pending_load.mark)) as batch_df:
        _merge_events(
            pending_load.table, batch_df, extract_placed_lines, null_is_id=True
        )
    return pending_load.table.read()
