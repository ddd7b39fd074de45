"""Scheduled incremental loads of individual datasets, run between builds or instead of them."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp, utc_now
from orderloom.history import customers, prices
from orderloom.operators.frames import create_small_dataframe
from orderloom.parallel import run_concurrently
from orderloom.plans.incremental import facts_table, is_in_load_window, load_facts
from orderloom.plans.outcomes import log_run_start
from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Table, Warehouse
from orderloom.staging.orders import PRODUCTION


def _update_customer_history(
    inputs: Inputs, warehouse: Warehouse, run_at: datetime
) -> tuple:
    history = customers.get_history_table(warehouse)
    counts_before = _count_versions(history)
    customers.snapshot(history, inputs.raw_orders)
    return _history_changes(counts_before, _count_versions(history))


def _update_price_history(
    inputs: Inputs, warehouse: Warehouse, run_at: datetime
) -> tuple:
    history = prices.history_table(warehouse)
    counts_before = _count_versions(history)
    prices.snapshot(history, inputs.raw_products, run_at)
    return _history_changes(counts_before, _count_versions(history))


def _update_facts(inputs: Inputs, warehouse: Warehouse, run_at: datetime) -> tuple:
    facts = facts_table(warehouse)
    count_before, is_added = 0, F.lit(True)
    if facts.exists():
        count_before = facts.read().count()
        is_added = is_in_load_window(facts)
    load_facts(inputs, warehouse, run_at)
    added_count, count_after = (
        facts.read().agg(F.count_if(is_added), F.count("*")).first()
    )
    return added_count, count_before + added_count - count_after, count_after


LOADS = {
    "customer_tier_history": _update_customer_history,
    "product_price_history": _update_price_history,
    "incremental_order_facts": _update_facts,
}


def advance(
    inputs: Inputs,
    warehouse: Warehouse,
    datasets: Sequence[str] = tuple(LOADS),
    run_at: datetime | None = None,
) -> DataFrame:
    """Run one incremental load per dataset at ``run_at`` (default: now) and return change counts.

    ``added_rows`` counts versions opened or facts added, and ``ended_rows`` counts versions closed
    or facts removed. All state is kept in the stored tables, so a call can run in a new
    session, and an interrupted call can be retried. Each call is appended to ``run_log``.
    """
    run_at, datasets = run_at or utc_now(), list(dict.fromkeys(datasets))
    log_run_start(warehouse.for_run(str(uuid.uuid4())), run_at, PRODUCTION)
    loads = [partial(LOADS[name], inputs, warehouse, run_at) for name in datasets]
    changes = zip(datasets, run_concurrently(inputs.spark, *loads))
    return create_small_dataframe(
        inputs.spark,
        "run_at timestamp_ntz, dataset string, added_rows long, ended_rows long, row_count long",
        [(timestamp(run_at), name, *counts) for name, counts in changes],
    )


def _count_versions(history: Table) -> tuple[int, int]:
    """Return the total and closed version counts."""
    if not history.exists():
        return 0, 0
    return history.read().agg(F.count("*"), F.count("valid_to")).first()


def _history_changes(
    counts_before: tuple[int, int], counts_after: tuple[int, int]
) -> tuple:
    return (
        counts_after[0] - counts_before[0],
        counts_after[1] - counts_before[1],
        counts_after[0],
    )
