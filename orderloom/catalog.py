"""Registry of jobs, streams and table layouts, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from orderloom.marts.facts import FACT_LAYOUT
from orderloom.operators.scd import HISTORY_LAYOUT
from orderloom.staging.orders import LINE_LAYOUT
from orderloom.streaming import activity, changes, marts
from orderloom.streaming.versions import LATEST_VERSIONS_LAYOUT

PACKAGES = (
    "staging",
    "marts",
    "quality",
    "history",
    "plans",
    "streaming",
    "analytics",
    "estimates",
    "models",
)

# Maps each streaming target table to the function that starts its query and its input names.
STREAMS = {
    "order_lines": (marts.start_order_lines, "raw_orders"),
    "order_facts": (
        marts.start_order_facts,
        "raw_orders",
        "raw_products",
        "channel_mapping",
    ),
    "channel_performance": (marts.start_channel_performance, "raw_orders"),
    "customer_tier_history": (changes.start_customer_history, "raw_orders"),
    "price_changes": (changes.start_price_changes, "raw_products"),
    "hourly_events": (activity.start_hourly_events, "raw_orders"),
    "sessions": (activity.start_sessions, "raw_orders"),
    "checkout_outcomes": (activity.start_checkout_outcomes, "raw_orders"),
    "load_monitor": (activity.start_load_monitor, "raw_orders"),
}

# Layouts of the partitioned tables.
LAYOUTS = {
    "order_lines": LINE_LAYOUT,
    "fact_source_lines": LINE_LAYOUT,
    "order_facts": FACT_LAYOUT,
    "channel_report_lines": FACT_LAYOUT,
    "customer_tier_history": HISTORY_LAYOUT,
    "product_price_history": HISTORY_LAYOUT,
    "price_changes": changes.CHANGE_LAYOUT,
    "hourly_events": activity.HOURLY_LAYOUT,
    "sessions": activity.SESSION_LAYOUT,
    "checkout_outcomes": activity.CHECKOUT_LAYOUT,
    "line_events_winners": LATEST_VERSIONS_LAYOUT,
    "fact_events_winners": LATEST_VERSIONS_LAYOUT,
    "fact_products_winners": LATEST_VERSIONS_LAYOUT,
    "channel_events_winners": LATEST_VERSIONS_LAYOUT,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``jobs`` modules, keyed by name.

    Each takes a SparkSession and an input directory.
    """
    modules = [import_module(f"orderloom.{package}.jobs") for package in PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
