"""Streaming jobs that replay the raw logs in an input directory and return the resulting table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.sources.inputs import Inputs
from orderloom.sources.tables import Warehouse
from orderloom.streaming import activity, changes, marts
from orderloom.streaming.replay import quarters, replay, thirds


def stream_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the order lines table as raw order files arrive, in any order."""
    return _replay_orders(
        spark, data_dir, output_dir, marts.start_order_lines, "order_lines"
    )


def stream_order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the fact table, handling order corrections and late-arriving products."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    start_query = partial(
        marts.start_order_facts, channels=inputs.channel_mapping, warehouse=warehouse
    )
    replay(inputs.raw_tables, warehouse, start_query)
    return warehouse.table("order_facts").read()


def stream_channel_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the daily channel report, retracting superseded event versions."""
    start_query = marts.start_channel_performance
    return _replay_orders(
        spark, data_dir, output_dir, start_query, "channel_performance"
    )


def stream_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the customer history with one micro-batch per calendar quarter."""
    start_query = changes.start_customer_history
    return _replay_orders(
        spark, data_dir, output_dir, start_query, "customer_tier_history", quarters
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append list price and availability changes to a change feed as product records arrive."""
    warehouse = Warehouse(spark, output_dir)
    archives = {"raw_products": Inputs(spark, data_dir).raw_products}
    replay(
        archives, warehouse, partial(changes.start_price_changes, warehouse=warehouse)
    )
    return warehouse.table("price_changes").read()


def stream_hourly_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct events per hour, type and channel, ignoring duplicate deliveries."""
    start_query = activity.start_hourly_events
    return _replay_orders(spark, data_dir, output_dir, start_query, "hourly_events")


def stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's events, merging sessions that a late event connects."""
    return _replay_orders(
        spark, data_dir, output_dir, activity.start_sessions, "sessions"
    )


def stream_checkout_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each checkout with an order placed within one hour, or report it as abandoned."""
    start_query = activity.start_checkout_outcomes
    return _replay_orders(spark, data_dir, output_dir, start_query, "checkout_outcomes")


def stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total, invalid, test and late rows per source over a sliding 24-hour window."""
    return _replay_orders(
        spark, data_dir, output_dir, activity.start_load_monitor, "load_monitor"
    )


def _replay_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    start_query: Callable[..., StreamingQuery],
    table_name: str,
    batch_by: Callable[[DataFrame], Column] = thirds,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    archives = {"raw_orders": Inputs(spark, data_dir).raw_orders}
    replay(archives, warehouse, partial(start_query, warehouse=warehouse), batch_by)
    return warehouse.table(table_name).read()
