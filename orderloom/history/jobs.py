"""SCD Type 2 history jobs. Each reads an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import QUARTERLY_RUNS, Run
from orderloom.history import customers, prices
from orderloom.sources.inputs import Inputs
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Warehouse
from orderloom.staging.orders import paid_lines, placed_lines

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def customer_tier_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Incrementally update the customer tier and city history table for each run."""
    history = customers.get_history_table(Warehouse(spark, output_dir))
    for run in runs:
        customers.snapshot(history, Inputs(spark, data_dir, run.cutoff).raw_orders)
    return history.read()


def product_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[Run] = QUARTERLY_RUNS,
) -> DataFrame:
    """Incrementally update the list price and availability history table for each run."""
    history = prices.history_table(Warehouse(spark, output_dir))
    for run in runs:
        prices.snapshot(
            history, Inputs(spark, data_dir, run.cutoff).raw_products, run.started_at
        )
    return history.read()


def customer_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the customer history for all logged runs, so incremental runs can resume from it."""
    inputs = Inputs(spark, data_dir)
    history = customers.get_history_table(Warehouse(spark, output_dir))
    history.overwrite(customers.backfill(inputs.raw_orders, inputs.run_log))
    return history.read()


def price_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the price history for all logged runs, so incremental runs can resume from it."""
    inputs = Inputs(spark, data_dir)
    history = prices.history_table(Warehouse(spark, output_dir))
    history.overwrite(prices.backfill(inputs.raw_products, inputs.run_log))
    return history.read()


def condensed_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer history with one version per tier or city change instead of per load."""
    inputs = Inputs(spark, data_dir)
    return customers.drop_unchanged_versions(
        customers.backfill(inputs.raw_orders, inputs.run_log)
    )


def price_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each placed order line's unit price with the list price in effect at order time."""
    inputs = Inputs(spark, data_dir)
    history = prices.backfill(inputs.raw_products, inputs.run_log)
    return prices.with_price_at_order_time(
        placed_lines(inputs.raw_orders, prices.PRICED_LINE_COLUMNS),
        materialize(
            history.select("product_id", *prices.TRACKED_FIELDS, *_VALIDITY_COLUMNS)
        ),
    )


def revenue_by_historic_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid revenue by the customer's tier at order time and their current tier."""
    inputs = Inputs(spark, data_dir)
    history = customers.backfill(inputs.raw_orders, inputs.run_log)
    return customers.compute_revenue_by_tier(
        paid_lines(
            inputs.raw_orders, ["customer_id", "order_id", "occurred_at", "net_amount"]
        ),
        materialize(history.select("customer_id", "customer_tier", *_VALIDITY_COLUMNS)),
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer tier transitions per month."""
    inputs = Inputs(spark, data_dir)
    return customers.count_tier_transitions(
        customers.backfill(inputs.raw_orders, inputs.run_log)
    )
