"""Revenue as of each monthly close, with restatements from late-arriving and corrected events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import to_decimal, total
from orderloom.history.runs import run_order_window, get_production_runs, with_next_run
from orderloom.operators.joins import join_lookup
from orderloom.operators.latest import latest_per_key
from orderloom.sources.payloads import ORDER_PAYLOAD
from orderloom.sources.scratch import materialize
from orderloom.staging.fields import extract_fields
from orderloom.staging.orders import HEADER_FIELDS, is_paid, is_placed, lines_of

_GROUP_COLUMNS = ["order_month", "currency_code"]


def get_monthly_closes(run_log: DataFrame) -> DataFrame:
    """Return each month's first production run, numbered from 1 in the ``close`` column."""
    by_month = get_production_runs(run_log).groupBy(
        "target_name", month_start("run_at").alias("month")
    )
    first_runs = by_month.agg(F.min("run_at").alias("run_at")).drop("month")
    return materialize(
        first_runs.withColumn("close", F.row_number().over(run_order_window()))
    )


def compute_restatements(raw_orders: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute paid lines, revenue and close-over-close change by close, order month and currency.

    The log is scanned once rather than once per close: an event version's lines are booked at the
    first close that includes it and reversed at the first close that includes a newer version.
    """
    deltas = materialize(_compute_revenue_deltas(raw_orders, closes))
    close_numbers = F.explode(F.sequence("close", F.lit(closes.count())))
    close_spine = deltas.groupBy(*_GROUP_COLUMNS).agg(F.min("close").alias("close"))
    close_spine = join_lookup(
        close_spine.withColumn("close", close_numbers), closes, ["close"]
    )
    cumulative_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy("close")
    return join_lookup(
        close_spine, deltas, [*_GROUP_COLUMNS, "close"], match_nulls=True
    ).select(
        F.col("run_at").alias("closed_at"),
        *_GROUP_COLUMNS,
        F.sum("lines").over(cumulative_window).alias("paid_lines"),
        F.sum("amount").over(cumulative_window).cast("double").alias("net_revenue"),
        F.zeroifnull("amount").cast("double").alias("revenue_change"),
    )


def _compute_revenue_deltas(raw_orders: DataFrame, closes: DataFrame) -> DataFrame:
    events = extract_fields(
        raw_orders.select("data", "_loaded_at"), ORDER_PAYLOAD, HEADER_FIELDS
    )
    versions = latest_per_key(with_next_run(events, closes), ["event_id", "close"])
    # After deduplication an event has at most one version per close, so a plain window is enough.
    superseding_close = F.lead("close").over(
        Window.partitionBy("event_id").orderBy("close")
    )
    columns = [
        "close",
        "until",
        "order_date",
        "currency_code",
        "payment_status",
        "net_amount",
    ]
    lines = lines_of(
        versions.withColumn("until", superseding_close).filter(is_placed()), columns
    )

    def build_entry(close_col: str, line_delta: int, amount_delta: Column) -> Column:
        fields = {
            "close": F.col(close_col),
            "lines": F.lit(line_delta),
            "amount": amount_delta,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    amount = to_decimal("net_amount")
    entries = F.array(
        build_entry("close", 1, amount), build_entry("until", -1, -amount)
    )
    return (
        lines.filter(is_paid())
        .select(
            month_start("order_date").alias("order_month"),
            "currency_code",
            F.inline(entries),
        )
        .filter(F.isnotnull("close"))
        .groupBy(*_GROUP_COLUMNS, "close")
        .agg(F.sum("lines").alias("lines"), total("amount").alias("amount"))
    )
