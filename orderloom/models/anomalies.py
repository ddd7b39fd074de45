"""Histogram-based anomaly detection for orders that pass the data quality rules.

One histogram is fitted per signal. An order's surprisal for a signal is the negative log of the
fraction of orders that are at least as extreme, and its anomaly score is the sum over all signals.
This requires no feature scaling or labels, and identifies the main reason for each score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import net_revenue
from orderloom.functions.numbers import safe_log1p
from orderloom.operators.assertions import with_validity_flag
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import rank_within_group
from orderloom.quality.rules import line_value_rules
from orderloom.sources.scratch import materialize

# Signals are log-scaled, so bins are about 10% wide and the range of a double limits the bin count.
SIGNAL_BIN_WIDTH = 0.1

ORDER_COLUMNS = ("event_id", "order_id", "customer_id", "order_date")


def score_orders(
    placed_lines: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return the anomaly score, main reason and rank of placed orders passing row-level checks."""
    signals = _anomaly_signals()
    prices = products.select("product_id", "list_price", F.lit(True).alias("is_known"))
    flagged_lines = with_validity_flag(placed_lines, line_value_rules(as_of), "passes")
    is_valid = F.col("passes") & F.coalesce("is_known", F.isnull("product_id"))
    valid_orders = materialize(
        join_lookup(flagged_lines, prices, ["product_id"])
        .groupBy(*ORDER_COLUMNS)
        .agg(
            F.bool_and(is_valid).alias("passes"),
            net_revenue().alias("net_amount"),
            *(_bin_index(expr).alias(name) for name, expr in signals.items()),
        )
        .filter("passes")
    )

    surprisals = _fit_surprisal_scores(valid_orders, list(signals))
    reasons = [
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in signals
    ]
    scored_orders = valid_orders.withColumns(surprisals).select(
        *ORDER_COLUMNS,
        "net_amount",
        F.round(sum(map(F.col, signals)), 4).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )
    return rank_within_group(scored_orders, [], "anomaly_score", "anomaly_rank")


def _anomaly_signals() -> dict[str, Column]:
    """Return order-level aggregate expressions for which higher values are more anomalous."""
    log_markup = F.log(F.try_divide(F.col("unit_price") + 0.01, "list_price"))
    log_order_total = F.when(
        F.isnotnull(F.max("order_total")), safe_log1p(F.max("order_total"))
    )
    return {
        "underpriced": -F.min(log_markup),
        "overpriced": F.max(log_markup),
        "deep_discount": F.log(F.try_divide(F.sum("gross_amount"), net_revenue())),
        "large_quantity": safe_log1p(F.max("quantity")),
        "many_lines": safe_log1p(F.count("*")),
        "high_value": safe_log1p(net_revenue()),
        "total_mismatch": F.abs(log_order_total - safe_log1p(net_revenue())),
    }


def _bin_index(signal: Column) -> Column:
    return F.floor(F.zeroifnull(signal) / SIGNAL_BIN_WIDTH)


def _fit_surprisal_scores(orders: DataFrame, signals: list[str]) -> dict[str, Column]:
    """Fit a histogram per signal and return expressions mapping each bin to its surprisal."""
    window = Window.partitionBy("signal")
    inverse_tail_prob = F.sum("count").over(window) / F.sum("count").over(
        window.orderBy(F.desc("bin"))
    )
    histograms = (
        orders.unpivot([], signals, "signal", "bin").groupBy("signal", "bin").count()
    )
    map_entries = {name: [] for name in signals}
    for name, bin_index, surprisal in histograms.select(
        "signal", "bin", F.log(inverse_tail_prob)
    ).collect():
        map_entries[name] += [F.lit(bin_index), F.lit(surprisal)]
    return {
        name: F.create_map(*entries)[F.col(name)] if entries else F.lit(0.0)
        for name, entries in map_entries.items()
    }
