"""The twenty data quality rules, grouped by dataset."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import MAX_DISCOUNT_PCT
from orderloom.functions.text import EMAIL_PATTERN
from orderloom.operators import assertions as must
from orderloom.operators.assertions import Rule, count_failures

logger = logging.getLogger(__name__)

# Accepted values for the categorical columns of the order lines.
ACCEPTED_VALUES = {
    "event_type": (
        "order_placed",
        "order_cancelled",
        "add_to_cart",
        "checkout",
        "page_view",
    ),
    "payment_status": ("success", "failed", "pending"),
    "currency_code": ("INR", "USD", "GBP", "AED", "EUR"),
}

# Sanity check thresholds.
MAX_LINE_AMOUNT = 1_000_000
MIN_FACT_ROWS = 1_000
MAX_MEAN_ORDER_VALUE = 100_000


def line_rules(products: DataFrame, as_of: date) -> list[Rule]:
    """Return all order line rules. Multi-item events have one line per item, so fail uniqueness."""
    return [
        must.unique("event_id_unique", "event_id"),
        must.exists_in("product_exists", "product_id", products),
        *line_value_rules(as_of),
    ]


def line_value_rules(as_of: date) -> list[Rule]:
    """Return the rules that depend only on an order line's own values."""

    def build_accepted_rule(name: str, column: str) -> Rule:
        return must.accepted(name, column, ACCEPTED_VALUES[column])

    return [
        must.not_null("event_id_not_null", "event_id"),
        must.not_null("quantity_not_null", "quantity"),
        must.not_null("customer_id_not_null", "customer_id"),
        build_accepted_rule("event_type_accepted", "event_type"),
        build_accepted_rule("payment_status_accepted", "payment_status"),
        build_accepted_rule("currency_accepted", "currency_code"),
        build_accepted_rule("currency_valid", "currency_code"),
        must.between("net_amount_range", "net_amount", 0, MAX_LINE_AMOUNT),
        must.matches("email_pattern", "email", EMAIL_PATTERN),
        must.between("order_date_not_future", "order_date", high=as_of),
        must.between("unit_price_not_negative", "unit_price", low=0),
        must.between("discount_capped", "discount_pct", high=MAX_DISCOUNT_PCT),
    ]


def product_rules() -> list[Rule]:
    return [
        must.unique("product_id_unique", "product_id"),
        must.not_null("product_id_not_null", "product_id"),
        must.satisfies(
            "list_price_covers_cost", F.col("list_price") >= F.col("cost_price")
        ),
        must.between("margin_pct_range", "margin_pct", 0, 100),
    ]


def fact_rules() -> list[Rule]:
    return [must.row_count_between("row_count_min", low=MIN_FACT_ROWS)]


def dimension_rules() -> list[Rule]:
    return [
        must.mean_between(
            "avg_order_value_mean", "avg_order_value", 0, MAX_MEAN_ORDER_VALUE
        )
    ]


def run_tests(dataset: str, rows: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Evaluate the rules eagerly, log each result and return the failure count per rule."""
    failures = {
        result.rule: result.failures for result in count_failures(rows, rules).collect()
    }
    for rule, count in failures.items():
        if count:
            logger.warning("%s fails %s (%d failures)", dataset, rule, count)
        else:
            logger.info("%s passes %s", dataset, rule)
    return failures
