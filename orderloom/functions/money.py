"""Monetary amounts, margins and deterministic aggregates that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.numbers import parse_double, parse_whole, divide_and_round

# Maximum discount percentage the shop allows.
MAX_DISCOUNT_PCT = 60

_PRICE_DECIMAL_TYPE = "decimal(27,12)"


def clean_quantity(text: Column) -> Column:
    """Parse an integer quantity. Zero (unknown) becomes null; negatives (returns) are kept."""
    return F.nullif(parse_whole(text), F.lit(0))


def clean_discount(text: Column, limit: float = MAX_DISCOUNT_PCT) -> Column:
    """Parse a discount percentage. Return null if it exceeds ``limit``."""
    discount = parse_double(text)
    return F.when(discount <= limit, discount)


def apply_discount(value: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount without rounding. A null discount is treated as 0."""
    return value.cast("double") * (1 - F.coalesce(discount_pct, F.lit(0.0)) / 100)


def margin_pct(list_price: Column, cost_price: Column) -> Column:
    """Return the margin as a percentage of list price, to 2 places, or null if that price is 0.

    Uses decimal arithmetic, because with doubles a margin of exactly 12.345 could round either
    way. Falls back to doubles only for prices outside the decimal range.
    """
    list_decimal = list_price.try_cast(_PRICE_DECIMAL_TYPE)
    cost_decimal = cost_price.try_cast(_PRICE_DECIMAL_TYPE)
    return F.coalesce(
        divide_and_round((list_decimal - cost_decimal) * 100, list_decimal),
        F.round(F.try_divide(list_price - cost_price, list_price) * 100, 2),
    )


def to_decimal(column: str, decimals: int = 6) -> Column:
    """Cast a double column to decimal so that sums are deterministic and ties compare equal."""
    return F.col(column).try_cast(f"decimal(38,{decimals})")


def to_high_precision_decimal(column: str) -> Column:
    """Like :func:`to_decimal`, with the larger scale needed for rates and their products."""
    return to_decimal(column, decimals=12)


def mean(column: str) -> Column:
    """Average the non-null values. The result is identical for any row order."""
    return F.try_divide(
        F.sum(to_high_precision_decimal(column)).cast("double"), F.count(column)
    )


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_units(quantity: Column | str) -> Column:
    """Sum integer quantities as decimals to avoid overflow."""
    return F.sum(
        (F.col(quantity) if isinstance(quantity, str) else quantity).cast(
            "decimal(38,0)"
        )
    )


def units_to_bigint(units: Column) -> Column:
    """Cast a :func:`sum_units` result to bigint for reporting. Return null on overflow."""
    return units.try_cast("bigint")


def sum_if(condition: Column, value: Column, otherwise: int | None = None) -> Column:
    """Sum ``value`` over the rows that match ``condition``.

    By default the result is null if no matching row has a non-null value. With ``otherwise=0``,
    non-matching rows contribute 0, so it is null only if every row matches and has a null value.
    """
    return F.sum(F.when(condition, value).otherwise(otherwise))


def deterministic_sum(amount: Column, decimals: int = 6) -> Column:
    """Sum doubles after rounding each to ``decimals`` places, returning 0 if there are none.

    Amounts too large to sum as decimals have no fractional part to lose and are summed as doubles.
    """
    may_overflow = F.abs(amount) >= 10.0 ** (28 - decimals)
    decimal_sum = total(F.when(~may_overflow, amount).cast(f"decimal(38,{decimals})"))
    return decimal_sum.cast("double") + total(F.when(may_overflow, amount))


def net_revenue(condition: Column | None = None) -> Column:
    """Return the exact sum of ``net_amount`` as a double, or 0 if there are no amounts."""
    amount = F.col("net_amount")
    return deterministic_sum(amount if condition is None else F.when(condition, amount))
