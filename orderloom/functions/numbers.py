"""Numeric string parsing. Malformed and overflowing values become null instead of raising."""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept 'NaN', '10d' and tab padding.
_DIGITS = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?\d++)? *+\z"
_PLAIN_NUMBER = rf"{_DIGITS} *+\z"


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a numeric string as a decimal, rounding half away from zero to ``scale`` places.

    Rounding 1e-999999999 as a decimal would stall a task, so scientific notation is first parsed
    as a double to catch values that are far too small or too large for any decimal type.
    """
    magnitude = F.abs(parse_double(text))
    safe_text = (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, text)
    )
    return safe_text.try_cast(f"decimal({precision},{scale})")


def parse_double(text: Column) -> Column:
    """Parse a numeric string as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) <= sys.float_info.max), value)


def parse_whole(text: Column) -> Column:
    """Parse a numeric string and round it to an integer, so ``2.5`` becomes 3."""
    return parse_decimal(text, 19, 0).try_cast("bigint")


def parse_money(text: Column) -> Column:
    """Parse an amount like ``$1,299.50`` to 2 places. Return null for other currency symbols."""
    return parse_decimal(F.replace(F.replace(text, F.lit("$")), F.lit(",")), 12, 2)


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals or integers exactly, rounding half away from zero to 2 places.

    Plain division would round twice and turn 1.0049999 into 1.01. Subtracting the remainder first
    truncates the quotient to 3 places instead. Return null if the divisor is 0.
    """
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(dividend - remainder, divisor), 2).cast("double")


def safe_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))
