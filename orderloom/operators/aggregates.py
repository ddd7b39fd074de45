"""Aggregate expressions shared by reports. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import sum_if


def count_where(column: str, condition: Column) -> Column:
    """Count the non-null values of ``column`` in rows that match ``condition``.

    On rows already grouped by the column, this gives a conditional distinct count without the
    row expansion caused by multiple ``count_distinct`` calls in one aggregation.
    """
    return F.count(F.when(condition, F.col(column)))


def argmax_where(item: str, measure: str, condition: Column) -> Column:
    """Return the ``item`` with the greatest ``measure`` among rows that match ``condition``.

    A null measure ranks highest. A null item is a valid candidate, which ``mode`` and ``max_by``
    would not allow for. Ties are broken by the smallest item, nulls last.
    """
    sort_key = F.struct(
        F.isnotnull(measure).alias("is_measured"),
        F.negative(measure).alias("shortfall"),
        F.isnull(item).alias("is_unnamed"),
        F.col(item).alias("item"),
    )
    return F.min(F.when(condition, sort_key))["item"]


def pivot_sums(
    pivot_col: str, values: Sequence[str], amount: Column
) -> dict[str, Column]:
    """Build one sum of ``amount`` for each listed value of ``pivot_col``.

    Unlike ``pivot``, this distinguishes no matching rows (0) from only null amounts in a group.
    """
    return {
        value: sum_if(F.col(pivot_col) == value, amount, otherwise=0)
        for value in values
    }


def latest_non_empty(column: str, by: str) -> Column:
    """Return the non-empty string with the greatest ``by``. Ties go to the greatest string."""
    return F.max(F.when(F.col(column) != "", F.struct(by, column)))[column]
