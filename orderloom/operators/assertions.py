"""Data quality checks, declared as rules and evaluated together.

As in a SQL constraint, a condition that evaluates to null is not a violation. Only ``not_null``
rejects nulls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import is_true
from orderloom.operators.frames import union_all
from orderloom.operators.joins import join_lookup


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level rule. ``prepare`` adds any extra columns needed to evaluate it.

    ``looks_up`` names the column to look up in another table, if the rule depends on one.
    """

    name: str
    is_broken: Column
    prepare: Callable[[DataFrame], DataFrame] | None = None
    looks_up: str | None = None


@dataclass(frozen=True, eq=False)
class TableRule:
    """A table-level rule, evaluated on an aggregate over all rows."""

    name: str
    is_broken: Column


@dataclass(frozen=True)
class UniqueKeyRule:
    """A uniqueness rule. Each duplicated value of the column counts as one violation."""

    name: str
    column: str


Rule = RowRule | TableRule | UniqueKeyRule


def satisfies(name: str, condition: Column) -> RowRule:
    return RowRule(name, ~condition)


def not_null(name: str, column: str) -> RowRule:
    return RowRule(name, F.isnull(column))


def accepted(name: str, column: str, values: Sequence[str]) -> RowRule:
    return satisfies(name, F.col(column).isin(*values))


def matches(name: str, column: str, pattern: str) -> RowRule:
    """Require the entire string to match the regular expression."""
    return satisfies(name, F.col(column).rlike(rf"\A(?:{pattern})\z"))


def between(name: str, column: str, low: Any = None, high: Any = None) -> RowRule:
    """Require the value to be within the inclusive bounds. Either bound may be omitted."""
    return RowRule(name, _is_out_of_range(F.col(column), low, high))


def exists_in(name: str, column: str, parent: DataFrame) -> RowRule:
    """Require the value to exist in the same-named column of ``parent`` (referential integrity)."""
    found_col = f"_found_{name}"
    parent_keys = parent.select(column).distinct().withColumn(found_col, F.lit(True))
    is_orphan = F.isnotnull(column) & F.isnull(found_col)
    return RowRule(
        name,
        is_orphan,
        lambda rows: join_lookup(rows, parent_keys, [column]),
        looks_up=column,
    )


def unique(name: str, column: str) -> UniqueKeyRule:
    return UniqueKeyRule(name, column)


def row_count_between(
    name: str, low: int | None = None, high: int | None = None
) -> TableRule:
    return TableRule(name, _is_out_of_range(F.count("*"), low, high))


def mean_between(
    name: str, column: str, low: Any = None, high: Any = None
) -> TableRule:
    return TableRule(name, _is_out_of_range(F.avg(column), low, high))


def find_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row once per row rule it violates, with the rule name in ``rule``."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    violated_rules = F.array(*(F.when(rule.is_broken, rule.name) for rule in row_rules))
    exploded = _prepare_for_rules(rows, row_rules).select(
        F.explode(violated_rules).alias("rule"), *rows.columns
    )
    return exploded.filter(F.isnotnull("rule"))


def with_validity_flag(
    rows: DataFrame, rules: Sequence[Rule], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row passes all row rules."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    has_violation = reduce(or_, (rule.is_broken for rule in row_rules))
    return _prepare_for_rules(rows, row_rules).select(
        *rows.columns, (~is_true(has_violation)).alias(output_col)
    )


def find_duplicate_keys(rows: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``key_value`` of the column with its ``row_count``."""
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def count_failures(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its ``failures`` count and ``status``.

    Row and table rules share one scan. Each uniqueness or lookup rule rescans its own column.
    A lookup joins only the distinct values, so its parent table need not be broadcast.
    """
    row_rules = [
        rule for rule in rules if isinstance(rule, RowRule) and not rule.looks_up
    ]
    count_exprs = {rule.name: F.count_if(rule.is_broken) for rule in row_rules} | {
        rule.name: is_true(rule.is_broken).cast("bigint")
        for rule in rules
        if isinstance(rule, TableRule)
    }
    results = [
        _aggregate_failure_counts(
            find_duplicate_keys(rows, rule.column), {rule.name: F.count("*")}
        )
        for rule in rules
        if isinstance(rule, UniqueKeyRule)
    ]
    for rule in rules:
        if isinstance(rule, RowRule) and rule.looks_up:
            key_counts = (
                rows.groupBy(rule.looks_up)
                .agg(F.count("*").alias("_uses"))
                .hint("merge")
            )
            failures = F.coalesce(
                F.sum(F.when(rule.is_broken, F.col("_uses"))), F.lit(0)
            )
            results.append(
                _aggregate_failure_counts(
                    rule.prepare(key_counts), {rule.name: failures}
                )
            )
    if count_exprs:
        results.append(
            _aggregate_failure_counts(_prepare_for_rules(rows, row_rules), count_exprs)
        )
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return union_all(results).withColumn("status", status)


def _is_out_of_range(value: Column, low: Any, high: Any) -> Column:
    return (value < F.lit(low)) | (value > F.lit(high))


def _prepare_for_rules(rows: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    for rule in rules:
        if rule.prepare is not None:
            rows = rule.prepare(rows)
    return rows


def _aggregate_failure_counts(
    rows: DataFrame, count_exprs: dict[str, Column]
) -> DataFrame:
    totals = rows.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return totals.unpivot([], list(count_exprs), "rule", "failures")
