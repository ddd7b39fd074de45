"""Helpers for comparing results with each other and with their reference SQL queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from orderloom import definitions
from orderloom.sources.schemas import DECLARED_COLUMNS


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return ordered(zip(*(column.to_pylist() for column in table.columns)))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def ordered(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = ordered(actual)
    expected = ordered(expected)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"


def run_reference_query(
    data_dir: str | Path, query_name: str
) -> duckdb.DuckDBPyRelation:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in DECLARED_COLUMNS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(definitions.sql(query_name))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
