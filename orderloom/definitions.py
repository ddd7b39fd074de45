"""Reference DuckDB SQL definitions for every job with an exact result.

Each package has one ``sql/<result>.sql`` file per result. A query can reference any other by name,
or as ``<result>_at_run_<n>``, which evaluates that result on the rows visible to the n-th default
run. The tests run these queries against the input tables and compare them with the job output.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import cache
from pathlib import Path

from orderloom.defaults import QUARTERLY_RUNS


@cache
def _read_definition_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text() for path in paths}


def names() -> list[str]:
    """Return the names of all results that have a SQL definition."""
    return list(_read_definition_files())


def sql(name: str, cutoff: datetime | None = None) -> str:
    """Build a self-contained query for a result over the input rows loaded before ``cutoff``."""
    ctes = {
        table: f"SELECT * FROM {table} WHERE _loaded_at < '{cutoff}'"
        for table in (("raw_orders", "raw_products") if cutoff else ())
    }

    def add_cte(result_name: str) -> None:
        for source in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _read_definition_files()[result_name]
        ):
            base_name, _, run_number = source.partition("_at_run_")
            if run_number:
                ctes[source] = sql(
                    base_name, QUARTERLY_RUNS[int(run_number) - 1].cutoff
                )
            elif source in _read_definition_files() and source not in ctes:
                add_cte(source)
        ctes[result_name] = _read_definition_files()[result_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{query}\n)" for table, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
