"""Deterministic hash keys that identify rows across runs and systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for nulls in surrogate keys. Existing keys depend on this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def row_key(*columns: str) -> Column:
    """Return the MD5 of the column values joined by ``|``, treating nulls as empty strings."""
    return _hash_columns(columns, separator="|", null_text="")


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the column values joined by ``-``, distinguishing null from empty."""
    return _hash_columns(columns, separator="-", null_text=NULL_KEY_PLACEHOLDER)


def _hash_columns(columns: tuple[str, ...], separator: str, null_text: str) -> Column:
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(null_text)) for name in columns
    ]
    return F.md5(F.concat_ws(separator, *parts))
