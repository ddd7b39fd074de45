"""Extract and clean payload fields into staging columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.payloads import prune_schema, with_payload


class Field(NamedTuple):
    """A dotted payload path and the function that cleans its value."""

    path: str
    clean: Callable[[Column], Column] = lambda value: value


def select_fields(
    fields: Mapping[str, Field], names: Iterable[str]
) -> dict[str, Field]:
    """Return the named fields in the given order."""
    return {name: fields[name] for name in names}


def clean_fields(fields: Mapping[str, Field], struct_col: str) -> dict[str, Column]:
    """Build a cleaned column expression for each field, read from ``struct_col``."""
    return {
        name: field.clean(F.col(f"{struct_col}.{field.path}"))
        for name, field in fields.items()
    }


def extract_fields(
    raw: DataFrame, schema: StructType, fields: Mapping[str, Field]
) -> DataFrame:
    """Return the valid raw rows with the cleaned fields added. Other fields are skipped."""
    return (
        extract_fields_with_validity(raw, schema, fields)
        .filter("is_valid")
        .drop("is_valid")
    )


def extract_fields_with_validity(
    raw: DataFrame, schema: StructType, fields: Mapping[str, Field]
) -> DataFrame:
    """Like :func:`extract_fields`, but keep invalid rows and add an ``is_valid`` flag."""
    parsed = with_payload(
        raw, prune_schema(schema, (field.path for field in fields.values()))
    )
    columns = {"is_valid": F.isnotnull("payload"), **clean_fields(fields, "payload")}
    return parsed.withColumns(columns).drop("payload")
