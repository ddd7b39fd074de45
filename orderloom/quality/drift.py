"""Schema drift detection: profile the JSON paths and value types in raw payloads."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.payloads import STRING_BODY_PATTERN, object_schema
from orderloom.staging.fields import extract_fields

_JSON_KEY_PATTERN = rf'"{STRING_BODY_PATTERN}"\s*+:'


def profile_payload_paths(raw_df: DataFrame) -> DataFrame:
    """Return the valid row count and load time range per ``source_table``, path and JSON type.

    Payloads vary far more in their values than in their structure, so Spark first strips the
    values and groups by the resulting skeleton. Only distinct skeletons are parsed in Python.
    """
    skeletons = (
        extract_fields(raw_df, object_schema(), {})
        .groupBy("source_table", _extract_skeleton(F.col("data")).alias("outline"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
    return (
        skeletons.select(
            "*", F.inline(_extract_typed_paths(_skeleton_to_json(F.col("outline"))))
        )
        .groupBy("source_table", "path", "json_type")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def _extract_skeleton(payload: Column) -> Column:
    """Strip payload values in one pass: a 0 follows each key and replaces each string or number.

    Strings keep their quotes, so ``{"a": "x", "b": [12]}`` becomes ``{"a":0 ""0, "b":0 [0]}``.
    """
    token_pattern = (
        rf'({_JSON_KEY_PATTERN})|("){STRING_BODY_PATTERN}(")|-?\d[\d.eE+-]*+'
    )
    return F.regexp_replace(payload, token_pattern, r"$1$2$3\0")


def _skeleton_to_json(skeleton: Column) -> Column:
    """Convert a skeleton back to JSON in which every string value is empty and every number is 0."""
    return F.regexp_replace(skeleton, f'({_JSON_KEY_PATTERN}|"")0', "$1")


def _extract_typed_paths(payload: Column) -> Column:
    """Return the distinct (path, JSON type) pairs of all values below the root, at any depth."""
    token_pattern = rf'"{STRING_BODY_PATTERN}"(?:\s*+:)?|\w+|[][{{}}]'
    type_by_prefix = {
        "{": "object",
        "[": "array",
        '"': "string",
        "0": "number",
        "n": "null",
    }

    @F.udf("array<struct<path: string, json_type: string>>", useArrow=True)
    def parse_paths(text):
        # Parse iteratively because the standard JSON parser is recursive. The stack holds each open
        # container's path and its results per key, so a duplicate key overwrites the earlier one.
        path, typed_paths, stack = None, set(), []
        for token in re.findall(token_pattern, text):
            if token in "]}":
                path, typed_paths, paths_by_key = stack.pop()
                typed_paths.update(*paths_by_key.values())
            elif token.endswith(":"):
                parent_path, _, paths_by_key = stack[-1]
                key = json.loads(token[:-1]).encode(errors="replace").decode()
                path = key if parent_path is None else f"{parent_path}.{key}"
                typed_paths = paths_by_key[key] = set()
            else:
                typed_paths.add((path, type_by_prefix.get(token[0], "boolean")))
                if token in "[{":
                    stack.append((path, typed_paths, {None: (element_paths := set())}))
                    path, typed_paths = f"{path}[]", element_paths
        return [entry for entry in typed_paths if entry[0] is not None]

    return parse_paths(payload)
