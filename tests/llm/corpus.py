"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an be co de el fa go hi in jo ka lu me no or pa qu ri so tu é ü ñ".split()

# Column names that operators use internally and that input tables may also contain.
CLASHING_COLUMNS = "chunk doc draw end findings kept label node part place rank set size start token_ids".split()

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Two words", "\x00  😀 é", "a" * 3000]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id`` and ``text``, with extra clashing columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return with_clashing_columns(df)


def executed_plan(rows: DataFrame) -> str:
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
