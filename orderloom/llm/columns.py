"""Shared Spark helpers for word splitting, batched text UDFs and salting skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import flatten_bytes, iter_batch_slices
from orderloom.operators.joins import join_lookup

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
BATCH_BYTES = 1 << 20


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN), "")


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8. Null yields empty bytes."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def iter_text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``BATCH_BYTES`` each, without splitting any text."""
    return iter_batch_slices(flatten_bytes(texts)[1], BATCH_BYTES)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to batches of UTF-8 encoded text in an Arrow UDF, treating null as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_batch_slices(texts):
                yield func(texts[batch_slice])

    return F.arrow_udf(apply, result_type)(encode_utf8(text))


def salt_groups(
    rows: DataFrame, group_keys: Sequence[str], hash_column: str, row_weight: Column
) -> DataFrame:
    """Salt each group into ``ceil(sum(row_weight))`` buckets.

    Adds the bucket count as ``parts`` and each row's salt, hashed from ``hash_column``, as
    ``part``. ``rows`` is scanned twice.
    """
    bucket_counts = rows.groupBy(*group_keys).agg(
        F.ceil(F.sum(row_weight)).alias("parts")
    )
    return join_lookup(rows, bucket_counts, group_keys).withColumn(
        "part", F.pmod(F.xxhash64(hash_column), "parts")
    )
