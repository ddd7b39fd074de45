"""Bloom-style pre-filter that separates rows that cannot match a key set, without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bitmap size in 64-bit words, fixed regardless of the number of keys.
BITMAP_WORDS = 2**19


def key_hash(keys: Sequence[str]) -> Column:
    """Return the key hash column expected by :func:`split_by_key_hashes`."""
    return F.xxhash64(*keys).alias("key_hash")


def split_by_key_hashes(
    rows: DataFrame, hashes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows by :func:`key_hash` into definite non-matches and possible matches of ``hashes_df``.

    Only possible matches need an exact join or window. More hashes cause more false positives,
    which affects runtime but not results. Both outputs scan ``rows``, so it should be materialized.
    """

    def word_index(hash_col: Column) -> Column:
        return F.pmod(F.shiftright(hash_col, 6), F.lit(BITMAP_WORDS))

    def bit_mask(hash_col: Column) -> Column:
        bit_offset = hash_col.bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)

    build_hash = F.col("key_hash")
    probe_hash = F.xxhash64(*keys)
    bitmap_df = hashes_df.groupBy(word_index(build_hash).alias("_word")).agg(
        F.bit_or(bit_mask(build_hash)).alias("_bits")
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index(probe_hash) == F.col("_word"), "left"
    )
    is_absent = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask(probe_hash)) == 0
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (is_absent, ~is_absent)
    )
