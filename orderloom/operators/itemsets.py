"""Frequent itemset mining with exact support counts.

Enumerating every combination in every basket would let one million-item basket overwhelm the job.
Four techniques prevent that without affecting the counts:

* Itemsets grow one item at a time, and only from itemsets that are already frequent (Apriori).
* An itemset with minimum support ``n`` is still found if each member skips ``n - 1`` of its
  baskets, so each skips its largest ones (prefix filtering). Members that both skip a basket are
  not paired there; that basket is added to their support once they are paired in another.
* The rest of a large basket is split into tiles, which are paired in separate tasks.
* No basket is ever collected into a single row.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.sources.scratch import materialize

TILE_SIZE = 32


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int, tile_size: int = TILE_SIZE
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 1 to ``max_size``, with their support count in ``baskets``.

    ``basket_items`` has one row per ``basket`` and ``item``, both non-null, and is read repeatedly.
    Each itemset is in ascending order across the columns ``item_1``, ``item_2`` and so on.
    """
    item_cols = ["item_1"]
    occurrences = basket_items.select("basket", F.col("item").alias("item_1"))
    frequent = occurrences.groupBy(*item_cols).agg(F.count("*").alias("baskets"))
    frequent = frequent.filter(F.col("baskets") >= min_support)
    yield frequent

    occurrences = join_lookup(occurrences, frequent, item_cols, "left_semi")
    for size in range(2, max_size + 1):
        flagged = _flag_skipped_baskets(
            occurrences, item_cols, min_support - 1, tile_size
        )
        candidates = _generate_candidate_pairs(flagged, item_cols)
        item_cols = [*item_cols, f"item_{size}"]
        if size == max_size:
            yield _filter_by_min_support(candidates, item_cols, min_support)
            return
        candidates = materialize(candidates)
        frequent = materialize(
            _filter_by_min_support(candidates, item_cols, min_support)
        )
        yield frequent
        occurrences = materialize(
            join_lookup(candidates, frequent, item_cols, "left_semi")
            .select(
                F.explode(F.concat("also_in", F.array("basket"))).alias("basket"),
                *item_cols,
            )
            .distinct()
        )


def _filter_by_min_support(
    candidates: DataFrame, item_cols: list[str], min_support: int
) -> DataFrame:
    support = F.count("*") + F.max(F.size("also_in"))
    support_counts = candidates.groupBy(*item_cols).agg(support.alias("baskets"))
    return support_counts.filter(F.col("baskets") >= min_support)


def _flag_skipped_baskets(
    occurrences: DataFrame, item_cols: list[str], max_skipped: int, tile_size: int
) -> DataFrame:
    """Add ``tiles`` per basket and prefix, and each itemset's skipped baskets as ``sits_out``."""
    group_keys = ["basket", *item_cols[:-1]]
    large_groups = (
        occurrences.groupBy(*group_keys)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    large_group_rows = join_lookup(occurrences, large_groups, group_keys, "inner")
    skipped = (
        top_n_per_group(
            large_group_rows,
            item_cols,
            [F.desc("tiles"), F.asc("basket")],
            max_skipped,
            "place",
        )
        .groupBy(*item_cols)
        .agg(F.collect_list("basket").alias("sits_out"))
    )
    return join_lookup(
        join_lookup(occurrences, large_groups, group_keys), skipped, item_cols
    ).withColumns(
        {
            "tiles": F.coalesce("tiles", F.lit(1)),
            "sits_out": F.coalesce("sits_out", F.array()),
        }
    )


def _generate_candidate_pairs(flagged: DataFrame, item_cols: list[str]) -> DataFrame:
    """Pair itemsets that differ only in their last item, in each basket not skipped by both."""
    *prefix_cols, last_col = item_cols
    flagged = flagged.withColumn(
        "takes_part", ~F.array_contains("sits_out", F.col("basket"))
    )
    left_df = flagged.filter("takes_part").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    right_df = flagged.select(
        "basket",
        *prefix_cols,
        F.pmod(F.xxhash64(last_col), "tiles").alias("tile"),
        F.struct(F.col(last_col).alias("item"), "takes_part", "sits_out").alias(
            "other"
        ),
    )
    is_canonical_pair = (F.col(last_col) < F.col("other.item")) | ~F.col(
        "other.takes_part"
    )
    return join_lookup(
        left_df,
        right_df,
        ["basket", *prefix_cols, "tile"],
        "inner",
        where=is_canonical_pair,
    ).select(
        "basket",
        *prefix_cols,
        F.least(last_col, "other.item").alias(last_col),
        F.greatest(last_col, "other.item").alias(f"item_{len(item_cols) + 1}"),
        F.array_intersect("sits_out", "other.sits_out").alias("also_in"),
    )
