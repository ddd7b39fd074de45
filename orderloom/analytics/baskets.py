"""Market basket analysis: products purchased in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.sources.scratch import materialize


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return each order's distinct products, with one row per ``basket`` and ``item``."""
    basket_items = lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(basket_items.dropna().distinct())


def find_product_pairs(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Compute confidence and lift, in both directions, for pairs in ``min_orders`` or more orders."""
    products, pairs = frequent_itemsets(basket_items, min_orders, max_size=2)
    directed_pairs = F.array(
        *(
            F.struct(
                F.col(antecedent).alias("product_id"),
                F.col(consequent).alias("other_product_id"),
            )
            for antecedent, consequent in (("item_1", "item_2"), ("item_2", "item_1"))
        )
    )
    pairs = pairs.select(
        F.inline(directed_pairs), F.col("baskets").alias("shared_orders")
    )
    pairs = join_lookup(pairs, products.toDF("product_id", "orders"), ["product_id"])
    pairs = join_lookup(
        pairs, products.toDF("other_product_id", "other_orders"), ["other_product_id"]
    )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("shared_orders") / F.col("orders")
    return pairs.select(
        "product_id",
        "other_product_id",
        "shared_orders",
        confidence.alias("confidence"),
        (confidence * total_orders / F.col("other_orders")).alias("lift"),
    )


def get_top_product_pairs(
    basket_items: DataFrame, min_orders: int = 3, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most frequently co-purchased products for each product."""
    order_by = [F.desc("shared_orders"), F.asc("other_product_id")]
    ranked = top_n_per_group(
        find_product_pairs(basket_items, min_orders),
        ["product_id"],
        order_by,
        top_n,
        "pair_rank",
    )
    return ranked.select(
        "product_id",
        "other_product_id",
        "pair_rank",
        "shared_orders",
        "confidence",
        "lift",
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that appear in at least ``min_orders`` orders."""
    _, *itemsets_by_size = frequent_itemsets(basket_items, min_orders, max_size)
    bundle_dfs = [
        df.withColumn("bundle_size", F.lit(size))
        for size, df in enumerate(itemsets_by_size, 2)
    ]
    return union_all(bundle_dfs).select(
        *(F.col(f"item_{i}").alias(f"product_{i}") for i in range(1, max_size + 1)),
        "bundle_size",
        F.col("baskets").alias("orders"),
    )
