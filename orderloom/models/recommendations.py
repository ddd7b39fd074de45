"""Top-k product recommendations for each buyer.

Buyer and product vectors come from implicit-feedback ALS over all purchases, at a cost linear in
the number of purchases. A product's score is the weighted dot product of the two vectors plus its
popularity. The top-k search is exact. Products are ranked by popularity and split into blocks
(``shelf``). Each buyer is scored against the first block, then against every other block whose
score upper bound reaches the buyer's current k-th best score (``bar``). Later blocks are larger so
that few copies of each vector are shuffled, and the same bound prunes their sub-blocks within a
task. The worst case scores every buyer against every product, in tiles of bounded size.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import running_totals, top_n_per_group
from orderloom.sources.scratch import materialize

ALS_PARAMS = {"rank": 32, "alpha": 10.0, "regParam": 1.0, "maxIter": 6, "seed": 0}
PURCHASES_PER_BLOCK = 2_000_000

# Weight of the dot product relative to popularity (the share of buyers who own the product).
FIT_WEIGHT = 0.5

# Base block size. A tile pairs a buyer block (`party`) with a product block (`shelf`).
TILE_SIDE = 4096
MAX_SCORES_PER_BATCH = 1_000_000

# After the first product block, blocks grow by up to this factor. The minimum number of buyer
# blocks preserves enough parallelism to keep a cluster busy.
WIDENING = 64
LEAST_PARTIES = 24

# Products per sub-block. Sub-blocks are searched in descending order of vector norm.
RACK_SIZE = 512

# Exceeds the floating-point error that summation order can introduce into a score.
ROUNDING_TOLERANCE = 1e-9

_PAIR_KEYS = ["customer_id", "product_id"]
_TILE_KEYS = ["party", "shelf"]


def recommend(paid_lines: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return each buyer's top unpurchased products, training on lines dated before ``cutoff``."""
    training_lines = paid_lines.filter(F.col("order_date") < cutoff)
    owned = materialize(training_lines.select(*_PAIR_KEYS).dropna().distinct())
    if owned.isEmpty():
        return owned.selectExpr(
            "customer_id", "1 AS suggestion_rank", "product_id", "0D AS score"
        )
    buyers = owned.groupBy("customer_id").agg(F.count("*").alias("products_owned"))
    buyers = materialize(
        running_totals(buyers, [], [F.col("customer_id")], {"number": F.lit(1)})
    )
    ranked_products = _rank_products_by_popularity(owned)
    buyer_vectors, product_vectors = _factorize(owned, buyers, ranked_products)

    candidates = _generate_candidates(owned, buyer_vectors, product_vectors, top_k)
    sort_order = [F.desc("score"), F.asc("position")]
    ranked = top_n_per_group(
        candidates, ["customer_id"], sort_order, top_k, "suggestion_rank"
    )
    return ranked.select("customer_id", "suggestion_rank", "product_id", "score")


def _rank_products_by_popularity(owned: DataFrame) -> DataFrame:
    """Return each product with its buyer count (``buyers``) and popularity rank (``position``)."""
    products = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    sort_order = [F.desc("buyers"), F.asc("product_id")]
    return materialize(running_totals(products, [], sort_order, {"position": F.lit(1)}))


def _factorize(
    owned: DataFrame, buyers: DataFrame, chart: DataFrame
) -> list[DataFrame]:
    """Fit ALS and return the buyers and ranked products (``chart``) with a factor ``vector``."""
    indexed = join_lookup(owned, buyers.hint("merge"), ["customer_id"])
    indexed = join_lookup(indexed, chart.hint("merge"), ["product_id"])
    ratings = materialize(
        indexed.selectExpr("number AS user", "position AS item", "1 AS rating")
    )
    als = ALS(implicitPrefs=True, **ALS_PARAMS)
    model = als.setNumBlocks(2 + owned.count() // PURCHASES_PER_BLOCK).fit(ratings)
    join_specs = [
        (buyers, "number", model.userFactors),
        (chart, "position", model.itemFactors),
    ]
    return [
        materialize(df.hint("merge").join(factors.toDF(key, "vector"), key))
        for df, key, factors in join_specs
    ]


def _generate_candidates(
    owned: DataFrame, buyers: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return a scored superset of each buyer's top ``count`` unpurchased products."""
    buyer_count = buyers.count()
    product_block = F.ceil(_tile_index("position") / WIDENING)
    products = products.withColumns(
        {"shelf": product_block, "popularity": F.col("buyers") / buyer_count}
    )
    buyers = buyers.select(
        "customer_id", "vector", _tile_index("number").alias("party")
    )
    owned_by_block = join_lookup(owned, products.hint("merge"), ["product_id"]).groupBy(
        "customer_id", "shelf"
    )
    owned_positions = materialize(
        owned_by_block.agg(F.collect_list("position").alias("taken"))
    )
    schema = owned.selectExpr(
        *_PAIR_KEYS, "0L AS position", "0D AS score"
    ).schema.toNullable()

    def search_tiles(queries: DataFrame) -> DataFrame:
        tile_buyers = join_lookup(
            queries, owned_positions.hint("merge"), ["customer_id", "shelf"]
        )
        tile_products = join_lookup(
            products, queries.select(*_TILE_KEYS).distinct(), ["shelf"], "inner"
        )
        # Both sides derive from `queries`, so re-alias one to avoid ambiguous column references.
        tiles = tile_buyers.groupBy(*_TILE_KEYS).cogroup(
            tile_products.toDF(*tile_products.columns).groupBy(*_TILE_KEYS)
        )
        return tiles.applyInArrow(
            lambda buyer_block, shelf: _top_k_in_tile(buyer_block, shelf, count), schema
        )

    first_pass = materialize(
        search_tiles(buyers.selectExpr("*", "0L AS shelf", "double(NULL) AS bar"))
    )
    thresholds = first_pass.groupBy("customer_id").agg(
        F.when(F.count("*") == count, F.min("score")).alias("bar")
    )
    num_buyer_blocks = max(LEAST_PARTIES, 1 + buyer_count // (TILE_SIDE * WIDENING))
    regrouped = buyers.withColumn("party", F.col("party") % num_buyer_blocks)
    remaining_queries = _promising_visits(
        join_lookup(regrouped, thresholds, ["customer_id"]), products
    )
    return first_pass.union(search_tiles(remaining_queries))


def _tile_index(number: str) -> Column:
    return F.floor((F.col(number) - 1) / TILE_SIDE)


def _promising_visits(buyers: DataFrame, products: DataFrame) -> DataFrame:
    """Pair each buyer with the later product blocks that could reach their score threshold.

    A null threshold (``bar``) matches all later blocks. The upper bound follows from
    Cauchy-Schwarz: a dot product is at most the product of the two vector norms.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    later_blocks = products.filter(F.col("shelf") > 0).groupBy("shelf")
    block_stats = later_blocks.agg(
        F.max(norm).alias("longest"), F.max("popularity").alias("popularity")
    )
    upper_bound = FIT_WEIGHT * F.col("length") * F.col("longest") + F.col("popularity")
    may_qualify = F.col("bar").isNull() | (
        upper_bound + ROUNDING_TOLERANCE >= F.col("bar")
    )
    queries = buyers.withColumn("length", norm).join(block_stats, may_qualify)
    return queries.select("customer_id", "vector", "bar", *_TILE_KEYS)


def _top_k_in_tile(buyer_block: pa.Table, shelf: pa.Table, count: int) -> pa.Table:
    """Return each buyer's top ``count`` unpurchased products in a tile that meet the threshold."""
    shelf = shelf.take(
        np.argsort(-np.linalg.norm(_to_vector_matrix(shelf), axis=1))
    ).combine_chunks()
    product_matrix = np.column_stack(
        [_to_vector_matrix(shelf), shelf["popularity"].to_numpy()]
    )
    positions = shelf["position"].to_numpy()
    position_order = np.argsort(positions)
    batch_size = max(MAX_SCORES_PER_BATCH // RACK_SIZE, 1)
    results = []
    for start in range(0, len(buyer_block), batch_size):
        buyers = buyer_block.slice(start, batch_size)
        owned_positions = buyers["taken"].combine_chunks()
        ranks = np.searchsorted(
            positions, owned_positions.flatten().to_numpy(), sorter=position_order
        )
        owned = owned_positions.value_parent_indices().to_numpy(), position_order[ranks]
        top_scores, top_indices = _top_k_in_batches(
            buyers, owned, product_matrix, positions, count
        )
        buyer_idx, rank = np.nonzero(top_scores > -np.inf)
        columns = {
            "customer_id": buyers["customer_id"].take(buyer_idx),
            "product_id": shelf["product_id"].take(top_indices[buyer_idx, rank]),
            "position": shelf["position"].take(top_indices[buyer_idx, rank]),
            "score": top_scores[buyer_idx, rank],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _top_k_in_batches(
    buyers: pa.Table,
    owned: tuple[np.ndarray, np.ndarray],
    product_matrix: np.ndarray,
    positions: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each buyer's top ``count`` scores, padded with ``-inf``, and their product indices.

    Rows of ``product_matrix`` hold a product's vector followed by its popularity, sorted by
    descending vector norm. ``owned`` holds the buyer and product indices of existing purchases.
    """
    buyer_matrix = np.column_stack(
        [FIT_WEIGHT * _to_vector_matrix(buyers), np.ones(len(buyers))]
    )
    buyer_norms = np.linalg.norm(buyer_matrix[:, :-1], axis=1)
    thresholds = buyers["bar"].fill_null(-np.inf).to_numpy().copy()
    top_scores = np.full((len(buyers), count), -np.inf)
    top_indices = np.zeros((len(buyers), count), dtype=int)
    owned_order = np.argsort(owned[1])
    owner_idx, owned_product_idx = (indices[owned_order] for indices in owned)
    for start in range(0, len(product_matrix), RACK_SIZE):
        sub_block = product_matrix[start : start + RACK_SIZE]
        upper_bounds = (
            buyer_norms * np.linalg.norm(sub_block[0, :-1]) + sub_block[:, -1].max()
        )
        may_qualify = upper_bounds + ROUNDING_TOLERANCE >= thresholds
        if not may_qualify.any():
            continue
        approx_scores = buyer_matrix[may_qualify] @ sub_block.T
        excluded = np.arange(
            *np.searchsorted(owned_product_idx, [start, start + RACK_SIZE])
        )
        excluded = excluded[may_qualify[owner_idx[excluded]]]
        approx_scores[
            np.cumsum(may_qualify)[owner_idx[excluded]] - 1,
            owned_product_idx[excluded] - start,
        ] = -np.inf
        qualifies = (
            approx_scores.max(axis=1) > thresholds[may_qualify] - ROUNDING_TOLERANCE
        )
        if not qualifies.any():
            continue
        active_idx, approx_scores = (
            np.flatnonzero(may_qualify)[qualifies],
            approx_scores[qualifies],
        )
        kth = max(len(sub_block) - count, 0)
        min_scores = np.maximum(
            np.partition(approx_scores, kth, axis=1)[:, kth], thresholds[active_idx]
        )
        row, column = np.nonzero(
            approx_scores > min_scores[:, None] - ROUNDING_TOLERANCE
        )

        # Matrix multiplication may round equal vectors differently, so rescore with plain sums
        # to break ties deterministically.
        scores = sum(
            x[row] * y[column] for x, y in zip(buyer_matrix[active_idx].T, sub_block.T)
        )
        scores = np.concatenate([scores, top_scores[active_idx].ravel()])
        product_idx = np.concatenate([start + column, top_indices[active_idx].ravel()])
        buyer_idx = np.concatenate([active_idx[row], active_idx.repeat(count)])
        ranked = np.lexsort((positions[product_idx], -scores, buyer_idx))
        best = ranked[
            np.searchsorted(buyer_idx[ranked], active_idx)[:, None] + np.arange(count)
        ]
        top_scores[active_idx], top_indices[active_idx] = (
            scores[best],
            product_idx[best],
        )
        thresholds = np.maximum(thresholds, top_scores[:, -1])
    return top_scores, top_indices


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )
