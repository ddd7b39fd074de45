"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

A small routing tree, fitted on a sample, partitions the space into cells. Each cell's vectors are
split into shards of bounded size, and each shard is indexed by its own tree. A query first probes
one shard of its assigned cell, then only the shards of cells that could contain a closer vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import arrays
from orderloom.llm.columns import salt_groups
from orderloom.llm.vantage import TopKNeighbours, VantageTree
from orderloom.operators.joins import join_lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.sources.scratch import materialize

SHARD_KEY_COLUMNS = ["dimensions", "cell", "shard"]
SAMPLES_PER_CELL = 32
QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class VectorIndex:
    """Routing trees keyed by vector dimension, and a DataFrame with one row per shard."""

    routers: Mapping[int, VantageTree]
    shards: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 8192,
    leaf_rows: int = 64,
    sample_rows: int = 65_536,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors, fitting the routing trees on a sample of at most ``sample_rows``.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate ids keep the lexicographically largest vector. Vectors are compared
    only with others of the same dimension. Other columns are ignored. Empty input produces an empty
    index.
    """
    points = _select_valid_vectors(vectors, id_column, vector_column)
    routers = _fit_routers(points, shard_rows, sample_rows)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        matrix = _to_matrix(shard["vector"].combine_chunks())
        tree, rows_by_leaf = VantageTree.fit(matrix, -(-len(matrix) // leaf_rows))
        leaf_ids = np.empty(len(matrix), np.int32)
        for leaf, rows in enumerate(rows_by_leaf):
            leaf_ids[rows] = leaf
        fields = {
            "ids": shard["id"].to_numpy(),
            "leaves": leaf_ids,
            "points": matrix.ravel(),
        }
        fields |= {"centres": tree.centres.ravel(), "radii": tree.radii}
        list_columns = {
            name: arrays.to_list_array(values, [0, len(values)])
            for name, values in fields.items()
        }
        return pa.table(
            {name: shard[name][:1] for name in SHARD_KEY_COLUMNS} | list_columns
        )

    routed_points = points.withColumn("cell", _assign_cell(routers))
    shards = (
        salt_groups(routed_points, ["dimensions", "cell"], "id", F.lit(1 / shard_rows))
        .withColumnRenamed("part", "shard")
        .groupBy(*SHARD_KEY_COLUMNS)
        .applyInArrow(
            build_shard_index,
            "dimensions int, cell long, shard long, ids array<long>, leaves array<int>,"
            " points array<double>, centres array<double>, radii array<double>",
        )
    )
    return VectorIndex(routers, materialize(shards))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    relax: float = 1.0,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    The search is exact when ``relax`` is 1. Larger values prune more, but each result is at most
    ``relax`` times as far as the true neighbour of the same rank. Distances are always exact.

    Ties are broken by ascending id, and the vector with the query's own id is excluded. Queries
    that fail the validation described in :func:`build_index` or have no candidates return no rows.
    """
    if k < 1 or relax < 1:
        raise ValueError("k and relax must be at least 1")
    shard_counts = index.shards.groupBy("dimensions", "cell").agg(
        (F.max("shard") + 1).alias("shards")
    )
    valid_queries = _select_valid_vectors(queries, id_column, vector_column)
    valid_queries = materialize(
        join_lookup(
            valid_queries.withColumn("cell", _assign_cell(index.routers)),
            shard_counts,
            ["dimensions", "cell"],
        )
        .withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
        .drop("shards")
    )
    initial_results = materialize(
        _probe_shards(index, valid_queries.withColumn("reach", F.lit(np.inf)), k, relax)
    )

    search_radius = F.when(F.count("*") == k, F.max("distance"))
    search_radii = initial_results.groupBy(F.col("query_id").alias("id")).agg(
        search_radius.alias("reach")
    )
    remaining_probes = (
        join_lookup(valid_queries, search_radii, ["id"])
        .fillna(np.inf, "reach")
        .withColumnsRenamed({"cell": "home_cell", "shard": "home_shard"})
        .withColumn("cell", F.explode(_find_cells_in_radius(index.routers, relax)))
    )
    remaining_probes = (
        join_lookup(remaining_probes, shard_counts, ["dimensions", "cell"], "inner")
        .withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
        .filter("cell != home_cell OR shard != home_shard")
    )
    candidates = initial_results.union(_probe_shards(index, remaining_probes, k, relax))
    nearest = top_n_per_group(
        candidates, ["query_id"], [F.col("distance"), F.col("vec_id")], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "distance")


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < np.inf)
    return (
        rows.filter(is_finite & F.exists(vector, lambda value: value != 0))
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
        .filter("id IS NOT NULL")
        .withColumn("dimensions", F.size("vector"))
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _group_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions).tolist():
        rows = np.flatnonzero(dimensions == dimension)
        yield dimension, rows, _to_matrix(vectors.take(rows))


def _fit_routers(
    points: DataFrame, shard_rows: int, sample_rows: int
) -> dict[int, VantageTree]:
    row_count = points.count()
    sample_size = min(sample_rows, SAMPLES_PER_CELL * (row_count // shard_rows + 1))
    sampled_points = points.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(row_count + 1)) < sample_size
    )
    sample = (
        sampled_points.orderBy("id")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return {
        dimension: VantageTree.fit(
            matrix, max(1, round(len(matrix) / SAMPLES_PER_CELL))
        )[0]
        for dimension, _, matrix in _group_by_dimension(sample)
    }


def _assign_cell(routers: Mapping[int, VantageTree]) -> Column:
    """Assign each vector to a cell, defaulting to cell 0 for dimensions absent from the sample."""

    def route_vectors(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        for dimension, rows, matrix in _group_by_dimension(vectors):
            if dimension in routers:
                cells[rows] = routers[dimension].home_leaves(matrix)
        return pa.array(cells)

    return F.arrow_udf(route_vectors, "long")("vector")


def _find_cells_in_radius(routers: Mapping[int, VantageTree], relax: float) -> Column:
    def find_cells(vectors: pa.Array, search_radii: pa.Array) -> pa.Array:
        cells = [[] for _ in range(len(vectors))]
        for dimension, rows, matrix in _group_by_dimension(vectors):
            router = routers.get(dimension) or VantageTree.fit(matrix, 1)[0]
            for cell, query_indices in router.leaves_in_reach(
                matrix, search_radii.to_numpy()[rows], relax
            ):
                for row in rows[query_indices].tolist():
                    cells[row].append(cell)
        return pa.array(cells, pa.list_(pa.int64()))

    return F.arrow_udf(find_cells, "array<long>")("vector", "reach")


def _probe_shards(
    index: VectorIndex, probes: DataFrame, k: int, relax: float
) -> DataFrame:
    """Return the neighbours for each (query, shard) pair, batching queries in bounded blocks."""

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _search_shard(
                    {name: batch[name][row].values for name in columns}, k, relax
                )

    columns = ["visitors", "ids", "leaves", "points", "centres", "radii"]
    query_blocks = (
        salt_groups(probes, SHARD_KEY_COLUMNS, "id", F.lit(1 / QUERIES_PER_BLOCK))
        .groupBy(*SHARD_KEY_COLUMNS, "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "reach", "vector"))).alias(
                "visitors"
            )
        )
    )
    return (
        join_lookup(query_blocks, index.shards, SHARD_KEY_COLUMNS, "inner")
        .select(*columns)
        .mapInArrow(probe_batches, "query_id long, vec_id long, distance double")
    )


def _search_shard(
    shard: Mapping[str, pa.Array], k: int, relax: float
) -> pa.RecordBatch:
    query_ids, search_radii, vectors = shard["visitors"].flatten()
    queries = _to_matrix(vectors)
    points, centres = (
        shard[name].to_numpy().reshape(-1, queries.shape[1])
        for name in ("points", "centres")
    )
    self_match_rows = pc.index_in(query_ids, shard["ids"]).fill_null(-1).to_numpy()
    nearest = TopKNeighbours(queries, self_match_rows, search_radii.to_numpy(), k)
    tree = VantageTree(centres, shard["radii"].to_numpy())
    nearest.search(tree, shard["leaves"].to_numpy(), points, relax)

    is_found = nearest.rows >= 0
    return pa.record_batch(
        {
            "query_id": query_ids.take(np.nonzero(is_found)[0]),
            "vec_id": shard["ids"].take(nearest.rows[is_found]),
            "distance": nearest.distances[is_found],
        }
    )
