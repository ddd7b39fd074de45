import math

import numpy as np
import pytest

from orderloom.llm.neighbours import build_index, search
from orderloom.llm.vantage import VantageTree
from tests.llm.corpus import with_clashing_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [math.nan] * 3,
    [1.0, 1.0, -math.inf],
]


def table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(vectors.coalesce(2))


def brute_force_neighbours(points, query_ids, k):
    for query_id in query_ids:
        query = points[query_id]
        neighbours = sorted(
            (math.sqrt(np.square(np.subtract(query, point)).cumsum()[-1]), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id and len(point) == len(query)
        )
        for rank, (distance, vec_id) in enumerate(neighbours[:k], 1):
            yield query_id, rank, vec_id, distance


@pytest.fixture(scope="module")
def points():
    """Return vectors by ID: random, gridded (distance ties), one third duplicates, a few lower-dimensional."""
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(500, 3)), rng.integers(1, 4, (100, 3))]
    ).tolist()
    vectors += [[0.5, 0.25, 0.125]] * 300
    vectors_by_id = dict(zip(rng.permutation(900).tolist(), vectors))
    return vectors_by_id | {1000: [1.0], 1001: [3.0], 1002: [2.0], 1010: [1.0, 2.0]}


@pytest.fixture(scope="module")
def vectors(spark, points):
    invalid_rows = [(2000 + 10 * n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    return table(
        spark, [*points.items(), (0, points[0]), (None, points[0]), *invalid_rows]
    )


@pytest.fixture(scope="module")
def index(vectors):
    return build_index(vectors, shard_rows=100, leaf_rows=8)


def test_unrelaxed_search_is_exact_and_breaks_ties_by_smaller_id(
    index, vectors, points
):
    neighbours_df = search(index, vectors.filter("vec_id % 10 = 0"), k=10, relax=1)
    expected = brute_force_neighbours(
        points, sorted(vec_id for vec_id in points if vec_id % 10 == 0), 10
    )
    assert sorted(map(tuple, neighbours_df.collect())) == list(expected)


def test_relaxed_search_stays_within_approximation_factor(index, vectors, points):
    actual = sorted(
        search(index, vectors.filter("vec_id % 10 = 0"), k=10, relax=2).collect()
    )
    expected = list(
        brute_force_neighbours(
            points, sorted(vec_id for vec_id in points if vec_id % 10 == 0), 10
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        exact[3] <= row.distance <= 2 * exact[3] for row, exact in zip(actual, expected)
    )
    hits = {(row.query_id, row.vec_id) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    assert len(hits) >= 0.9 * len(expected)


def test_each_vector_is_indexed_once_and_duplicates_do_not_skew_shards(index, points):
    ids_per_shard = [row.ids for row in index.shards.select("ids").collect()]
    assert sorted(vec_id for ids in ids_per_shard for vec_id in ids) == sorted(points)
    assert max(map(len, ids_per_shard)) < 140


def test_larger_relaxation_factor_visits_fewer_leaves():
    random_points = np.random.default_rng(1).normal(size=(4096, 4))
    tree, leaves = VantageTree.fit(random_points, 256)
    visit_counts = [
        sum(
            len(rows)
            for _, rows in tree.leaves_in_reach(
                random_points[:50], np.full(50, 0.5), relax
            )
        )
        for relax in (1, 2, 4)
    ]
    assert (
        50 * len(leaves) / 3 > visit_counts[0] > visit_counts[1] > visit_counts[2] >= 50
    )


def test_empty_index_returns_no_neighbours(spark, vectors):
    assert search(build_index(table(spark, [])), vectors).collect() == []
