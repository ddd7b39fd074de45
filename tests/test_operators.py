"""Tests comparing the generic operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from orderloom.operators import assertions as must
from orderloom.operators.aggregates import argmax_where
from orderloom.operators.components import connected_components
from orderloom.operators.itemsets import frequent_itemsets
from orderloom.operators.joins import join_lookup, join_point_in_time
from orderloom.operators.ranking import rank_within_group, running_totals
from orderloom.operators.timeline import with_next, with_previous
from orderloom.streaming.activity import merge_sessions
from tests.builders import at, make_dataframe
from tests.compare import ordered, rows

START = at("2024-01-01")


def minutes_after_start(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def test_join_lookup_matches_null_keys_only_when_enabled(spark):
    lines_df = make_dataframe(spark, "id string", [("a",), ("a",), ("",), (None,)])
    lookup_df = make_dataframe(spark, "id string, found int", [("a", 1), (None, 2)])
    assert rows(join_lookup(lines_df, lookup_df, ["id"])) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    assert rows(
        join_lookup(lines_df, lookup_df, ["id"], "left_anti", match_nulls=True)
    ) == [("",)]


@pytest.mark.parametrize("slots", [1, 7, 1000])
def test_point_in_time_join_matches_rows_to_validity_periods(spread_out, slots):
    boundaries = {
        "open ends": [None, 0, 5, 60, 61, 400, None],
        "closed": [30, 120, 180],
    }
    periods = [
        (key, *pair) for key, times in boundaries.items() for pair in pairwise(times)
    ]
    probes = [
        (key, t)
        for key in (*boundaries, None)
        for t in (None, -9999, 9999, *range(-5, 500, 5))
    ]

    def find_period_index(key, time):
        for index, (period_key, start, end) in enumerate(periods):
            if period_key == key and time is not None:
                if (start is None or start <= time) and (end is None or time < end):
                    return index
        return None

    joined_df = join_point_in_time(
        make_dataframe(
            spread_out,
            "key string, at timestamp_ntz",
            [(k, minutes_after_start(t)) for k, t in probes],
        ),
        make_dataframe(
            spread_out,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, number int",
            [
                (key, minutes_after_start(a), minutes_after_start(b), index)
                for index, (key, a, b) in enumerate(periods)
            ],
        ),
        ["key"],
        "at",
        slots,
    )
    expected = [
        (key, minutes_after_start(time), find_period_index(key, time))
        for key, time in probes
    ]
    assert rows(joined_df, "key", "at", "number") == ordered(expected)


def test_argmax_where_includes_nulls_and_breaks_ties_by_name(spark):
    scores_df = make_dataframe(
        spark,
        "contest string, item string, score int",
        [
            *[("tie", name, 2) for name in (None, "b", "a")],
            *[("unnamed", None, 3), ("unnamed", "a", 2)],
            *[("unmeasured", "z", None), ("unmeasured", "a", 9)],
        ],
    )
    assert rows(
        scores_df.groupBy("contest").agg(argmax_where("item", "score", F.lit(True)))
    ) == [
        ("tie", "a"),
        ("unmeasured", "z"),
        ("unnamed", None),
    ]


def test_ties_share_rank_across_partitions(spread_out):
    rng = random.Random(1)
    groups = rng.choices(["a", "a", "b", None], k=600)
    scores = [
        (group, rng.choice([0, 0, None, rng.randrange(-20, 99)])) for group in groups
    ]

    def compute_rank(group, score):
        group_scores = [other for other_group, other in scores if other_group == group]
        return (
            1
            if score is None
            else 1 + sum(other is None or other > score for other in group_scores)
        )

    ranked_df = rank_within_group(
        make_dataframe(spread_out, "g string, score int", scores),
        ["g"],
        "score",
        "rank",
    )
    assert rows(ranked_df) == ordered((*row, compute_rank(*row)) for row in scores)


def test_running_totals_accumulate_across_partitions(spread_out):
    totals_df = running_totals(
        spread_out.range(500), [], [F.desc("id")], {"total": F.col("id")}
    )
    descending_ids = range(499, -1, -1)
    assert rows(totals_df) == ordered(zip(descending_ids, accumulate(descending_ids)))


def test_finds_previous_and_next_non_null_values_across_time_buckets(spread_out):
    rng = random.Random(2)
    readings = [
        (key, minutes_after_start(time), rng.choice([None, None, None, time]))
        for key in ("a", "b", None)
        for time in rng.sample(range(2000), 80)
    ]

    def find_adjacent_values(key, time):
        non_null_readings = [
            (t, value) for k, t, value in readings if k == key and value is not None
        ]
        previous_value = max(
            (value for t, value in non_null_readings if t < time), default=None
        )
        return previous_value, min(
            (value for t, value in non_null_readings if t > time), default=None
        )

    readings_df = make_dataframe(
        spread_out, "key string, at timestamp_ntz, value int", readings
    )
    readings_df = with_previous(readings_df, ["key"], "at", F.col("value"), "before")
    readings_df = with_next(readings_df, ["key"], "at", F.col("value"), "after")
    assert rows(readings_df) == ordered(
        (*row, *find_adjacent_values(*row[:2])) for row in readings
    )


def test_merge_sessions_uses_inclusive_gap_threshold(spread_out):
    rng = random.Random(3)
    starts = sorted(rng.choices(range(0, 9000, 10), k=200))
    intervals = [(start, start + rng.choice([0, 0, 0, 20, 200])) for start in starts]
    sessions = []
    for start, end in intervals:
        if sessions and start <= sessions[-1][1] + 30:
            session_start, session_end, count = sessions.pop()
            sessions.append((session_start, max(session_end, end), count + 1))
        else:
            sessions.append((start, end, 1))

    merged_df = merge_sessions(
        make_dataframe(
            spread_out,
            "customer_id string, started_at timestamp_ntz, ended_at timestamp_ntz, event_count int",
            [
                ("c", minutes_after_start(start), minutes_after_start(end), 1)
                for start, end in intervals
            ],
        ),
        timedelta(minutes=30),
    )
    assert rows(merged_df) == [
        ("c", minutes_after_start(a), minutes_after_start(b), count)
        for a, b, count in sessions
    ]


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 1000)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[300:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(300)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows(
        connected_components(make_dataframe(spark, "a int, b int", edges))
    ) == ordered(expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(1, 4), (3, 2), (5, 32)])
def test_itemset_counts_are_exact_across_support_thresholds_and_tile_sizes(
    spark, min_baskets, tile_size
):
    rng = random.Random(5)
    sizes = [14, 14, 13, 12, 12, 9, *rng.choices(range(1, 6), k=30)]
    baskets = [sorted(rng.sample(range(16), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    basket_items_df = make_dataframe(spark, "basket int, item int", basket_items)
    levels = frequent_itemsets(
        basket_items_df, min_baskets, max_size=4, tile_size=tile_size
    )
    for size, itemsets_df in zip(range(1, 5), levels, strict=True):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = [
            (*items, count) for items, count in counts.items() if count >= min_baskets
        ]
        assert rows(itemsets_df) == ordered(expected)


def test_counts_baskets_containing_all_items_without_pair_explosion(spark):
    items_df = spark.range(200_000).withColumnRenamed("id", "item")
    basket_ids = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2))
    _, pairs_df = frequent_itemsets(
        items_df.withColumn("basket", F.explode(basket_ids)), 3, max_size=2
    )
    assert rows(pairs_df.groupBy("baskets").count()) == [(3, 100_000)]


def test_validation_rules_allow_nulls_and_use_inclusive_bounds(spark):
    input_df = make_dataframe(
        spark, "id string, n int", [("a", 0), ("a", 10), ("b", 11), (None, None)] * 2
    )
    rules = [
        must.unique("unique", "id"),
        must.not_null("not_null", "id"),
        must.accepted("accepted", "id", ["a", "b"]),
        must.matches("matches", "id", "b|c"),
        must.between("between", "n", 0, 10),
        must.exists_in(
            "exists",
            "id",
            make_dataframe(spark, "id string", [("a",), ("a",), (None,)]),
        ),
        must.row_count_between("row_count", low=8),
        must.mean_between("mean", "n", high=6),
    ]
    assert rows(must.count_failures(input_df, rules)) == [
        ("accepted", 0, "pass"),
        ("between", 2, "fail"),
        ("exists", 2, "fail"),
        ("matches", 4, "fail"),
        ("mean", 1, "fail"),
        ("not_null", 2, "fail"),
        ("row_count", 0, "pass"),
        ("unique", 2, "fail"),
    ]
    assert rows(
        must.count_failures(input_df.limit(0), rules).filter("failures > 0"), "rule"
    ) == [("row_count",)]
    assert set(rows(must.find_violations(input_df, rules), "rule", "id")) == {
        ("between", "b"),
        ("exists", "b"),
        ("matches", "a"),
        ("not_null", None),
    }
