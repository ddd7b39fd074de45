from collections import Counter
from itertools import count

import pytest

from orderloom.llm import mixing
from orderloom.sources.scratch import materialize
from tests.llm.corpus import with_clashing_columns


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return with_clashing_columns(docs.coalesce(2))


# Word counts per source, in code point order (null last): 100, 1000, 0, 300 and 600.
ROWS = [
    *((n, "Z", "w " * 10) for n in range(8)),
    (8, "Z", "w " * 10),
    (8, "Z", "w " * 10),
    *((100 + n, "a", "w\n" * 25) for n in range(40)),
    (200, "b", None),
    (201, "b", ""),
    (None, "é", "w " * 300),
    *((300 + n, None, "w " * 20) for n in range(30)),
]
TARGETS = {"Z": 200, "a": 1100, "b": 0, "é": 600, None: 1100}


@pytest.fixture(scope="module")
def sizes(spread_out):
    return mixing.compute_document_sizes(table(spread_out, ROWS))


@pytest.fixture(scope="module")
def targets(sizes):
    return mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, [3, 1, 2]), 1.5, 2
    )


@pytest.fixture(scope="module")
def plan(sizes, targets):
    return materialize(mixing.plan_mix(sizes, targets, block_size=16))


def test_excess_budget_of_capped_sources_is_redistributed(targets):
    assert {row.source: row.target for row in targets.collect()} == pytest.approx(
        TARGETS
    )


def test_targets_are_capped_when_budget_exceeds_total_capacity(spread_out, sizes):
    weights_df = spread_out.createDataFrame(
        [("a", 1), (None, 5), ("Z", 0)], ["source", "weight"]
    )
    targets = {
        row.source: row.target
        for row in mixing.compute_source_targets(sizes, weights_df, 9).collect()
    }
    assert targets == {"Z": 0, "a": 2000, "b": 0, "é": 0, None: 1200}


def test_schedule_follows_weighted_van_der_corput_sequence(spread_out):
    block_counts = {"a": 700, "b": 1, "c": 1399, None: 200}
    block_sources = [
        source for source, n_blocks in block_counts.items() for _ in range(n_blocks)
    ]
    scheduled_sources = [
        block_sources[index]
        for n in range(4096)
        if (index := int(f"{n:012b}"[::-1], 2)) < 2300
    ]
    rank_counters = {source: count() for source in block_counts}
    expected = [
        (slot, source, next(rank_counters[source]))
        for slot, source in enumerate(scheduled_sources)
    ]

    sources_df = spread_out.createDataFrame(
        block_counts.items(), "source string, blocks long"
    )
    assert sorted(map(tuple, mixing.schedule_blocks(sources_df).collect())) == expected
    assert all(
        abs(rank - slot * block_counts[source] / 2300) < 4
        for slot, source, rank in expected
    )


def test_blocks_are_contiguous_and_full_except_last_per_source(plan):
    words_by_slot = Counter()
    for segment in sorted(plan.collect()):
        assert segment.offset == words_by_slot[segment.slot]
        assert 0 <= segment.first < segment.first + segment.length <= segment.size
        words_by_slot[segment.slot] += segment.length
    assert sorted(words_by_slot) == list(range(len(words_by_slot)))
    assert sorted(size for size in words_by_slot.values() if size != 16) == [
        8,
        8,
        12,
        12,
    ]


def test_each_source_meets_target_and_repeats_only_after_full_epoch(
    sizes, targets, plan
):
    words_by_source = Counter()
    for row in mixing.compute_document_usage(sizes, targets, plan).collect():
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == TARGETS


def test_plan_is_independent_of_partitioning(sizes, targets, plan):
    repartitioned_plan = mixing.plan_mix(sizes.repartition(3), targets, block_size=16)
    assert sorted(repartitioned_plan.collect()) == sorted(plan.collect())


def test_materialize_mix_returns_whole_documents_in_plan_order(spread_out, plan):
    docs = table(spread_out, ROWS)
    mixed_df = mixing.materialize_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    planned_doc_ids = [
        segment.doc_id for segment in sorted(plan.collect()) if segment.first == 0
    ]
    expected = [
        doc_id for doc_id in planned_doc_ids for _ in range(2 if doc_id == 8 else 1)
    ]
    assert [row.doc_id for row in mixed_df.collect()] == expected


def test_empty_input_returns_empty_plan(spark):
    sizes = mixing.compute_document_sizes(table(spark, []))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, [1])
    )
    assert mixing.plan_mix(sizes, targets).collect() == []
