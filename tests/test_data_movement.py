"""Tests for shuffles, broadcasts and writes in loads and merges. All orders and products are synthetic."""

import re
from contextlib import contextmanager
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from orderloom.marts.facts import with_product_attributes
from orderloom.marts.jobs import order_facts_with_margin
from orderloom.operators import sieve
from orderloom.operators.assertions import count_failures, exists_in
from orderloom.operators.latest import (
    latest_per_key_from_storage,
    latest_per_key,
    duplicate_key_hashes,
)
from orderloom.operators.merge import compact, upsert
from orderloom.plans import jobs
from orderloom.plans.incremental import facts_table, restate_period
from orderloom.quality.jobs import incremental_drift
from orderloom.sources import scratch, tables
from orderloom.sources.inputs import Inputs
from orderloom.staging import orders as staging
from orderloom.staging.orders import placed_lines, placed_lines_from_storage
from orderloom.staging.products import product_master
from orderloom.streaming import jobs as streams
from tests.builders import (
    at,
    make_event,
    make_dataframe,
    make_product,
    raw_orders,
    text_row,
    write_inputs,
)
from tests.compare import assert_same_rows, run_reference_query, rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the path and physical plan of every Parquet write within the context."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def capture_plan_and_write(writer, path, **options):
        writes.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield writes


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    days = ("2024-12-01", "2025-03-02", "2025-05-01")
    orders = [
        make_event(event_id, day, placed_at=day)
        for day in days
        for event_id in (day, "redelivered")
    ]
    products = [
        make_product(loaded=day, qty_on_hand=qty) for qty, day in enumerate(days)
    ]
    return write_inputs(tmp_path_factory.mktemp("shop"), orders, products)


def test_large_upsert_stores_only_keys_that_replace_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 5)
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    table, expected = warehouse.table("notes"), {}
    for batch_id, keys in enumerate([range(200), range(190, 300), range(295, 400)]):
        batch = dict.fromkeys([*keys, None], batch_id)
        upsert(
            table, make_dataframe(spark, "key long, note long", batch.items()), ["key"]
        )
        expected |= batch
    assert table.version().key_count == 11 + 6
    assert re.search("SortMergeJoin.*LeftAnti", get_executed_plan(table.read()))
    assert_same_rows(rows(table.read()), list(expected.items()))
    compact(table, max_folders=9)
    assert_same_rows(rows(table.read()), list(expected.items()))


def test_fact_join_and_referential_check_do_not_broadcast_product_table(
    spark, shop, warehouse
):
    products_df = warehouse.publish(
        "products", product_master(Inputs(spark, shop).raw_products)
    )
    lines_df = make_dataframe(
        spark, "product_id string", [("p1",), ("gone",), ("gone",), (None,)]
    )
    failures_df = count_failures(
        lines_df, [exists_in("known", "product_id", products_df)]
    )
    assert "Broadcast" not in get_executed_plan(
        with_product_attributes(lines_df, products_df)
    ) + get_executed_plan(failures_df)
    assert rows(failures_df) == [("known", 2, "fail")]


@pytest.fixture(scope="module")
def purged(spark, shop, tmp_path_factory):
    """Run a build and a purge, returning the output directory and the writes captured from both."""
    output_dir = tmp_path_factory.mktemp("purged")
    with written_plans() as writes:
        jobs.purge_personal_data(spark, shop, str(output_dir), cutoff=at("2026-01-01"))
    return output_dir, writes


def get_write_plans(table, writes):
    return [plan for path, plan in writes if f"/{table}/data/" in path]


@pytest.mark.parametrize("table", ["order_lines", "order_facts"])
def test_purge_rewrites_lines_and_facts_without_shuffle(purged, table):
    _, rewrite_plan = get_write_plans(table, purged[1])
    assert "hashpartitioning" not in rewrite_plan


def test_deduplication_ranks_only_candidate_duplicates(spark, monkeypatch):
    versions = [(key, at("2024-01-01"), "a") for key in [*range(300), 1, None, None]]
    versions += [
        (2, at("2024-01-01"), "b"),
        (3, at("2024-01-02"), ""),
        (4, at("2023-01-01"), "z"),
    ]
    versions_df = make_dataframe(
        spark, "key long, _loaded_at timestamp_ntz, data string", versions
    )
    _, candidates_df = sieve.split_by_key_hashes(
        versions_df, duplicate_key_hashes(versions_df, ["key"]), ["key"]
    )
    assert candidates_df.count() == 10
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    assert rows(latest_per_key_from_storage(versions_df, ["key"])) == rows(
        latest_per_key(versions_df, ["key"])
    )


def ranks_only_conflicting_events(plans):
    ranking_plans = [plan for plan in plans if "WindowGroupLimit [event_id" in plan]
    return bool(ranking_plans) and all("bit_or" in plan for plan in ranking_plans)


def test_build_does_not_shuffle_unique_events(purged):
    assert ranks_only_conflicting_events(get_write_plans("order_lines", purged[1]))


def get_compression_codecs(folder):
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_published_tables_use_zstd_compression(purged):
    assert get_compression_codecs(purged[0]) == {"ZSTD"}


def test_stream_does_not_sort_unique_events(spark, shop):
    with written_plans() as writes:
        lines_df = streams.stream_order_lines(spark, shop)
    assert ranks_only_conflicting_events(plan for _, plan in writes)
    assert_same_rows(
        rows(lines_df), run_reference_query(shop, "order_lines").fetchall()
    )


@pytest.mark.parametrize(
    ("first_day", "kept"), [("2025-03-01", []), ("2025-03-10", ["merged"])]
)
def test_restatement_anti_joins_replaced_keys_only_for_months_with_retained_rows(
    spark, warehouse, first_day, kept
):
    def make_facts(*lines):
        fact_rows = [(key, at(day).date(), note) for key, day, note in lines]
        return make_dataframe(
            spark, "key long, order_date date, note string", fact_rows
        )

    table = facts_table(warehouse)
    table.overwrite(
        make_facts((1, "2025-03-02", "replaced"), (2, "2025-03-20", "outdated"))
    )
    upsert(
        table,
        make_facts((1, "2025-03-03", "merged"), (3, "2025-04-01", "later")),
        ["key"],
    )
    rebuilt_df = make_facts((3, "2025-03-21", "restated"))
    with written_plans() as writes:
        restate_period(table, rebuilt_df, at(first_day).date(), at("2025-03-31").date())
    [plan] = get_write_plans("order_facts", writes)
    assert ("LeftAnti" in plan) == bool(kept)
    assert rows(table.read(), "note") == sorted(zip(["later", "restated", *kept]))


def test_drift_report_does_not_materialize_or_rank_all_order_payloads(spark, shop):
    with mock.patch.object(scratch, "_store", wraps=scratch._store) as store_spy:
        drift_df = incremental_drift(spark, shop)
    stored_column_sets = [
        set(call.args[0].columns) for call in store_spy.call_args_list
    ]
    assert stored_column_sets and not any(
        {"data", "event_id"} <= columns for columns in stored_column_sets
    )
    assert ranks_only_conflicting_events([get_executed_plan(drift_df)])


@pytest.mark.parametrize("words", [1, sieve.BITMAP_WORDS])
def test_placed_lines_from_storage_deduplicates_like_placed_lines(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    next_day = "2024-03-02"
    raw_df = raw_orders(
        spark,
        *(make_event(f"sole{i}") for i in range(40)),
        *(
            make_event("copied"),
            make_event("copied"),
            make_event(None),
            make_event(None, next_day),
        ),
        *(
            make_event("tied", name="al"),
            make_event(" tied ", name="bo"),
            make_event(7),
            make_event("7", next_day),
        ),
        *(make_event("placed", event_type="page_view"), make_event("placed", next_day)),
        *(
            make_event("withdrawn"),
            make_event("withdrawn", next_day, event_type="page_view"),
        ),
        *(make_event("trial"), make_event("trial", next_day, is_test_event=True)),
        *(
            make_event("viewed", day, event_type="page_view")
            for day in ("2024-03-01", next_day)
        ),
        # Deliberately malformed payloads, which must not supersede any valid event.
        *(text_row(make_event("sole0")[0][:-1], next_day), text_row(None, next_day)),
    )
    columns = ["_loaded_at", "event_id", "customer_name", "net_amount"]
    actual = rows(placed_lines_from_storage(raw_df, columns))
    assert len(actual) == 40 + 5
    assert_same_rows(actual, rows(placed_lines(raw_df, columns)))


def test_fact_rebuild_fully_parses_only_candidate_placed_orders(spark, tmp_path):
    escaped_payload = make_event("escaped")[0].replace("order_placed", r"order_Placed")
    events = [
        make_event("plain"),
        make_event("padded", event_type=" Order_PLACED "),
        text_row(escaped_payload),
    ]
    events += [
        make_event("view", event_type="page_view"),
        make_event("order_placed", event_type="page_view"),
    ]
    with mock.patch.object(
        staging, "read_real_events", wraps=staging.read_real_events
    ) as read_spy:
        facts_df = order_facts_with_margin(spark, write_inputs(tmp_path, events))
    assert rows(facts_df, "event_id") == [("escaped",), ("padded",), ("plain",)]
    candidates_df = read_spy.call_args.args[0]
    assert candidates_df.count() == 4
    assert ranks_only_conflicting_events([get_executed_plan(candidates_df)])
