"""Tests for incremental merges and SCD Type 2 history tables across multiple runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.history import customers, prices
from orderloom.marts.facts import FACT_LAYOUT
from orderloom.operators import merge
from orderloom.operators.marks import high_water_mark
from orderloom.operators.merge import compact, upsert
from orderloom.plans.incremental import upsert_facts, advance_lines, restate_period
from orderloom.plans.jobs import incremental_order_facts
from orderloom.plans.scheduled import advance
from orderloom.sources.inputs import Inputs
from orderloom.staging.orders import LINE_LAYOUT
from tests.builders import (
    at,
    make_event,
    make_dataframe,
    item,
    make_product,
    raw_orders,
    raw_products,
    write_inputs,
)
from tests.compare import rows, values
from tests.faults import SimulatedCrash, crash_before_publishing


@pytest.fixture
def lines(warehouse):
    return warehouse.table("lines", LINE_LAYOUT)


@pytest.fixture
def facts(warehouse):
    return warehouse.table("facts", FACT_LAYOUT)


def make_fact_rows(spark, note, **days):
    """Build a fact DataFrame from order line keys mapped to 2024 dates (MM-DD) or None."""
    fact_rows = [
        (key, day and date.fromisoformat(f"2024-{day}"), note)
        for key, day in days.items()
    ]
    return make_dataframe(
        spark, "order_line_key string, order_date date, note string", fact_rows
    )


def test_redelivered_event_replaces_all_existing_lines(spark, lines):
    first_batch = [
        make_event("shrinks", items=[item("a"), item("b")]),
        make_event("withdrawn"),
        make_event(None),
    ]
    second_batch = [
        make_event("tied with the mark"),
        make_event("shrinks", "2024-04-01", items=[item("a")]),
        make_event("withdrawn", "2024-04-01", is_test_event=True),
        make_event(None, "2024-04-01", items=[item("p2")]),
    ]
    for events in (
        [],
        first_batch,
        first_batch + second_batch,
        first_batch + second_batch,
    ):
        advance_lines(lines, raw_orders(spark, *events))
    assert rows(lines.read(), "event_id", "product_id") == [
        (None, "p1"),
        (None, "p2"),
        ("shrinks", "a"),
    ]


def test_merge_writes_only_batch_and_compaction_rewrites_only_partitions_with_deletes(
    spark, lines
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
        )

    table_dir = Path(lines.location.path)
    first_batch = [
        make_event(f"{month}-{n}", f"2024-0{month}-05")
        for month in (1, 2)
        for n in range(200)
    ]
    advance_lines(lines, raw_orders(spark, *first_batch))
    january_files = lines.read(["2024-01"]).inputFiles()
    second_batch = [
        make_event("2-7", "2024-03-05", channel="shop"),
        make_event("new", "2024-03-05"),
    ]
    advance_lines(lines, raw_orders(spark, *first_batch, *second_batch))
    merged_rows = rows(lines.read())
    assert len(merged_rows) == 401
    assert count_rows_on_disk() == 400 + 2 * len(second_batch)

    compact(lines)
    assert rows(lines.read()) == merged_rows
    assert count_rows_on_disk() == 400 + 2 * len(second_batch) + 199
    assert lines.read(["2024-01"]).inputFiles() == january_files


def test_deleted_key_can_be_reinserted_and_pending_merges_are_bounded(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_PENDING_MERGES", 2)
    facts.overwrite(make_fact_rows(spark, "old", a="03-01", b="01-01"))
    reinserted_df = make_fact_rows(spark, "new", a="02-01")
    merge.replace_keys(
        facts, reinserted_df.select("order_line_key"), reinserted_df.limit(0)
    )
    assert high_water_mark(facts) == date(2024, 1, 1)
    facts.write(reinserted_df)
    for note in ("first", "second"):
        upsert(facts, make_fact_rows(spark, note, b="01-02"), ["order_line_key"])
    assert rows(facts.read(), "order_line_key", "note") == [
        ("a", "new"),
        ("b", "second"),
    ]
    assert len(facts.version().key_folders) == 1


def test_lookback_before_min_date_does_not_overflow(spark, facts):
    for key in "ab":
        batch_df = make_dataframe(
            spark, "order_line_key string, order_date date", [(key, date(1, 1, 2))]
        )
        upsert_facts(facts, batch_df, lookback_days=14)
    assert values(facts.read(), "order_line_key") == ["a", "b"]


@pytest.mark.parametrize(
    ("lookback_days", "taken"),
    [(0, ["moved", "newer"]), (1, ["moved", "newer", "same_day"])],
)
def test_upserts_facts_after_high_water_mark_minus_lookback(
    spark, facts, lookback_days, taken
):
    upsert_facts(
        facts, make_fact_rows(spark, "old", kept="02-10", moved="01-01", undated=None)
    )
    incoming_dates = {
        "late": "02-09",
        "same_day": "02-10",
        "newer": "02-11",
        "moved": "03-01",
    }
    upsert_facts(
        facts,
        make_fact_rows(spark, "new", undated=None, **incoming_dates),
        lookback_days,
    )
    assert rows(facts.read(), "note", "order_line_key") == [
        *(("new", key) for key in taken),
        ("old", "kept"),
        ("old", "undated"),
    ]


def test_upserts_all_dated_facts_when_table_has_only_null_dates(spark, facts):
    upsert_facts(facts, make_fact_rows(spark, "old", first=None))
    upsert_facts(facts, make_fact_rows(spark, "new", second=None, third="01-01"))
    assert values(facts.read(), "order_line_key") == ["first", "third"]


def test_restate_period_replaces_only_rows_in_date_range(spark, facts):
    upsert_facts(
        facts, make_fact_rows(spark, "old", a="01-09", b="01-10", c="02-01", d=None)
    )
    rebuilt_df = make_fact_rows(spark, "new", a="01-20", c="02-02")
    for _ in range(2):
        restate_period(facts, rebuilt_df, date(2024, 1, 10), date(2024, 2, 1))
    assert rows(facts.read().drop("order_date")) == [
        ("a", "new"),
        ("a", "old"),
        ("d", "old"),
    ]


def test_upsert_evolves_schema_for_added_dropped_and_retyped_columns(spark, facts):
    def upsert_and_read(key, day, *columns):
        batch_df = make_fact_rows(spark, "x", **{key: day})
        projected_df = batch_df.selectExpr("order_line_key", "order_date", *columns)
        upsert(facts, projected_df, ["order_line_key"])
        return rows(facts.read().drop("order_date"))

    upsert_and_read("a", "01-01", "note")
    assert upsert_and_read("b", "02-01", "7 as n", "note") == [
        ("a", None, "x"),
        ("b", 7, "x"),
    ]
    assert upsert_and_read("c", "03-01", "'8' as n") == [
        ("a", None),
        ("b", "7"),
        ("c", "8"),
    ]
    assert upsert_and_read("c", "03-01", "'8' as n", "note")[:2] == [
        ("a", None, None),
        ("b", "7", None),
    ]


def test_compaction_merges_partition_files_and_preserves_rows_and_notes(spark, facts):
    for key in "ab":
        facts.noting(last=key).write(make_fact_rows(spark, "x", **{key: "01-01"}))
    rows_before = rows(facts.read())
    compact(facts)
    assert len(facts.read().inputFiles()) == 1
    assert (rows(facts.read()), facts.version().notes) == (rows_before, {"last": "b"})


def test_fact_load_restart_does_not_replay_earlier_runs_on_later_lines(spark, tmp_path):
    days = ("2024-12-01", "2025-02-01", "2025-05-01")
    orders = [make_event(day, day, placed_at=day) for day in days]
    products = [
        make_product(loaded=day, qty_on_hand=stock) for stock, day in enumerate(days)
    ]
    input_dir = write_inputs(tmp_path, orders, products)
    output_dir = str(tmp_path / "out")
    with crash_before_publishing("order_facts", after_versions=1), pytest.raises(
        SimulatedCrash
    ):
        incremental_order_facts(spark, input_dir, output_dir)
    facts_df = incremental_order_facts(spark, input_dir, output_dir)
    assert rows(facts_df, "qty_on_hand", "event_id") == list(enumerate(days))


def test_customer_snapshot_creates_version_when_load_time_is_newer(spark, warehouse):
    history = customers.get_history_table(warehouse)
    first_batch = [
        make_event(loaded="2024-01-01"),
        make_event(loaded="2024-01-01", id="gone"),
        make_event(id=None),
    ]
    second_batch = [
        make_event(loaded="2024-01-02", tier="unseen"),
        make_event(loaded="2024-01-03", is_test_event=True),
    ]
    for events in (first_batch, second_batch, first_batch + second_batch):
        customers.snapshot(history, raw_orders(spark, *events))
    assert rows(
        history.read(), "customer_id", "customer_tier", "valid_from", "valid_to"
    ) == [
        ("c1", "Gold", at("2024-01-01"), at("2024-01-03")),
        ("c1", "Gold", at("2024-01-03"), None),
        ("gone", "Gold", at("2024-01-01"), None),
    ]
    assert len(set(values(history.read(), "scd_id"))) == 3


def test_price_snapshot_creates_version_only_on_change(spark, warehouse):
    history = prices.history_table(warehouse)
    for day, price in enumerate([10, "10.0", None, "$5"], start=1):
        products_df = raw_products(
            spark, make_product(loaded=f"2024-01-0{day}", list_price=price)
        )
        prices.snapshot(history, products_df, at(f"2024-01-0{day} 12:00"))
    assert rows(history.read(), "valid_from", "valid_to", "list_price") == [
        (at("2024-01-01 12:00"), at("2024-01-03 12:00"), 10.0),
        (at("2024-01-03 12:00"), None, None),
    ]


def test_backfill_then_snapshot_matches_incremental_runs(spark, warehouse):
    load_times = [
        "2024-01-01",
        "2024-01-01 12:00",
        "2024-01-02",
        "2024-01-04",
        "2024-01-06",
    ]
    orders_df = raw_orders(
        spark, *(make_event(loaded=ts, tier=ts) for ts in load_times)
    )
    list_prices = dict(zip(load_times, [1, 2, 2, 3, 4]))
    products_df = raw_products(
        spark,
        *(make_product("p1", ts, list_price=list_prices[ts]) for ts in load_times),
    )
    *logged_run_times, next_run_at = [at(f"2024-01-0{day}") for day in (2, 3, 5, 7)]
    run_log_df = make_dataframe(
        spark,
        "started_at timestamp_ntz, target_name string",
        [(ts, "prod") for ts in logged_run_times],
    )

    def run_snapshots(customer_history, price_history, run_at):
        loaded_before_run = f"_loaded_at < timestamp_ntz '{run_at}'"
        customers.snapshot(customer_history, orders_df.filter(loaded_before_run))
        prices.snapshot(price_history, products_df.filter(loaded_before_run), run_at)

    tables = customers.get_history_table(warehouse), prices.history_table(warehouse)
    for run_at in (*logged_run_times, next_run_at):
        run_snapshots(*tables, run_at)
    incremental_rows = [rows(table.read()) for table in tables]

    tables[0].overwrite(customers.backfill(orders_df, run_log_df))
    tables[1].overwrite(prices.backfill(products_df, run_log_df))
    run_snapshots(*tables, next_run_at)
    assert [rows(table.read()) for table in tables] == incremental_rows


def test_scheduled_runs_ingest_late_arriving_rows_and_report_change_counts(
    spark, tmp_path, warehouse
):
    def run_scheduled_load(day, orders, products):
        inputs = Inputs(spark, write_inputs(tmp_path / day, orders, products))
        return rows(advance(inputs, warehouse, run_at=at(day)).drop("run_at"))

    orders, products = [make_event()], [
        make_product(loaded="2024-03-01"),
        make_product("p2"),
    ]
    assert run_scheduled_load("2024-03-02", orders, products) == [
        ("customer_tier_history", 1, 0, 1),
        ("incremental_order_facts", 1, 0, 1),
        ("product_price_history", 2, 0, 2),
    ]
    updated_event = make_event("e1", "2024-03-03", placed_at="2024-03-02")
    orders += [make_event("late", "2024-01-01", id="c2"), updated_event]
    products += [
        make_product("late"),
        make_product(list_price=1),
        make_product("p2", "2024-02-01", list_price=2),
    ]
    assert run_scheduled_load("2024-03-04", orders, products) == [
        ("customer_tier_history", 2, 1, 3),
        ("incremental_order_facts", 1, 1, 1),
        ("product_price_history", 2, 1, 4),
    ]
    assert {
        counts[1:3] for counts in run_scheduled_load("2024-03-04", orders, products)
    } == {(0, 0)}
    assert warehouse.table("run_log").read().count() == 3
