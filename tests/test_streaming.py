"""Tests for streaming jobs with out-of-order files and mid-batch failures."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.sources.inputs import Inputs
from orderloom.streaming import activity, jobs, marts
from orderloom.streaming.runner import ROCKSDB_STATE_SETTINGS, read_landing
from tests.builders import at, make_event, item, make_product, write_table
from tests.compare import assert_same_rows, run_reference_query, rows
from tests.faults import crash_after_publishing
from tests.odd_shop import write_edge_case_shop


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("shop"), seed=2, events=400)


class LandingZone:
    """A landing directory and a streaming DataFrame for each raw table."""

    def __init__(self, spark, root_dir: Path):
        self.folder = root_dir
        self.files = 0
        self.streams = {}
        for table in ("raw_orders", "raw_products"):
            (root_dir / table).mkdir()
            self.streams[table] = read_landing(spark, str(root_dir / table), table)

    def land(self, table, raw_rows):
        self.files += 1
        write_table(self.folder / table / f"{self.files}.parquet", table, raw_rows)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def split_shuffled_rows(input_dir, table):
    raw_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()
    ]
    random.Random(1).shuffle(raw_rows)
    return raw_rows[::2], raw_rows[1::2]


def run_with_crash_and_restart(start_query, stop_after):
    """Run the stream, inject a crash right after it publishes `stop_after`, then restart it."""
    with crash_after_publishing(stop_after), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("job", "stop_after"),
    [
        (jobs.stream_customer_history, "customer_tier_history"),
        (jobs.stream_price_changes, "price_changes"),
        (jobs.stream_price_changes, "last_price_readings"),
    ],
)
def test_replay_resumes_after_crash(spark, shop, tmp_path, job, stop_after):
    with crash_after_publishing(stop_after), pytest.raises(StreamingQueryException):
        job(spark, shop, str(tmp_path))
    assert_same_rows(
        rows(job(spark, shop, str(tmp_path))),
        run_reference_query(shop, job.__name__).fetchall(),
    )


def test_running_stream_retracts_withdrawn_event_and_ignores_stale_version(
    landing, warehouse
):
    query = marts.start_channel_performance(
        landing.streams["raw_orders"], warehouse, "0 seconds"
    )

    def ingest_and_read_report(*raw_rows):
        landing.land("raw_orders", raw_rows)
        query.processAllAvailable()
        return rows(
            warehouse.table("channel_performance").read(), "channel", "total_orders"
        )

    try:
        assert ingest_and_read_report(
            make_event(loaded="2024-03-02"), make_event("e2", channel="shop")
        ) == [
            ("shop", 1),
            ("web", 1),
        ]
        assert ingest_and_read_report(
            make_event(loaded="2024-03-03", is_test_event=True)
        ) == [("shop", 1)]
        assert ingest_and_read_report(make_event(loaded="2024-03-01")) == [("shop", 1)]
    finally:
        query.stop()


def test_late_event_merges_two_sessions(landing, warehouse):
    for event_times in (
        ["31/03/2024 23:30:00", "01/04/2024 00:30:00"],
        ["01/04/2024 00:00:00"],
    ):
        landing.land(
            "raw_orders", [make_event(time, occurred_at=time) for time in event_times]
        )
        activity.start_sessions(
            landing.streams["raw_orders"], warehouse
        ).awaitTermination()
    assert rows(warehouse.table("sessions").read()) == [
        ("c1", at("2024-03-31 23:30"), at("2024-04-01 00:30"), 3)
    ]


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, landing, warehouse
):
    landing.land("raw_orders", [make_event()])
    query = activity.start_load_monitor(landing.streams["raw_orders"], warehouse)
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def count_rows_on_disk(warehouse, table):
    files = Path(warehouse.location.path, table).rglob("*=*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_order_facts_stream_is_stateless_and_rewrites_only_changed_rows(
    spark, shop, landing, warehouse
):
    def ingest_and_count_rows(orders, products):
        landing.land("raw_orders", orders)
        landing.land("raw_products", products)
        channels_df = Inputs(spark, shop).channel_mapping
        query = marts.start_order_facts(
            *landing.streams.values(), channels_df, warehouse
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return count_rows_on_disk(warehouse, "order_facts")

    orders = [
        make_event(city="b"),
        make_event("e2", items=[item("p2")]),
        make_event("e3", items=[item("p3")]),
    ]
    assert ingest_and_count_rows(orders, [make_product(), make_product("p2")]) == 3
    tags_only_update = make_product("p2", "2024-02-01", tags=["not on the facts"])
    assert (
        ingest_and_count_rows(
            [*orders, make_event(city="a")], [make_product(), tags_only_update]
        )
        == 3
    )
    assert (
        ingest_and_count_rows(
            [make_event(city="c")], [make_product("p2", "2024-03-01", brand="new")]
        )
        == 5
    )
    assert rows(warehouse.table("order_facts").read(), "event_id", "city", "brand") == [
        ("e1", "C", "Lumo"),
        ("e2", "Tacor", "New"),
        ("e3", "Tacor", None),
    ]


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (activity.start_hourly_events, "hourly_events"),
        (activity.start_sessions, "sessions"),
        (marts.start_order_lines, "order_lines"),
    ],
)
def test_micro_batch_skips_unaffected_month_partitions(
    landing, warehouse, start, table
):
    for month in (1, 3):
        # Corrupt the January files so that any scan that opens one fails.
        for file in Path(warehouse.location.path).rglob("*=2024-01/*.parquet"):
            file.write_bytes(b"x" * file.stat().st_size)
        occurred_at = f"05/0{month}/2024 10:00:00"
        landing.land(
            "raw_orders",
            [make_event(month, f"2024-0{month}-06", occurred_at=occurred_at)],
        )
        start(landing.streams["raw_orders"], warehouse).awaitTermination()
    assert warehouse.table(table).read(["2024-03"]).count() == 1
