"""Tests for inputs, lookups, scratch storage and warehouse tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.sources.inputs import Inputs, SchemaMismatch
from orderloom.sources.lookups import load_lookups, read_lookup_csv
from orderloom.sources.schemas import LOOKUP_COLUMNS
from orderloom.sources.scratch import checkpoint_root, materialize, staged
from orderloom.sources.tables import monthly_layout
from tests.builders import make_event, make_dataframe, raw_orders, write_inputs
from tests.compare import rows, values

CHANNELS_CSV = """channel_code,channel_label,channel_group,is_digital
web," Show ""Live"", a\\b ","",TRUE
 Desk ,"Två
rader",,false
"""
COUNTRIES_CSV = """country_code,country_name,region,currency_default,tax_rate_pct
XA,null,North,EUR,7.25
"""


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file://"))


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        raw_orders(spark, make_event())
        .drop("_source")
        .withColumn("_loaded_at", F.lit("today"))
    )
    invalid_df.write.parquet(str(tmp_path / "raw_orders.parquet"))
    with pytest.raises(
        SchemaMismatch, match="_loaded_at is string.*_source is missing"
    ):
        Inputs(spark, str(tmp_path)).raw_orders.count()


def test_load_lookups_preserves_values_and_overwrites_previous_load(spark, tmp_path):
    (tmp_path / "channel_mapping.csv").write_text(CHANNELS_CSV)
    (tmp_path / "country_config.csv").write_text(COUNTRIES_CSV)
    for _ in range(2):
        assert rows(load_lookups(spark, str(tmp_path), str(tmp_path / "out"))) == [
            ("channel_mapping", " Desk ", "Två\nrader", None, False, None, None),
            ("channel_mapping", "web", ' Show "Live", a\\b ', None, True, None, None),
            ("country_config", "XA", "null", "North", None, "EUR", 7.25),
        ]


def test_csv_lookup_takes_precedence_over_parquet(spark, tmp_path):
    input_dir = write_inputs(tmp_path)
    (tmp_path / "country_config.csv").write_text(COUNTRIES_CSV)
    assert values(Inputs(spark, input_dir).country_config, "tax_rate_pct") == [7.25]


def test_lookup_types_can_be_inferred(spark, tmp_path):
    (tmp_path / "countries.csv").write_text(COUNTRIES_CSV)
    inferred_df = read_lookup_csv(spark, str(tmp_path / "countries.csv"), columns=None)
    assert dict(inferred_df.dtypes) == LOOKUP_COLUMNS["country_config"]


@pytest.mark.parametrize("mistake", [("7.25", "high"), ("region", "area")])
def test_lookup_with_invalid_value_or_header_is_rejected(spark, tmp_path, mistake):
    path = tmp_path / "countries.csv"
    path.write_text(COUNTRIES_CSV.replace(*mistake))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lookup_csv(spark, str(path), LOOKUP_COLUMNS["country_config"]).collect()


def test_materialize_writes_under_checkpoint_dir(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(local(uri).is_relative_to(root) for uri in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_staged_batch_is_removed_after_use(spark):
    with staged(spark.range(3)) as batch_df:
        files = [local(uri) for uri in batch_df.inputFiles()]
        assert values(batch_df, "id") == [0, 1, 2]
    assert not any(path.exists() for path in files)


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.publish("numbers", failing_df)
    assert values(warehouse.table("numbers").read(), "id") == [0, 1]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, warehouse):
    before_df = warehouse.publish("numbers", spark.range(2))
    after_df = warehouse.publish(
        "numbers", before_df.select((F.col("id") + 5).alias("id"))
    )
    assert (values(before_df, "id"), values(after_df, "id")) == ([0, 1], [5, 6])
    previous_version_dir = local(before_df.inputFiles()[0]).parent
    assert warehouse.table("numbers").unused_folders() == [str(previous_version_dir)]


def test_writes_are_idempotent_per_run_id(spark, warehouse):
    for run_id in ("first", "first", "second"):
        warehouse.for_run(run_id).table("log").write(spark.range(1))
    assert warehouse.table("log").read().count() == 2


def test_version_metadata_is_kept_on_append_and_cleared_on_overwrite(spark, warehouse):
    table = warehouse.table("numbers")
    table.noting(mark="7").overwrite(spark.range(1))
    table.write(spark.range(1))
    assert table.version().notes == {"mark": "7"}
    table.overwrite(spark.range(1))
    assert table.version().notes == {}


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("nothing").read()


def test_monthly_layout_partitions_by_month_and_sorts_within_files(spark, warehouse):
    days = [
        date(2024, 2, 9),
        date(2024, 1, 5),
        None,
        date(2024, 2, 1),
        date(1500, 1, 1),
    ]
    layout = monthly_layout("day", "month")
    stored_df = warehouse.publish(
        "days", make_dataframe(spark, "day date", zip(days)), layout
    )
    assert stored_df.columns == ["day"]
    files = [pq.ParquetFile(local(uri)) for uri in sorted(stored_df.inputFiles())]
    assert [file.read()["day"].to_pylist() for file in files] == [
        [date(1500, 1, 1)],
        [date(2024, 1, 5)],
        [date(2024, 2, 1), date(2024, 2, 9)],
        [None],
    ]
    assert warehouse.publish("days", stored_df.limit(0), layout).dtypes == [
        ("day", "date")
    ]


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    days = [date(2024, month, day) for month in (1, 2, 3, 4) for day in (1, 20)]
    table = warehouse.table("days", monthly_layout("day", "month"))
    table.overwrite(make_dataframe(spark, "day date", zip([*days, None])))
    in_range_df = table.read_between(date(2024, 2, 20), date(2024, 3, 1))
    assert values(in_range_df, "day") == days[3:5]
    assert {local(uri).parent.name for uri in in_range_df.inputFiles()} == {
        "month=2024-02",
        "month=2024-03",
    }
    with pytest.raises(ValueError, match="layout"):
        warehouse.table("days").write(in_range_df)
