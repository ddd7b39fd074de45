"""Command-line interface. Run ``python -m orderloom <command> --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom import catalog
from orderloom.defaults import Run
from orderloom.functions.dates import utc_now
from orderloom.operators.merge import compact
from orderloom.plans import published, purge, scheduled
from orderloom.plans.build import BuildOptions, build, restate
from orderloom.quality.freshness import freshness
from orderloom.session import create_session
from orderloom.sources.inputs import Inputs
from orderloom.sources.lookups import load_lookups
from orderloom.sources.schemas import LOOKUP_COLUMNS
from orderloom.sources.tables import Warehouse
from orderloom.staging.orders import PRODUCTION
from orderloom.streaming.runner import read_landing


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a check failed or a purge was incomplete."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    return arguments.action(create_session(arguments.master), arguments)


def _cmd_build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    overrides = {
        option.name: getattr(arguments, option.name, None)
        for option in fields(BuildOptions)
    }
    options = BuildOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    result = build(
        Inputs(spark, arguments.input), Warehouse(spark, arguments.output), options
    )
    result.summary.show(truncate=False)
    return 0 if result.succeeded else 1


def _cmd_restate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.output)
    restate(
        Inputs(spark, arguments.input),
        warehouse,
        arguments.first_day,
        arguments.last_day,
    )
    return 0


def _cmd_advance(spark: SparkSession, arguments: argparse.Namespace) -> int:
    inputs = Inputs(spark, arguments.input)
    warehouse = Warehouse(spark, arguments.output)
    scheduled.advance(inputs, warehouse, arguments.datasets, arguments.run_at).show(
        truncate=False
    )
    return 0


def _cmd_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    published.register_datasets(spark, arguments.output)
    spark.sql(arguments.statement).show(arguments.rows, truncate=False)
    return 0


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.output)
    for name in arguments.tables or warehouse.location.names("*"):
        compact(warehouse.table(name, catalog.LAYOUTS.get(name)), arguments.max_folders)
    return 0


def _cmd_purge(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.output)
    purge.purge(
        Inputs(spark, arguments.input).raw_orders, warehouse, arguments.cutoff
    ).show()
    stale_folders = purge.find_stale_pii_folders(warehouse)
    print(*stale_folders, sep="\n")
    return 1 if stale_folders else 0


def _cmd_lookups(spark: SparkSession, arguments: argparse.Namespace) -> int:
    load_lookups(spark, arguments.input, arguments.output).show(truncate=False)
    return 0


def _cmd_freshness(spark: SparkSession, arguments: argparse.Namespace) -> int:
    check = freshness(Inputs(spark, arguments.input).raw_orders, [utc_now()]).first()
    print(f"{check.status}: the newest raw order was loaded at {check.max_loaded_at}")
    return 1 if check.status == "error" else 0


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    def read_source(name: str) -> DataFrame:
        if name in LOOKUP_COLUMNS:
            return Inputs(spark, arguments.input).lookup(name)
        return read_landing(
            spark, f"{arguments.input}/{name}.parquet", name, arguments.batch_bytes
        )

    start_query, *source_names = catalog.STREAMS[arguments.table]
    warehouse = Warehouse(spark, arguments.output)
    start_query(
        *map(read_source, source_names), warehouse, arguments.every
    ).awaitTermination()
    return 0


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = catalog.jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    if "runs" in parameters:
        result = job(
            spark, arguments.input, arguments.output, runs=[Run(arguments.run_at)]
        )
    elif "output_dir" in parameters:
        result = job(spark, arguments.input, output_dir=arguments.output)
    else:
        warehouse = Warehouse(spark, arguments.output)
        result = warehouse.publish(arguments.job, job(spark, arguments.input))
    result.show()
    return 0


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' knows")

    path_flags = {
        "--input": "the folder of input tables",
        "--output": "the folder of stored tables",
    }

    def add_command(
        name: str, handler, summary: str, only_flag: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        for flag in [only_flag] if only_flag else path_flags:
            subparser.add_argument(flag, required=True, help=path_flags[flag])
        return subparser

    subparser = add_command(
        "build", _cmd_build, "bring all datasets up to date and test them"
    )
    subparser.add_argument("--as-of", type=date.fromisoformat, default=utc_now().date())
    subparser.add_argument(
        "--environment", default=PRODUCTION, help="all but prod mask names"
    )
    subparser.add_argument(
        "--show-margin", action="store_true", help="add margins to the facts"
    )
    subparser.add_argument(
        "--lookback-days", type=int, help="reload the facts' last days too"
    )
    subparser.add_argument(
        "--gated", action="store_true", help="stop downstream of a failed test"
    )
    subparser.add_argument(
        "--full-refresh", action="store_true", help="rebuild lines and facts"
    )
    subparser.add_argument(
        "--run-id", help="the id of a stopped build, to skip what it finished"
    )

    subparser = add_command(
        "restate", _cmd_restate, "rebuild a date range of a build's fact table"
    )
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)

    subparser = add_command(
        "advance", _cmd_advance, "make one run of the histories or the fact load"
    )
    subparser.add_argument("datasets", nargs="+", choices=scheduled.LOADS)
    subparser.add_argument(
        "--run-at", type=_parse_utc_timestamp, default=utc_now(), help="now by default"
    )

    subparser = add_command(
        "query", _cmd_query, "run SQL over a build's datasets", only_flag="--output"
    )
    subparser.add_argument("statement")
    subparser.add_argument("--rows", type=int, default=20, help="how many rows to show")

    subparser = add_command(
        "compact", _cmd_compact, "clear away what merges replaced", only_flag="--output"
    )
    subparser.add_argument("tables", nargs="*", help="all by default")
    subparser.add_argument(
        "--max-folders", type=int, default=50, help="gather partitions with more"
    )

    subparser = add_command(
        "purge", _cmd_purge, "remove the details of customers not seen since a time"
    )
    subparser.add_argument("cutoff", type=_parse_utc_timestamp)

    add_command("lookups", _cmd_lookups, "load the two CSV lookups into tables")
    add_command(
        "freshness",
        _cmd_freshness,
        "check the age of the newest raw order",
        only_flag="--input",
    )

    subparser = add_command(
        "stream", _stream, "keep a table current as files land in the raw logs"
    )
    subparser.add_argument("table", choices=catalog.STREAMS)
    subparser.add_argument(
        "--every", help="keep running, with a batch every '1 hour' or so"
    )
    subparser.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of this size"
    )

    subparser = add_command("run", _cmd_run, "run one job and store its tables")
    subparser.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    subparser.add_argument(
        "--run-at",
        type=_parse_utc_timestamp,
        default=utc_now(),
        help="for recurring jobs",
    )
    return parser
