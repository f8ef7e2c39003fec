"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import SparkSession

from tillhouse.catalog import REPORTS
from tillhouse.plans import marts
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.ingest import convert_csv_to_documents
from tillhouse.plans.raw import load_raw_layer, release_corrected
from tillhouse.plans.star import load_star
from tillhouse.quality.integrity import find_constraint_violations
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.session import build_session
from tillhouse.schemas import DELIVERY_SCHEMA, TABLES_BY_NAME
from tillhouse.sources.csv_files import RECORDS_PER_FILE, export_chunks
from tillhouse.sources.database import Database
from tillhouse.sources.inbox import Inbox
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.cycles import (
    CYCLE_INTERVAL,
    close_cycles,
    drain_into_raw_layer,
    load_incrementally,
)
from tillhouse.streaming.jobs import STREAMING_JOBS

PASSWORD_ENV_VAR = "TILLHOUSE_DATABASE_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    spark = build_session(options.master)
    try:
        run(spark, options)
    finally:
        spark.stop()


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, then clean up its intermediate results."""
    warehouse = Warehouse(spark, options.warehouse)
    needs_tables = options.job not in (
        _create_warehouse,
        _build_warehouse,
        _watch_cycles,
        _convert_csv_to_json,
        _run_report,
    )
    if needs_tables and not warehouse.exists():
        raise SystemExit(
            f"there is no warehouse at {warehouse.root}; run 'create' first"
        )
    with scratch_scope(spark):
        options.job(warehouse, options)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        prog="tillhouse", description="Load and query a sales warehouse."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="don't log the rows of each write"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        subparser.set_defaults(job=job)
        return subparser

    def add_load_command(
        name: str, job: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="drop folder of CSV files"
        )
        subparser.add_argument(
            "--documents", metavar="FOLDER", help="drop folder of JSON Lines files"
        )
        subparser.add_argument(
            "--archive", metavar="FOLDER", help="move loaded files there"
        )
        subparser.add_argument(
            "--escaped-names", action="store_true", help="decode %%XX in file names"
        )
        return subparser

    add_command("create", _create_warehouse)
    add_load_command("build", _build_warehouse)
    add_load_command("raw", _load_raw_layer)
    add_command("star", _load_star_schema)
    refresh_group = add_command("marts", _rebuild_marts).add_mutually_exclusive_group()
    refresh_group.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="only these days"
    )
    refresh_group.add_argument(
        "--stale", action="store_true", help="only the days that lag the facts"
    )
    watch = add_load_command("watch", _watch_cycles)
    live = add_command("live", _stream_live_metrics)
    live.add_argument("name", choices=STREAMING_JOBS)
    live.add_argument(
        "feed", help="folder in which Parquet files of deliveries or facts arrive"
    )
    live.add_argument(
        "--close", type=int, metavar="CYCLE", help="raw_layer: last complete cycle"
    )
    add_load_command("drain", _drain_cycles)
    for stream_parser in (watch, live):
        stream_parser.add_argument(
            "--every", default=CYCLE_INTERVAL, help="default: %(default)s"
        )
        stream_parser.add_argument(
            "--once", action="store_true", help="take what is waiting, then stop"
        )
    release = add_load_command("release", _release_quarantined_sales)
    release.add_argument(
        "deliveries", nargs="?", help="Parquet folder; default: the drop folders"
    )

    publish = add_command("publish", _publish_marts)
    publish.add_argument("url", help="JDBC address")
    publish.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    publish.add_argument(
        "--prefix", default="", help="put before the table names, as in 'mart.'"
    )
    publish.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for JDBC",
    )
    export = add_command("export", _export_csv)
    export.add_argument("table", choices=TABLES_BY_NAME)
    export.add_argument("folder", help="new folder for the files")
    export.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)
    convert = add_command("convert", _convert_csv_to_json)
    convert.add_argument("csv", help="folder of CSV files")
    convert.add_argument(
        "--documents", metavar="FOLDER", help="default: the drop folder"
    )

    report = add_command("report", _run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    report.add_argument(
        "--output", metavar="FOLDER", help="write all rows there as Parquet"
    )
    report.add_argument(
        "--day", type=date.fromisoformat, help="the day a prediction starts from"
    )
    report.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in REPORTS.items()
    )
    add_command("check", _check_integrity)
    add_command("describe", _describe_tables)
    add_command("compact", _compact_tables).add_argument(
        "tables", nargs="+", choices=TABLES_BY_NAME
    )
    return parser.parse_args(argv)


def _resolve_inbox(warehouse: Warehouse, options: Namespace) -> Inbox:
    """Build an inbox from the given folders, defaulting to the warehouse's two drop folders."""
    cli_folders = (options.csv, options.documents)
    folders = (
        cli_folders
        if any(cli_folders)
        else (warehouse.csv_folder, warehouse.document_folder)
    )
    return Inbox(*folders, options.archive, options.escaped_names)


def _create_warehouse(warehouse: Warehouse, _: Namespace) -> None:
    """Create the drop folders and the nine tables if they do not exist."""
    warehouse.create()


def _build_warehouse(warehouse: Warehouse, options: Namespace) -> None:
    """Load all pending input through the raw layer and the star schema into the marts."""
    build_warehouse(warehouse, _resolve_inbox(warehouse, options))


def _load_raw_layer(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert all pending input into the raw table, then quarantine and purge invalid sales."""
    load_raw_layer(warehouse, _resolve_inbox(warehouse, options))


def _load_star_schema(warehouse: Warehouse, _: Namespace) -> None:
    """Load new dimension members and sales from the raw table into the star schema."""
    load_star(warehouse)


def _rebuild_marts(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild all three marts, or only selected days of the sales mart."""
    if options.days:
        marts.refresh_sales_days(warehouse, options.days)
    elif options.stale:
        marts.refresh_stale_days(warehouse)
    else:
        marts.refresh_marts(warehouse)


def _watch_cycles(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally load each cycle into the raw layer and the star schema."""
    warehouse.create()
    interval = None if options.once else options.every
    load_incrementally(
        warehouse, _resolve_inbox(warehouse, options), interval
    ).awaitTermination()


def _drain_cycles(warehouse: Warehouse, options: Namespace) -> None:
    """Load the cycles that all sources have delivered into the raw layer, and show a summary."""
    drain_into_raw_layer(warehouse, _resolve_inbox(warehouse, options)).show()


def _stream_live_metrics(warehouse: Warehouse, options: Namespace) -> None:
    """Update live metrics from a feed, and show them when the stream stops."""
    job = STREAMING_JOBS[options.name]
    job.start(
        warehouse, options.feed, None if options.once else options.every
    ).awaitTermination()
    if options.close is not None:
        close_cycles(warehouse, options.close)
    job.figures(warehouse).show(truncate=False)


def _release_quarantined_sales(warehouse: Warehouse, options: Namespace) -> None:
    """Move quarantined sales whose latest delivery is valid back into the raw table."""
    if options.deliveries:
        deliveries = warehouse.spark.read.schema(DELIVERY_SCHEMA).parquet(
            options.deliveries
        )
    else:
        deliveries = _resolve_inbox(warehouse, options).deliveries(warehouse.spark)
    print(f"released {release_corrected(warehouse, deliveries).count()} sales")


def _publish_marts(warehouse: Warehouse, options: Namespace) -> None:
    """Copy the three marts into a SQL database."""
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(
        warehouse.spark, options.url, options.user, password, dict(options.option)
    )
    marts.publish_marts(warehouse, database, options.prefix)


def _export_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Export a table as chunked CSV files, each with a header row."""
    df = warehouse.read(TABLES_BY_NAME[options.table])
    export_chunks(df, options.folder, options.records_per_file)


def _convert_csv_to_json(warehouse: Warehouse, options: Namespace) -> None:
    """Append the records of new CSV files to a collection of JSON documents."""
    convert_csv_to_documents(
        warehouse, options.csv, options.documents or warehouse.document_folder
    )


def _run_report(warehouse: Warehouse, options: Namespace) -> None:
    """Run a report, audit or model on a warehouse or a snapshot folder."""
    report = REPORTS[options.name]
    kwargs = {"day": options.day} if options.day else {}
    if kwargs and "day" not in signature(report).parameters:
        raise SystemExit(f"{options.name} is no prediction and takes no --day")
    result_df = report(warehouse.spark, warehouse.root, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _check_integrity(warehouse: Warehouse, _: Namespace) -> None:
    """Exit with an error on duplicate keys or orphaned facts, so a scheduler can halt the run."""
    tables = {name: warehouse.read(spec) for name, spec in TABLES_BY_NAME.items()}
    violations = [
        f"{table}.{column}: {row_count} rows break the {constraint} constraint"
        for table, column, constraint, row_count in find_constraint_violations(
            tables
        ).collect()
    ]
    if violations:
        raise SystemExit("\n".join(sorted(violations)))


def _describe_tables(warehouse: Warehouse, _: Namespace) -> None:
    """Show the tables with their columns and row counts."""
    warehouse.describe().show(truncate=False)


def _compact_tables(warehouse: Warehouse, options: Namespace) -> None:
    """Compact tables into large clustered files, and list the obsolete folders."""
    for name in options.tables:
        table = warehouse.table(TABLES_BY_NAME[name])
        table.compact()
        print(*table.obsolete_folders(), sep="\n")
