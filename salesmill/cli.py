"""Run the sales jobs from the command line or a scheduler."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmill.definitions import discover_queries
from salesmill.plans.changes.feed import merge_changes
from salesmill.plans.customers.erasure import erase_customers
from salesmill.plans.deliveries.loading import ingest_files, merge_files
from salesmill.plans.incremental import backlog, nightly
from salesmill.plans.incremental.loads import (
    IncrementalLoad,
    compact_versions,
    database_load,
)
from salesmill.plans.incremental.marks import ControlColumns, StoredMarks
from salesmill.plans.retail.refresh import refresh_retail
from salesmill.plans.shop.dimensions import update_dimensions
from salesmill.plans.shop.master import read_master
from salesmill.plans.shop.refresh import refresh_shop
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.session import build_session
from salesmill.sources import catalog, schemas
from salesmill.sources.csv_files import read_csv, read_whole_files
from salesmill.sources.database import Database
from salesmill.sources.inputs import read_raw
from salesmill.sources.stored import StoredTable
from salesmill.sources.tables import DataFrameTable
from salesmill.streaming import runner
from salesmill.streaming.deployments import STREAM_JOBS, Deployment
from salesmill.streaming.landing import process_landing_folder, initialize_master


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmill").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"salesmill {args.command}"),
        args,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a data directory."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _refresh_shop(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the shop's master table and reports from three CSV exports."""
    paths = args.orders, args.customers, args.products
    options = {
        "infer_types": args.infer_types,
        "multi_line": not args.single_line,
        "strict_dates": args.strict_dates,
        "quarantine_dir": args.quarantine,
    }
    _show(refresh_shop(spark, *paths, args.namespace, args.format, **options))


def _update_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Update the master table and its reports from new customer and product CSV exports."""
    customers = read_csv(spark, args.customers, schemas.SHOP_CUSTOMERS)
    products = read_csv(spark, args.products, schemas.SHOP_PRODUCTS)
    _show(update_dimensions(customers, products, args.namespace, args.format))


def _refresh_retail(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the retail reports from a catalog table."""
    _show(refresh_retail(spark, args.source_table, args.namespace, args.format))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load source rows changed since the last watermark into a stored table."""
    source_df = (
        spark.table(args.source_table)
        if args.source_table
        else spark.read.parquet(args.source)
    )
    bucket_by = args.key if args.mode in ("upsert", "lookback") else None
    target = StoredTable(spark, args.target, [args.key], bucket_by)
    watermarks = StoredMarks(
        StoredTable(spark, args.control), ControlColumns(*args.control_columns)
    )
    load = IncrementalLoad(
        DataFrameTable(source_df), target, watermarks, args.name, args.key, args.stamp
    )
    batch_log = StoredTable(spark, f"{target.path}_batch_log", backlog.LOG_KEYS)
    modes = {
        "append": load.append,
        "upsert": load.upsert,
        "lookback": lambda: load.upsert_with_lookback(
            timedelta(hours=args.lookback_hours)
        ),
        "catch-up": lambda: backlog.catch_up(load, batch_log),
        "reload": load.reload,
    }
    modes[args.mode]()
    print(f"{args.name} is loaded through {watermarks.lookup(args.name)}")


def _load_all(spark: SparkSession, args: Namespace) -> None:
    """Run every load in a JSON plan (name, source, target, key, stamp), continuing on failure."""
    loads = [
        nightly.PlannedLoad(
            entry["name"],
            partial(spark.read.parquet, entry["source"]),
            StoredTable(spark, entry["target"]),
            entry["key"],
            entry["stamp"],
        )
        for entry in json.loads(Path(args.plan).read_text())
    ]
    control_table = StoredTable(spark, args.control)
    reports = nightly.run_loads(
        loads, control_table, ControlColumns(*args.control_columns)
    )
    for report in reports:
        print(
            f"{report.name}: {report.outcome}, {report.result.appended_rows} rows appended"
        )
    if any(report.error for report in reports):
        raise SystemExit(1)


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Load rows changed since the last watermark from one SQL table into another."""

    def connect(url: str, properties_path: str | None) -> Database:
        properties = (
            json.loads(Path(properties_path).read_text()) if properties_path else {}
        )
        return Database(spark, url, properties, args.connections)

    tables = args.source_table, args.target_table, args.control_table
    load = database_load(
        connect(args.url, args.properties),
        *tables,
        args.name,
        args.key,
        args.stamp,
        args.target_url and connect(args.target_url, args.target_properties),
        ControlColumns(*args.control_columns),
    )
    print(load.upsert() if args.mode == "upsert" else load.append())


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery of CSV order files to a raw table and quarantine malformed lines."""
    tables = StoredTable(spark, args.target), StoredTable(spark, args.quarantine)
    ingest_files(read_whole_files(spark, args.files), *tables, args.delivery)
    accepted_count, rejected_count = (table.read().count() for table in tables)
    print(
        f"the tables now hold {accepted_count} accepted and {rejected_count} rejected lines"
    )


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files into the orders table, seeded from the data directory's cleaned orders."""
    orders = StoredTable(spark, args.target, [ORDERS.key], bucket_by=ORDERS.key)
    orders.ensure(ORDERS.clean(read_raw(spark, args.data, ORDERS.table)))
    merge_files(read_whole_files(spark, args.files), orders)


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet change feed into a stored table seeded from a source snapshot."""
    target = StoredTable(spark, args.target, [args.key], bucket_by=args.key)
    target.ensure(spark.read.parquet(args.snapshot))
    merge_changes(target, spark.read.parquet(args.changes), args.key)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Create or replace a catalog table with the current rows of a stored table."""
    df = StoredTable(spark, args.target).read()
    catalog.replace_table(df, args.table, args.format, args.partition_by)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table into one batch, keeping the latest row per key by default."""
    target = StoredTable(spark, args.target)
    if args.keep_versions:
        target.compact()
    else:
        compact_versions(target, args.key, args.stamp)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its tables from files in a landing directory."""
    job = STREAM_JOBS[args.job]
    if job.reads == "order_files" and not args.parquet:
        stream = runner.read_csv_file_stream(spark, args.landing)
    else:
        stream = runner.read_parquet_stream(
            spark, args.landing, schemas.SCHEMAS_BY_TABLE[job.reads]
        )
    writer, output_table = job.wire(stream, Deployment(spark, args.output, args.data))
    with runner.tune_for_small_files(spark):
        runner.start(
            spark, writer, f"{args.output}/checkpoint", args.every
        ).awaitTermination()
    print(f"{output_table.path} is current")


def _stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply newly landed CSV order files to the master table and replace the shop's reports."""
    deployment = Deployment(spark, args.output, args.data)
    master = deployment.table("sales_master", ORDERS.key, bucket_by=ORDERS.key)
    if not master.exists():
        initialize_master(master, read_master(spark, args.data))
    dimensions = [
        rules.clean(deployment.fixed(rules.table)) for rules in (CUSTOMERS, PRODUCTS)
    ]
    outputs = master, deployment.table("quarantine"), f"{args.output}/checkpoint"
    process_landing_folder(
        args.landing, *dimensions, *outputs, args.namespace, args.format
    )


def _erase_customers(spark: SparkSession, args: Namespace) -> None:
    """Erase the requested customers from stored tables and list directories pending deletion."""
    tables = [
        StoredTable(spark, path) for path in (args.customers, args.orders, args.master)
    ]
    for folder in erase_customers(spark.read.parquet(args.requests), *tables):
        print(folder)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of superseded table versions eligible for retention cleanup."""
    if args.table:
        folders = catalog.superseded_folders(spark, args.table)
    else:
        folders = StoredTable(spark, args.target).superseded_folders()
    for folder in folders:
        print(folder)


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    query = add_command("query", _run_query, "--data")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--output", help="a new Parquet folder; without it the first rows are shown"
    )

    _add_catalog_commands(add_command)
    _add_load_commands(add_command)

    stream = add_command("stream", _stream, "--landing", "--output", "--data")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--parquet", action="store_true", help="order files land as table rows"
    )

    pii_table_options = "--customers", "--orders", "--master"
    add_command("erase-customers", _erase_customers, "--requests", *pii_table_options)

    table_group = add_command(
        "superseded", _list_superseded
    ).add_mutually_exclusive_group(required=True)
    table_group.add_argument("--table", help="a catalog table")
    table_group.add_argument("--target", help="the folder of a stored target")
    return parser


def _add_catalog_commands(add_command: Callable[..., ArgumentParser]) -> None:
    export_options = "--orders", "--customers", "--products"
    shop = add_command("refresh-shop", _refresh_shop, *export_options, "--namespace")
    shop.add_argument(
        "--infer-types", action="store_true", help="as for ids that hold letters"
    )
    shop.add_argument(
        "--strict-dates", action="store_true", help="refuse unreadable dates"
    )
    shop.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break: split large files",
    )
    shop.add_argument("--quarantine", help="a folder for the rows that refuse a run")
    dimensions = add_command(
        "update-dimensions", _update_dimensions, *export_options[1:], "--namespace"
    )
    dir_options = "--landing", "--output", "--data"
    follow_orders = add_command(
        "follow-orders", _stream_orders, *dir_options, "--namespace"
    )
    retail = add_command(
        "refresh-retail", _refresh_retail, "--source-table", "--namespace"
    )
    publish = add_command("publish", _publish, "--target", "--table")
    publish.add_argument("--partition-by", nargs="+", default=())
    for subparser in (shop, dimensions, follow_orders, retail, publish):
        subparser.add_argument(
            "--format", default="parquet", help="the format of the saved tables"
        )


def _add_load_commands(add_command: Callable[..., ArgumentParser]) -> None:
    load = add_command("load", _load, "--target", "--control", "--name")
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="a Parquet file or folder")
    source_group.add_argument("--source-table", help="a catalog table")
    modes = "append", "upsert", "lookback", "catch-up", "reload"
    load.add_argument("--mode", choices=modes, default="append")
    load.add_argument("--lookback-hours", type=int, default=168)

    table_options = "--source-table", "--target-table", "--control-table"
    database = add_command(
        "load-database", _load_database, "--url", *table_options, "--name"
    )
    database.add_argument(
        "--properties", help="a JSON file of JDBC properties, such as the login"
    )
    database.add_argument("--connections", type=int, default=8)
    database.add_argument("--target-url", help="if the target lies in another database")
    database.add_argument(
        "--target-properties", help="a JSON file like --properties, for that one"
    )
    database.add_argument("--mode", choices=("append", "upsert"), default="append")

    load_all = add_command("load-all", _load_all, "--plan", "--control")
    for subparser in (load, database, load_all):
        subparser.add_argument(
            "--control-columns",
            nargs=2,
            default=ControlColumns(),
            metavar=("NAME", "MARK"),
        )

    add_command(
        "ingest-files",
        _ingest_files,
        "--files",
        "--delivery",
        "--target",
        "--quarantine",
    )
    add_command("merge-files", _merge_files, "--files", "--data", "--target")
    changes = add_command(
        "merge-changes", _merge_changes, "--snapshot", "--changes", "--target"
    )
    compact = add_command("compact", _compact, "--target")
    compact.add_argument(
        "--keep-versions", action="store_true", help="keep all rows of a key"
    )

    for subparser in (load, database, changes, compact):
        subparser.add_argument(
            "--key", default="sale_id", help="the source's primary key"
        )
    for subparser in (load, database, compact):
        subparser.add_argument(
            "--stamp", default="updated_at", help="its time of last change"
        )
