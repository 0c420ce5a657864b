"""Command-line interface for running warehouse jobs and queries from a shell or a scheduler.

Secrets are read from environment variables: TILLHOUSE_JDBC_USER and TILLHOUSE_JDBC_PASSWORD for the source database,
and TILLHOUSE_ALERT_URL for a chat webhook that receives step failure alerts.
"""

from __future__ import annotations

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import get_processing_dates
from tillhouse.jobs import landing_loads, privacy, repairs, run_log, source_insert
from tillhouse.jobs.alerts import log_alert, make_webhook_alert
from tillhouse.jobs.ingest import ingest_range
from tillhouse.jobs.late_products import LateProductFact
from tillhouse.jobs.resync import resync
from tillhouse.jobs.steps import RunOptions, Step, StepFailed
from tillhouse.jobs.transform import Transform, backfill, rebuild_dimensions
from tillhouse.queries import QUERIES
from tillhouse.schemas import SOURCE_TABLES
from tillhouse.session import build_session, build_local_session
from tillhouse.sources.database import Database
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import DELIVERED_TRANSACTIONS_SCHEMA, DataFolder, Source
from tillhouse.sources.keyed import KeyedTable
from tillhouse.streaming.feeds import read_deliveries
from tillhouse.streaming.jobs import TRANSACTION_JOBS
from tillhouse.warehouse import Warehouse


class CheckFailed(RuntimeError):
    """Raised when a validation check fails."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or (
        build_local_session(args.local) if args.local else build_session()
    )
    try:
        args.run(spark, args)
    except (StepFailed, CheckFailed) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _insert(spark: SparkSession, args: Namespace) -> None:
    """Insert a delivery into the five base tables, rejecting rows that violate a key constraint."""
    base_tables = source_insert.BaseTables(Folder(spark, args.base))
    _write_or_show(
        source_insert.insert_batches(
            _build_source(spark, args), base_tables, args.delivery
        ),
        args,
    )


def _insert_hour(spark: SparkSession, args: Namespace) -> None:
    """Seed underpopulated master tables, then insert the customers and transactions for each logical hour."""
    base_tables = source_insert.BaseTables(Folder(spark, args.base))
    source_insert.insert_hours(
        _build_source(spark, args), base_tables, args.hour, args.through or args.hour
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load landed CSV files into staging for the day before each logical date."""
    warehouse = Warehouse(spark, args.warehouse)
    days = get_processing_dates(*_get_date_range(args))
    _write_or_show(
        landing_loads.load_folders(
            Folder(spark, args.landing), warehouse, days, args.policy
        ),
        args,
    )


def _dimensions(spark: SparkSession, args: Namespace) -> None:
    """Rebuild each dimension table atomically."""
    warehouse = Warehouse(spark, args.warehouse)
    if failed := rebuild_dimensions(warehouse, warehouse):
        raise CheckFailed(f"not rebuilt: {', '.join(failed)}")


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Update the recovered fact table, which defers sales of late-arriving products instead of dropping them."""
    warehouse = Warehouse(spark, args.warehouse)
    LateProductFact(warehouse).process(
        warehouse, get_processing_dates(*_get_date_range(args))
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest source data into landing and staging for the day before each logical date."""
    _print_steps(
        ingest_range(
            _build_source(spark, args),
            Warehouse(spark, args.warehouse),
            *_get_date_range(args),
            _build_run_options(args),
        )
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dimensions and load the fact table and marts for the day before each logical date."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_steps(
        Transform(warehouse, warehouse, _build_run_options(args), args.as_of).run(
            get_processing_dates(*_get_date_range(args))
        )
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Ingest and transform a range of logical dates, using point-in-time data for each day."""
    _print_steps(
        backfill(
            _build_source(spark, args),
            Warehouse(spark, args.warehouse),
            *_get_date_range(args),
            _build_run_options(args),
        )
    )


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Transform the dates that the run log shows as ingested but never transformed."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_steps(
        run_log.catch_up(
            spark.read.parquet(args.runs),
            warehouse,
            warehouse,
            _build_run_options(args),
        )
    )


def _resync(spark: SparkSession, args: Namespace) -> None:
    """Reconcile staging with the source using daily checksums, and re-ingest mismatched days."""
    source = _build_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    for table in SOURCE_TABLES:
        mismatches = resync(
            source, warehouse, table, get_processing_dates(*_get_date_range(args))
        ).filter("differ")
        for row in mismatches.orderBy("date").collect():
            print(
                f"{table.name} {row.date}: {row.stored_rows} staged rows replaced by {row.expected_rows}"
            )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Recompute the marts from the stored fact and dimension tables, and fail if a stored mart differs."""
    warehouse = Warehouse(spark, args.warehouse)
    audit_df = Transform(warehouse, warehouse, as_of=args.as_of).audit(
        get_processing_dates(*_get_date_range(args))
    )
    stale_partitions = audit_df.filter("differ").orderBy("date", "mart").collect()
    if stale_partitions:
        raise CheckFailed(
            "\n".join(
                f"{row.mart} is out of date for {row.date}" for row in stale_partitions
            )
        )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Register the tables and their latest partitions in the session catalog."""
    Warehouse(spark, args.warehouse).register_in_catalog(args.database)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the listed customers from the warehouse and anonymize their sales."""
    privacy.erase_customers(
        Warehouse(spark, args.warehouse), spark.read.text(args.ids).toDF("customer_id")
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact staging partitions that have too many files, and prune the change logs."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in SOURCE_TABLES:
        print(
            f"{table.name}: {len(repairs.compact(warehouse.staging(table)))} days rewritten"
        )
    for keyed_table in filter(None, map(KeyedTable.of_log, warehouse.further_tables())):
        keyed_table.compact()
        print(f"{keyed_table.folder.name}: older versions pruned")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet transaction files arriving in a folder."""
    transactions = read_deliveries(
        Folder(spark, args.inbox), DELIVERED_TRANSACTIONS_SCHEMA
    )
    writer = TRANSACTION_JOBS[args.job](transactions, Warehouse(spark, args.warehouse))
    triggered_writer = (
        writer.trigger(processingTime=args.every)
        if args.every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start().awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    result_df = QUERIES[args.name](spark, args.data)
    _write_or_show(result_df, args)
    if args.expect_empty and not result_df.isEmpty():
        raise CheckFailed(f"{args.name} found rows")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the staging, dimension, fact and mart tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.data:
        return DataFolder(spark, args.data)
    if args.from_base:
        return source_insert.BaseTables(Folder(spark, args.from_base))
    credentials = {
        name: os.environ.get(f"TILLHOUSE_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark,
        args.jdbc_url,
        {name: value for name, value in credentials.items() if value},
    )


def _get_date_range(args: Namespace) -> tuple[date, date]:
    return args.date, args.through or args.date


def _build_run_options(args: Namespace) -> RunOptions:
    url = os.environ.get("TILLHOUSE_ALERT_URL")
    alert = make_webhook_alert(url) if url else log_alert
    return RunOptions(
        append=args.append, resume=args.resume, retries=args.retries, alert=alert
    )


def _print_steps(steps: Sequence[Step]) -> None:
    print(
        "\n".join(
            f"{step.name}: {min(step.days)} to {max(step.days)}" for step in steps
        )
        or "nothing to do"
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    warehouse, source, dates, steps, as_of, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder with a raw_<table>.parquet for each source table"
    )
    source_group.add_argument("--jdbc-url", help="JDBC URL of the shops' database")
    source_group.add_argument(
        "--from-base", help="root folder of the base tables that the insert fills"
    )
    dates.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="logical date, or the first of a range",
    )
    dates.add_argument(
        "--through", type=date.fromisoformat, help="last logical date of a range"
    )
    steps.add_argument(
        "--append",
        action="store_true",
        help="add to stored days instead of replacing them",
    )
    steps.add_argument(
        "--resume", action="store_true", help="skip what earlier runs have finished"
    )
    steps.add_argument(
        "--retries",
        type=int,
        default=0,
        help="further attempts at a failed step, 3 minutes apart",
    )
    as_of.add_argument(
        "--as-of",
        action="store_true",
        help="use only the prices and names known on each day",
    )
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    insert_parser = add_command("insert", _insert, source, output)
    insert_parser.add_argument(
        "--base", required=True, help="root folder of the base tables"
    )
    insert_parser.add_argument(
        "--delivery",
        required=True,
        help="name of the delivery; repeating a name adds nothing",
    )
    insert_hour_parser = add_command("insert-hour", _insert_hour, source)
    insert_hour_parser.add_argument(
        "--base", required=True, help="root folder of the base tables"
    )
    insert_hour_parser.add_argument(
        "--hour",
        required=True,
        type=datetime.fromisoformat,
        help="such as 2025-07-21T09",
    )
    insert_hour_parser.add_argument(
        "--through", type=datetime.fromisoformat, help="last logical hour of a range"
    )
    load_parser = add_command("load", _load, warehouse, dates, output)
    load_parser.add_argument(
        "--landing",
        required=True,
        help="folder that holds staging/<table>/created_date=<day>",
    )
    load_parser.add_argument(
        "--policy",
        choices=landing_loads.LOAD_POLICIES,
        default="strict",
        help="what a bad record leads to",
    )
    add_command("dimensions", _dimensions, warehouse)
    add_command("recover", _recover, warehouse, dates)
    add_command("ingest", _ingest, source, warehouse, dates, steps)
    add_command("transform", _transform, warehouse, dates, steps, as_of)
    add_command("backfill", _backfill, source, warehouse, dates, steps)
    add_command("catch-up", _catch_up, warehouse, steps).add_argument(
        "--runs", required=True, help="the log, as Parquet"
    )
    add_command("resync", _resync, source, warehouse, dates)
    add_command("audit", _audit, warehouse, dates, as_of)
    add_command("register", _register, warehouse).add_argument(
        "--database", default="default", help="it must exist"
    )
    add_command("erase", _erase, warehouse).add_argument(
        "--ids", required=True, help="text file with one id per line"
    )
    add_command("compact", _compact, warehouse)
    stream_parser = add_command("stream", _stream, warehouse)
    stream_parser.add_argument("job", choices=TRANSACTION_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the deliveries appear"
    )
    stream_parser.add_argument(
        "--every",
        help="such as '5 minutes'; by default the job stops once it has caught up",
    )
    query_parser = add_command("query", _query, output)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    query_parser.add_argument(
        "--expect-empty",
        action="store_true",
        help="exit with status 1 if there is any row",
    )
    add_command("sql", _sql, warehouse, output).add_argument("statement")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
