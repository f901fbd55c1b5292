"""Run the jobs and reports from the command line or through ``spark-submit``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from forecourt.analytics import queries as analytics
from forecourt.errors import ConstraintError, ForecourtError, IncompleteFileError
from forecourt.estimates import queries as estimates
from forecourt.estimates import summaries
from forecourt.jobs import (
    address_book,
    clean_layer,
    corrections,
    customer_merge,
    erasure,
    exchange,
    incremental,
    landing,
    landing_repair,
    marts,
    raw_layer,
    refresh,
)
from forecourt.jobs import queries as trial_runs
from forecourt.learning import queries as learning
from forecourt.matching import queries as matching
from forecourt.quality import queries as quality
from forecourt.rules import FOLDED, LENIENT, STRICT
from forecourt.session import build_session
from forecourt.sources.database import Database
from forecourt.sources.scratch import temporary_scratch
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import addresses, sales, service
from forecourt.streaming.sinks import read_table_stream

log = logging.getLogger("forecourt")

REPORTS = {
    name: function
    for module in (trial_runs, quality, analytics, matching, estimates, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

EXTRA_TABLES = {
    marts.LATEST_ADDRESS_MART: marts.refresh_latest_address_mart,
    marts.WORKLIST: marts.export_worklist,
    address_book.ADDRESS_HISTORY: address_book.refresh_address_history,
    corrections.SURVIVING_SALES: corrections.remove_double_entries,
    corrections.MASTER_IDS: corrections.refresh_master_ids,
    customer_merge.MERGED_CUSTOMERS: customer_merge.merge_customers,
    corrections.FLAGGED_TICKETS: corrections.flag_tickets_as_entered,
    summaries.SERVICE_SKETCHES: summaries.refresh_service_sketches,
    summaries.SOLD_VIN_FILTER: summaries.refresh_sold_vin_filter,
}

# Maps each streaming table to its job and the raw tables it streams from.
STREAMS = {
    addresses.CURRENT_ADDRESSES.name: (
        addresses.follow_current_addresses,
        ["customer_addresses_raw"],
    ),
    sales.LIVE_SALES_SUMMARY: (sales.follow_summary, ["sales_raw"]),
    sales.SALES_QUALITY.name: (sales.follow_quality, ["sales_raw"]),
    service.SERVICE_PRIORITIES.name: (service.follow_priorities, ["after_sales_raw"]),
    service.CURRENT_TICKETS.name: (service.follow_tickets, ["after_sales_raw"]),
    service.ORPHAN_VEHICLES.name: (
        service.follow_orphans,
        ["after_sales_raw", "sales_raw"],
    ),
}

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def set_up(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Recreate the raw layer from Parquet exports or from a database."""
    if args.database:
        return exchange.import_raw_layer(
            _database(warehouse, args), warehouse, args.tables
        )
    exports = Warehouse(warehouse.spark, args.exports)
    return raw_layer.set_up_raw_layer(
        warehouse, {name: exports.read(name) for name in args.tables}
    )


def land(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest one day's address file, or all address files, into the landing table."""
    if args.job is None:
        return landing.ingest_daily_file(warehouse, args.folder, args.date).report
    result = args.job(warehouse, args.folder)
    if args.job is landing.backfill and result.refused:
        raise IncompleteFileError(
            "; ".join(f"{name} {reason}" for name, reason in result.refused.items())
        )
    return result.report.orderBy("source_file")


def land_in_database(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest address files into a database's landing table."""
    inserted_rows = exchange.land_in_database(
        warehouse, _database(warehouse, args), args.folder, args.files
    )
    return inserted_rows.groupBy("source_file").count().orderBy("source_file")


def repair_landing(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Remove duplicate rows that repeated loads left in the landing table."""
    repaired = landing_repair.repair_landing_table(warehouse).filter("removed_rows > 0")
    return repaired.groupBy("source_file").sum("removed_rows").orderBy("source_file")


def erase(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Erase the personal data of customers who were last active before a cutoff date."""
    erasure.erase_inactive_customers(warehouse, args.before)
    return refresh.count_rows(warehouse, [erasure.ERASED_CUSTOMERS])


def merge_addresses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Upsert the address files into the address book, keeping the latest version of each id."""
    return address_book.merge_files(warehouse, args.folder).groupBy("outcome").count()


def clean(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the clean layer and the data quality reports."""
    rules = replace(args.rules, reads_free_dates=args.free_dates)
    clean_layer.refresh_clean_layer(
        warehouse, rules, fail_on_unreadable_price=args.fail_on_price
    )
    clean_layer.refresh_quality_reports(warehouse, rules, cleaned_by=rules)
    return clean_layer.clean_layer_metrics(warehouse)


def build_marts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the clean layer (strict rules by default) and both marts, then preview the marts."""
    if not args.only_if_sound:
        refresh.refresh_datamart(warehouse, rules=args.rules)
        return marts.preview_marts(warehouse)
    clean_layer.refresh_clean_layer(warehouse, args.rules)
    build_rows = partial(marts.rows_from_clean, rules=args.rules)
    if (
        failures := marts.refresh_marts_if_valid(warehouse, rows=build_rows)
        .filter("violations > 0")
        .collect()
    ):
        raise ConstraintError(
            "; ".join(
                f"{row.mart}: {row.violations} x {row.rule_name}" for row in failures
            )
        )
    return marts.preview_marts(warehouse)


def update(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally update the published marts and any stored orphan flags from new raw rows."""
    incremental.update_sales_mart(warehouse, args.since)
    incremental.update_activity_mart(warehouse, args.since)
    if warehouse.exists(corrections.FLAGGED_TICKETS):
        corrections.recheck_orphans(warehouse)
    return refresh.count_rows(warehouse, [mart.name for mart in marts.MARTS])


def refresh_all(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the full pipeline, from file ingestion to the marts."""
    return refresh.run_full_refresh(warehouse, args.folder)


def audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Count the rows of the clean tables and the marts."""
    return refresh.count_rows(warehouse)


def build_table(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild one of the tables that a refresh does not cover."""
    EXTRA_TABLES[args.table](warehouse)
    return refresh.count_rows(warehouse, [args.table])


def report(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Show or save a report or a job's dry-run output without modifying the warehouse."""
    result = REPORTS[args.name](warehouse.spark, warehouse.root)
    return result.write.parquet(args.output) if args.output else result


def export(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Export tables to a database, or to a Spark catalog namespace and audit them there."""
    if args.database:
        return exchange.export_to_database(
            warehouse, _database(warehouse, args), args.tables
        )
    exchange.export_to_catalog(warehouse, args.namespace, args.tables)
    return exchange.audit_catalog(warehouse.spark, args.namespace, args.tables)


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest address files that have not been processed yet."""
    addresses.start_file_ingestion(
        warehouse, args.folder, args.every
    ).awaitTermination()


def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Update a streaming table from the Parquet files that arrive under FEEDS/<raw table>/."""
    job, source_tables = STREAMS[args.table]
    streams = [
        read_table_stream(warehouse.spark, table, f"{args.feeds}/{table}")
        for table in source_tables
    ]
    job(warehouse, *streams, args.every).awaitTermination()


def _database(warehouse: Warehouse, args: Namespace) -> Database:
    options = json.loads(Path(args.database).read_text())
    return Database(warehouse.spark, options.pop("url"), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    database_kwargs = {
        "metavar": "FILE",
        "help": "a JSON file with the JDBC url, user, password and so on",
    }
    interval_kwargs = {"help": 'keep running, with an interval such as "5 minutes"'}

    def add_command(
        name: str, action: Command, reads_drop_folder: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if reads_drop_folder:
            subparser.add_argument(
                "folder", help="the drop folder of the address files"
            )
        return subparser

    subparser = add_command("setup", set_up)
    subparser.add_argument("--tables", nargs="+", default=raw_layer.EXPORTED_TABLES)
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--exports", metavar="FOLDER", help="a folder of <table>.parquet exports"
    )
    source.add_argument("--database", **database_kwargs)

    mode = add_command(
        "land", land, reads_drop_folder=True
    ).add_mutually_exclusive_group()
    mode.add_argument(
        "--date", type=date.fromisoformat, help="YYYYMMDD; today by default"
    )
    for flag, job in (
        ("--backfill", landing.backfill),
        ("--all", landing.land_files),
        ("--append", landing.append_files),
        ("--reload", landing.reload_files),
    ):
        mode.add_argument(
            flag,
            dest="job",
            action="store_const",
            const=job,
            help=_docstring_summary(job),
        )

    subparser = add_command(
        "land-in-database", land_in_database, reads_drop_folder=True
    )
    subparser.add_argument("--database", required=True, **database_kwargs)
    subparser.add_argument(
        "--files", nargs="+", help="the names of the files; all by default"
    )

    add_command("repair-landing", repair_landing)
    add_command("erase", erase).add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    add_command("merge-addresses", merge_addresses, reads_drop_folder=True)

    subparser = add_command("clean", clean)
    subparser.add_argument(
        "--lenient", dest="rules", action="store_const", const=LENIENT, default=STRICT
    )
    subparser.add_argument(
        "--fail-on-price", action="store_true", help="stop at an unreadable price"
    )
    subparser.add_argument(
        "--free-dates", action="store_true", help="read birth dates in any spelling"
    )

    subparser = add_command("marts", build_marts)
    subparser.add_argument(
        "--only-if-sound",
        action="store_true",
        help="keep the old mart if any row breaks a constraint",
    )
    subparser.add_argument(
        "--folded",
        dest="rules",
        action="store_const",
        const=FOLDED,
        default=STRICT,
        help="compare texts ignoring case and accents",
    )
    add_command("update", update).add_argument(
        "--since", type=datetime.fromisoformat, required=True
    )
    add_command("refresh", refresh_all, reads_drop_folder=True)
    add_command("audit", audit)
    add_command("build", build_table).add_argument("table", choices=EXTRA_TABLES)

    report_parsers = add_command("report", report).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in REPORTS.items():
        subparser = report_parsers.add_parser(name, help=_docstring_summary(function))
        subparser.add_argument(
            "--output", help="a new folder to save all rows in, as Parquet"
        )

    subparser = add_command("export", export)
    subparser.add_argument("--tables", nargs="+", default=refresh.DERIVED_TABLES)
    target = subparser.add_mutually_exclusive_group(required=True)
    target.add_argument("--database", **database_kwargs)
    target.add_argument("--namespace")

    add_command("watch", watch, reads_drop_folder=True).add_argument(
        "--every", **interval_kwargs
    )
    subparser = add_command("follow", follow)
    subparser.add_argument("table", choices=STREAMS)
    subparser.add_argument("feeds", metavar="FEEDS")
    subparser.add_argument("--every", **interval_kwargs)
    return parser


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            if (
                result := args.action(Warehouse(spark, args.warehouse), args)
            ) is not None:
                result.show(100, truncate=False)
    except ForecourtError as error:
        log.error("%s", error)
        return 1
    return 0
