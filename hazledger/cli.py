"""Jobs and queries for dangerous-goods reporting."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazledger.analytics.dashboard import TILES, Dashboard
from hazledger.named import get_named_queries
from hazledger.plans import audit, incremental, log_archive
from hazledger.plans.last_run import LastRun, IncrementalUpdateError
from hazledger.plans.refresh import RefreshError, refresh
from hazledger.reports.tables import PUBLISHED_TABLES
from hazledger.reports.views import PublishedReports, Reports
from hazledger.session import build_session
from hazledger.settings import Settings
from hazledger.sources.catalog import register_views
from hazledger.sources.extracts import Sources, get_extract_path
from hazledger.sources.schemas import SchemaError
from hazledger.sources.store import LostPartitionsError, Store
from hazledger.streaming.feeds import FEEDS
from hazledger.streaming.intake import IngestionPipeline
from hazledger.streaming.runner import StreamRunner

logger = logging.getLogger("hazledger")

Arguments = argparse.Namespace
AUDITS = {
    "months": audit.advance_by_month,
    "orders": audit.advance_by_order,
    "summary": audit.advance_summary_by_month,
}


def _settings(args: Arguments) -> Settings:
    overrides = {}
    for field in fields(Settings):
        value = getattr(args, field.name, None)
        if value is not None:
            overrides[field.name] = tuple(value) if isinstance(value, list) else value
    return Settings(**overrides)


def _load_sources(spark: SparkSession, args: Arguments) -> Sources:
    if args.catalog or args.table:
        sources = Sources.from_catalog(spark, args.sources, dict(args.table))
    else:
        sources = Sources.from_folder(spark, args.sources)
    if args.log_archive:
        return sources.replacing(
            tran_log=log_archive.read_archive_window(
                Store(spark, args.log_archive), _settings(args)
            )
        )
    return sources


def _reports(spark: SparkSession, args: Arguments) -> Reports:
    return Reports(_load_sources(spark, args), _settings(args))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=60)


def run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Run a full refresh of the dashboard tables, and of the order totals if the target maintains them."""
    store = Store(spark, args.target)
    tables = [
        table for table in PUBLISHED_TABLES if not args.only or table.name in args.only
    ]
    refresh(_reports(spark, args), store, tables, args.resume, record_run=True)
    if args.register:
        register_views(store, tables, args.register)


def run_advance(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the shipping table, order totals and shipment summary since the last run."""
    reports = _reports(spark, args)
    store = Store(spark, args.target)
    last_run = (
        LastRun(args.last_run_date)
        if args.last_run_date
        else LastRun.load(store, reports.settings)
    )
    if not store.keeps(incremental.ORDER_TOTALS):
        incremental.rebuild_order_totals(store)
    changes = AUDITS[args.audit](reports, store, last_run)
    _write_or_show(
        (
            changes.where("action != 'unchanged'")
            if args.audit == "orders"
            else changes.orderBy("tran_date")
        ),
        args,
    )


def run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the given months of the shipping table and its downstream tables."""
    changes = audit.audit_backfill(
        _reports(spark, args), Store(spark, args.target), args.month
    )
    _write_or_show(changes.orderBy("tran_date"), args)


def run_merge_declarations(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of hazard declarations into the stored product attributes."""
    store = Store(spark, args.target)
    declarations = _load_sources(spark, args)["hazmat_classification"]
    if args.audit or args.output:
        _write_or_show(
            audit.audit_attribute_merge(store, declarations).where(
                "action != 'unchanged'"
            ),
            args,
        )
    else:
        incremental.merge_product_attributes(store, declarations)


def run_archive_log(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of log rows into the monthly archive."""
    log_archive.archive_log(
        Store(spark, args.target), _load_sources(spark, args)["tran_log"]
    )


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming log files into tables. Without --run-date, pick dates have no upper bound."""
    reports = Reports(
        _load_sources(spark, args),
        replace(_settings(args), open_ended=args.run_date is None),
    )
    runner = StreamRunner(Store(spark, args.target), args.interval)
    feeds = [FEEDS[name]() for name in set(args.feeds)]
    pipeline = IngestionPipeline(
        args.log or get_extract_path(args.sources, "tran_log"), reports, runner, feeds
    ).start(args.recheck)
    if args.interval:
        pipeline.wait()


def run_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Run the dashboard tile queries, or ad hoc SQL, against the published tables."""
    dashboard = Dashboard(Store(spark, args.target))
    filters: dict[str, list[str]] = {}
    for dimension, value in args.filter:
        filters.setdefault(dimension, []).append(value)
    _write_or_show(
        dashboard.sql(args.sql) if args.sql else dashboard.page(filters, args.tiles),
        args,
    )


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    query = get_named_queries()[args.name]
    options = {name: _parse_json_or_text(value) for name, value in args.option}
    if query.__module__.startswith("hazledger.streaming"):
        result = query(spark, args.sources, _settings(args), **options)
    elif args.published:
        published = PublishedReports(
            _load_sources(spark, args), _settings(args), Store(spark, args.published)
        )
        result = query(spark, published, **options)
    else:
        result = query(spark, _reports(spark, args), **options)
    _write_or_show(result, args)


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    sources, archive, target, settings, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    sources.add_argument("--sources", required=True, help="folder of Parquet extracts")
    sources.add_argument(
        "--catalog",
        action="store_true",
        help="take --sources as a namespace of the catalog",
    )
    sources.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SOURCE=QUALIFIED.NAME",
        help="a source that the catalog has under another name; implies --catalog",
    )
    archive.add_argument(
        "--log-archive",
        metavar="ROOT",
        help="read the log from the target of archive-log",
    )
    target.add_argument(
        "--target", required=True, help="root folder of the stored tables"
    )
    settings.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    settings.add_argument(
        "--months", type=int, help="length of the shipping window; default: 24"
    )
    settings.add_argument("--pick-type", help="movement type of a pick")
    settings.add_argument(
        "--order-types", type=int, nargs="+", help="order types of customer orders"
    )
    settings.add_argument(
        "--warehouse-ids", nargs="+", help="warehouses whose bins are reported"
    )
    settings.add_argument(
        "--live-status", help="catalog status of the products in the supplier report"
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result; default: print its first rows",
    )
    output.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )
    output.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    return sources, archive, target, settings, output


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    sources, archive, target, settings, output = _build_parent_parsers()
    parser = argparse.ArgumentParser(prog="hazledger", description=__doc__)
    parser.set_defaults(log_archive=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    command = add_command("refresh", run_refresh, sources, archive, target, settings)
    command.add_argument(
        "--only", nargs="+", choices=[table.name for table in PUBLISHED_TABLES]
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that the last refresh finished",
    )
    command.add_argument(
        "--register",
        metavar="NAMESPACE",
        help="also give the tables views in the catalog",
    )

    command = add_command(
        "advance", run_advance, sources, archive, target, settings, output
    )
    command.add_argument(
        "--last-run-date",
        type=date.fromisoformat,
        help="ignore the record; reads the whole log",
    )
    command.add_argument(
        "--audit",
        choices=list(AUDITS),
        default="months",
        help="how to list the changes",
    )

    command = add_command(
        "backfill", run_backfill, sources, archive, target, settings, output
    )
    command.add_argument("month", type=_parse_month, nargs="+", metavar="YYYY-MM")

    command = add_command(
        "merge-declarations", run_merge_declarations, sources, target, output
    )
    command.add_argument(
        "--audit", action="store_true", help="list the inserted and updated rows"
    )

    add_command("archive-log", run_archive_log, sources, target)

    command = add_command("stream", run_stream, sources, target, settings)
    command.add_argument("feeds", nargs="+", choices=list(FEEDS))
    command.add_argument(
        "--log", help="folder in which log files arrive; default: that in --sources"
    )
    command.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and stop"
    )
    command.add_argument(
        "--recheck",
        action="store_true",
        help="first match all stored picks with the sources again",
    )

    command = add_command("dashboard", run_dashboard, target, output)
    command.add_argument("--tiles", nargs="+", choices=list(TILES), default=list(TILES))
    command.add_argument(
        "--filter",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="DIMENSION=VALUE",
    )
    command.add_argument(
        "--sql", help="a statement over the five tables, in place of the tiles"
    )

    command = add_command("query", run_query, sources, settings, output)
    command.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    command.add_argument(
        "--published",
        metavar="ROOT",
        help="read the reports from the target of a refresh",
    )
    command.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=JSON",
    )

    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(f"hazledger {args.command}"), args)
    except (
        SchemaError,
        RefreshError,
        LostPartitionsError,
        IncrementalUpdateError,
    ) as error:
        logger.error("%s", error, exc_info=isinstance(error, RefreshError))
        return 1
    return 0
