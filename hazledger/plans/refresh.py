"""Full refresh of the dashboard tables from the sources, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from concurrent.futures import Future, wait
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame

from hazledger.plans.incremental import rebuild_order_totals_if_present
from hazledger.plans.journal import RefreshJournal
from hazledger.plans.last_run import LastRun
from hazledger.reports.shipping import SHIPPING_SOURCES, build_shipment_summary
from hazledger.reports.stock import (
    BIN_SOURCES,
    STOCK_SOURCES,
    build_inventory_by_location,
)
from hazledger.reports.suppliers import SUPPLIER_SOURCES
from hazledger.reports.tables import (
    INVENTORY_BY_LOCATION,
    PUBLISHED_TABLES,
    QUANTITY_ON_HAND,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
    SUPPLIER_DETAILS,
)
from hazledger.reports.views import Reports
from hazledger.session import SparkThreadPool
from hazledger.sources.scratch import staged
from hazledger.sources.store import Store, Table

logger = logging.getLogger(__name__)

SOURCES_BY_REPORT = {
    QUANTITY_ON_HAND: STOCK_SOURCES,
    INVENTORY_BY_LOCATION: STOCK_SOURCES + BIN_SOURCES,
    SHIPPING_DETAILS: SHIPPING_SOURCES,
    SUPPLIER_DETAILS: SUPPLIER_SOURCES,
    SHIPMENT_SUMMARY: (),
}
SUMMARY_INPUTS = (SHIPPING_DETAILS, INVENTORY_BY_LOCATION)


class RefreshError(RuntimeError):
    """Raised when a report fails to publish. Its table and any tables not yet started keep their previous data."""

    def __init__(self, report: str):
        super().__init__(f"the refresh stopped at report {report}")
        self.report = report


def refresh(
    reports: Reports,
    store: Store,
    tables: Collection[Table] = PUBLISHED_TABLES,
    resume: bool = False,
    concurrency: int = len(PUBLISHED_TABLES),
    record_run: bool = False,
) -> list[str]:
    """Rebuild and overwrite the tables, up to `concurrency` at a time, and return the names of those rebuilt.

    All source schemas are validated before anything is written. Requesting the shipment summary also
    publishes its two upstream tables, and any stored order totals are rebuilt with the shipping table.

    With `resume`, tables that the last refresh completed with the same settings are skipped. With `record_run`,
    the processed log deliveries are checkpointed for later incremental updates of the shipping table.
    """
    required = {*tables, *SUMMARY_INPUTS} if SHIPMENT_SUMMARY in tables else set(tables)
    reports.sources.check(
        sorted({name for table in required for name in SOURCES_BY_REPORT[table]})
    )

    journal = RefreshJournal(store, reports.settings, resume)
    if journal.is_finished(SHIPMENT_SUMMARY) and not all(
        map(journal.is_finished, SUMMARY_INPUTS)
    ):
        journal.mark_unfinished(SHIPMENT_SUMMARY)
    pending = [
        table
        for table in PUBLISHED_TABLES
        if table in required and not journal.is_finished(table)
    ]
    current_run = (
        LastRun.of(reports) if record_run and SHIPPING_DETAILS in pending else None
    )
    if SHIPPING_DETAILS in pending:
        LastRun.forget(store)
    try:
        _publish_all(reports, store, pending, journal, concurrency)
    finally:
        if current_run and journal.is_finished(SHIPPING_DETAILS):
            current_run.save(store, reports.settings)
    return [table.name for table in pending]


def _publish_all(
    reports: Reports,
    store: Store,
    pending: list[Table],
    journal: RefreshJournal,
    concurrency: int,
) -> None:
    """Publish reports concurrently so that straggler tasks do not idle the cluster. None is started after a failure."""
    futures: dict[Table, Future] = {}
    failures: list[tuple[Table, Exception]] = []
    stock_future: Future | None = None

    def build(table: Table) -> DataFrame:
        if table is SHIPPING_DETAILS:
            return reports.shipping
        if table is SUPPLIER_DETAILS:
            return reports.suppliers
        if table is SHIPMENT_SUMMARY:
            return summary_of_published(store)
        stock = stock_future.result() if stock_future else reports.stock
        if table is INVENTORY_BY_LOCATION:
            return build_inventory_by_location(
                stock, reports.product_attributes, reports.locations
            )
        return stock

    def publish(table: Table) -> None:
        if table is SHIPMENT_SUMMARY:
            wait(
                [
                    futures[upstream]
                    for upstream in SUMMARY_INPUTS
                    if upstream in futures
                ]
            )
        if failures:
            return
        start_time = time.monotonic()
        try:
            store.replace(table, build(table))
            if table is SHIPPING_DETAILS:
                rebuild_order_totals_if_present(store)
            journal.mark_finished(table)
            elapsed = time.monotonic() - start_time
            logger.info(
                "published %s for %s in %.1f s",
                table.name,
                reports.settings.run_date,
                elapsed,
            )
        except Exception as error:
            failures.append((table, error))

    with ExitStack() as stack, SparkThreadPool(store.spark, concurrency) as pool:
        if QUANTITY_ON_HAND in pending and INVENTORY_BY_LOCATION in pending:
            stock_future = pool.submit(
                lambda: stack.enter_context(staged(store.spark, reports.stock, "stock"))
            )
        for table in pending:
            futures[table] = pool.submit(publish, table)
    if failures:
        table, error = failures[0]
        raise RefreshError(table.name) from error


def summary_of_published(store: Store) -> DataFrame:
    """Build the shipment summary from the published shipping and inventory-by-location tables."""
    return build_shipment_summary(
        store.read(SHIPPING_DETAILS), store.read(INVENTORY_BY_LOCATION)
    )


def describe_published(store: Store) -> DataFrame:
    """Return the row, column and distinct item counts of each published table, computed from its files."""

    def describe_table(table: Table) -> DataFrame:
        df = (
            store.spark.read.parquet(store.path(table))
            if store.exists(table)
            else store.read(table)
        )
        item_col = "item_number" if "item_number" in table.columns else "SprID"
        return df.selectExpr(
            f"'{table.name}' AS report",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"count(DISTINCT {item_col}) AS item_count",
        )

    return reduce(DataFrame.unionByName, map(describe_table, PUBLISHED_TABLES))
