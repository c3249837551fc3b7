"""Audited maintenance jobs that report their changes by comparing the stored tables before and after the run.

Table-level and month-level audits keep only counts and are cheap enough for every run. Row-level audits first
snapshot the compared columns to scratch storage. For the wide shipment summary, the snapshot holds only each
row's hash and total.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazledger.operators.grouping import summarize
from hazledger.plans import incremental
from hazledger.plans.incremental import ORDER_TOTALS, PRODUCT_ATTRIBUTES
from hazledger.plans.last_run import LastRun
from hazledger.plans.refresh import refresh
from hazledger.reports.tables import (
    MERGED_ATTRIBUTES,
    PUBLISHED_TABLES,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
)
from hazledger.reports.views import Reports
from hazledger.sources.scratch import materialize
from hazledger.sources.store import Store, Table


def count_published_rows(store: Store, column: str) -> DataFrame:
    """Snapshot the current row count of each `report` into `column`. Tables that were never written count as 0."""

    def count_rows(table: Table) -> DataFrame:
        return store.read_or_empty(table).selectExpr(
            f"'{table.name}' AS report", f"count(*) AS {column}"
        )

    return materialize(
        reduce(DataFrame.unionByName, map(count_rows, PUBLISHED_TABLES)), "sizes"
    )


def audit_resumed_refresh(reports: Reports, store: Store) -> DataFrame:
    """Resume an interrupted refresh and return each report's before and after row counts and whether it was rebuilt."""
    counts_before = count_published_rows(store, "rows_at_stop")
    rebuilt_tables = refresh(reports, store, resume=True)
    counts = counts_before.join(count_published_rows(store, "rows_after"), "report")
    return counts.withColumn("rebuilt_on_restart", col("report").isin(rebuilt_tables))


def advance_by_month(
    reports: Reports, store: Store, last_run: LastRun | None = None
) -> DataFrame:
    """Incrementally update the shipping table and return before, added, removed and after row counts per month.

    Only expired rows are deleted, so the added count is derived from the other three without a row-level diff.
    """
    stored = summarize(
        store.read(SHIPPING_DETAILS), "tran_date", rows_before="count(*)"
    )
    expired = summarize(
        incremental.read_expired_picks(store, reports.settings),
        "tran_date",
        rows_removed="count(*)",
    )
    before = materialize(stored.join(expired, "tran_date", "left"), "before")
    incremental.advance(reports, store, last_run)
    after = summarize(store.read(SHIPPING_DETAILS), "tran_date", rows_after="count(*)")
    monthly_counts = before.join(after, "tran_date", "full").fillna(0)
    rows_added_expr = "rows_after - rows_before + rows_removed AS rows_added"
    return monthly_counts.selectExpr(
        "tran_date", "rows_before", rows_added_expr, "rows_removed", "rows_after"
    )


def advance_by_order(
    reports: Reports, store: Store, last_run: LastRun | None = None
) -> DataFrame:
    """Incrementally update shipping and order totals, and return each order's old total, new total and `action`."""
    before = materialize(
        _values(store, ORDER_TOTALS, ["Total_hazmat"], "old"), "before"
    )
    incremental.advance(reports, store, last_run)
    diff = _diff_snapshots(
        before, _values(store, ORDER_TOTALS, ["Total_hazmat"], "new")
    )
    return diff.selectExpr(
        "key.*",
        "old.Total_hazmat AS old_total",
        "new.Total_hazmat AS new_total",
        "action",
    )


def advance_summary_by_month(
    reports: Reports, store: Store, last_run: LastRun | None = None
) -> DataFrame:
    """Run an incremental update and count the inserted, deleted and updated shipment summary rows per month."""
    before = materialize(_snapshot_summary_totals(store, "old"), "before")
    incremental.advance(reports, store, last_run)
    return summarize(
        _diff_snapshots(before, _snapshot_summary_totals(store, "new")),
        "key.tran_date",
        rows_before="count(old)",
        rows_added="count_if(action = 'inserted')",
        rows_removed="count_if(action = 'deleted')",
        rows_corrected="count_if(action = 'updated')",
        rows_after="count(new)",
    )


def audit_backfill(
    reports: Reports, store: Store, months: Collection[date]
) -> DataFrame:
    """Backfill `months` and return each stored month's rebuilt flag, before and after row counts, and total units."""
    stored = summarize(
        store.read_or_empty(SHIPPING_DETAILS), "tran_date", rows_before="count(*)"
    )
    before = materialize(stored, "before")
    incremental.backfill_shipping(reports, store, months)
    after = summarize(
        store.read(SHIPPING_DETAILS),
        "tran_date",
        rows_after="count(*)",
        units_after="sum(tran_qty)",
    )
    is_rebuilt = (
        col("tran_date")
        .isin([month.replace(day=1) for month in months])
        .alias("rebuilt")
    )
    counts = after.join(before, "tran_date", "left").fillna(0, "rows_before")
    return counts.select(
        "tran_date", is_rebuilt, "rows_before", "rows_after", "units_after"
    )


def audit_attribute_merge(store: Store, declarations: DataFrame) -> DataFrame:
    """Merge declarations into the product attributes and return every stored row with the `action` applied to it."""
    before = materialize(
        _values(store, PRODUCT_ATTRIBUTES, MERGED_ATTRIBUTES, "old"), "before"
    )
    incremental.merge_product_attributes(store, declarations)
    diff = _diff_snapshots(
        before, _values(store, PRODUCT_ATTRIBUTES, MERGED_ATTRIBUTES, "new")
    )
    return diff.selectExpr("key.*", "new.*", "action")


def _values(
    store: Store, table: Table, columns: Collection[str], name: str
) -> DataFrame:
    """Read a table as a `key` struct and a `name` struct of `columns`. Structs make the comparisons null-safe."""
    other_cols = (column for column in table.columns if column not in columns)
    key_sql = ", ".join(table.key or other_cols)
    values_sql = ", ".join(columns)
    return store.read_or_empty(table).selectExpr(
        f"struct({key_sql}) AS key", f"struct({values_sql}) AS {name}"
    )


def _snapshot_summary_totals(store: Store, name: str) -> DataFrame:
    """Read the summary totals like `_values`, but keyed by month and a 128-bit hash of the other columns."""
    # xxhash64 skips nulls, so without the null flags a value moving to an adjacent column would not change the hash.
    hash_args = ", ".join(
        f"isnull({column}), {column}"
        for column in SHIPMENT_SUMMARY.columns
        if column != "Total_hazmat"
    )
    key_expr = f"struct(tran_date, xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low) AS key"
    return store.read_or_empty(SHIPMENT_SUMMARY).selectExpr(
        key_expr, f"struct(Total_hazmat) AS {name}"
    )


def _diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN old = new THEN 'unchanged'
        ELSE 'updated'
    END"""
    return before.join(after, "key", "full").withColumn("action", expr(action_expr))
