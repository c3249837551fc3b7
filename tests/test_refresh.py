from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from hazledger import PublishedReports, Reports, Store
from hazledger.named import get_named_queries, build_standalone_sql
from hazledger.plans.journal import RefreshJournal
from hazledger.plans.refresh import RefreshError, refresh
from hazledger.reports.tables import (
    PUBLISHED_TABLES,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
)
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources import scratch
from hazledger.sources.catalog import register_views
from hazledger.sources.schemas import SchemaError
from tests.builders import make_reports
from tests.comparison import assert_matches_sql, assert_rows_equal

JANUARY_SETTINGS = replace(PINNED_SETTINGS, run_date=date(2024, 1, 31))
REPORT_NAMES = [table.name for table in PUBLISHED_TABLES]
# The first pick falls only in January's reporting window, and the second only in February's.
LOG_ROWS = [
    {"tran_qty": 1, "start_tran_date": datetime(2022, 2, 10)},
    {"tran_qty": 2, "start_tran_date": datetime(2024, 2, 10)},
]


class SummaryFailingStore(Store):
    """A store that injects a task failure when writing the shipment summary."""

    def replace(self, table, rows):
        if table is SHIPMENT_SUMMARY:
            rows = rows.where(
                assert_true(col("Total_hazmat") < 0, "disk full").isNull()
            )
        super().replace(table, rows)


def test_resume_rebuilds_only_unfinished_tables(spark, store):
    february_reports = make_reports(spark, tran_log=LOG_ROWS)
    assert (
        refresh(make_reports(spark, JANUARY_SETTINGS, tran_log=LOG_ROWS), store)
        == REPORT_NAMES
    )

    with pytest.raises(RefreshError, match="maintable"):
        refresh(
            february_reports,
            SummaryFailingStore(spark, store.root),
            resume=True,
            concurrency=1,
        )
    assert_rows_equal(store.read(SHIPPING_DETAILS).select("tran_qty"), [(2,)])
    assert_rows_equal(store.read(SHIPMENT_SUMMARY).select("tran_qty"), [(1,)])

    assert refresh(february_reports, store, resume=True) == REPORT_NAMES[2:]
    assert_rows_equal(store.read(SHIPMENT_SUMMARY).select("tran_qty"), [(2,)])
    assert refresh(february_reports, store, resume=True) == []

    store.replace(SHIPPING_DETAILS, make_reports(spark).shipping)
    assert refresh(february_reports, store, resume=True) == [
        SHIPPING_DETAILS.name,
        SHIPMENT_SUMMARY.name,
    ]


def test_summary_is_skipped_when_upstream_shipping_table_fails(spark, store):
    sources = make_reports(spark).sources
    failing_log_df = sources["tran_log"].where(
        "assert_true(tran_qty < 0, 'bad block') IS NULL"
    )
    with pytest.raises(RefreshError, match=SHIPPING_DETAILS.name):
        refresh(
            Reports(sources.replacing(tran_log=failing_log_df), PINNED_SETTINGS), store
        )
    missing_tables = [
        table.name for table in PUBLISHED_TABLES if not store.exists(table)
    ]
    assert SHIPMENT_SUMMARY.name in missing_tables
    assert (
        refresh(Reports(sources, PINNED_SETTINGS), store, resume=True) == missing_tables
    )


def test_refresh_is_idempotent_and_cleans_up_temporary_files(
    spark, store, messy_dir, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(scratch_dir))
    reports = Reports.from_folder(spark, messy_dir, PINNED_SETTINGS)
    refresh(reports, store)
    first_run_rows = {table: store.read(table).collect() for table in PUBLISHED_TABLES}
    assert refresh(reports, store) == REPORT_NAMES
    for table, rows in first_run_rows.items():
        assert_rows_equal(store.read(table), rows)
    assert list(scratch_dir.iterdir()) == []
    assert {path.name for path in Path(store.root).iterdir() if path.is_dir()} == {
        f"table={name}" for name in REPORT_NAMES
    }


def test_queries_on_published_tables_match_sql_without_source_log(
    spark, store, messy_dir
):
    reports = Reports.from_folder(spark, messy_dir, PINNED_SETTINGS)
    refresh(reports, store)
    empty_sources = {
        name: reports.sources[name].limit(0)
        for name in ("tran_log", "inventory_quantity", "product")
    }
    published_reports = PublishedReports(
        reports.sources.replacing(**empty_sources), PINNED_SETTINGS, store
    )
    for name in (
        "supplier_scorecard",
        "rolling_warehouse_volume",
        "location_report_preview",
    ):
        assert_matches_sql(
            get_named_queries()[name](spark, published_reports),
            build_standalone_sql(name),
            messy_dir,
        )


def test_every_published_table_has_catalog_view_even_when_empty(spark, store):
    register_views(store, PUBLISHED_TABLES, "published")
    for table in PUBLISHED_TABLES:
        view_df = spark.table(f"published.{table.name}")
        assert view_df.dtypes == list(table.columns.items()) and view_df.isEmpty()
    refresh(make_reports(spark), store)
    for table in PUBLISHED_TABLES:
        view_df = spark.table(f"published.{table.name}")
        assert view_df.dtypes == list(table.columns.items())
        assert_rows_equal(view_df, store.read(table))


def test_nothing_is_written_when_last_report_has_invalid_source_schema(spark, store):
    sources = make_reports(spark).sources
    with pytest.raises(SchemaError, match="supplier_part.isactive is missing"):
        refresh(
            Reports(
                sources.replacing(
                    supplier_part=sources["supplier_part"].drop("isactive")
                ),
                PINNED_SETTINGS,
            ),
            store,
        )
    assert not Path(store.root).exists()


class TestJournal:
    @pytest.fixture(autouse=True)
    def finished_shipping(self, store):
        RefreshJournal(store, PINNED_SETTINGS, resume=False).mark_finished(
            SHIPPING_DETAILS
        )

    def test_entry_persists_across_runs(self, store):
        assert RefreshJournal(store, PINNED_SETTINGS, resume=True).is_finished(
            SHIPPING_DETAILS
        )

    @pytest.mark.parametrize(
        "other", [JANUARY_SETTINGS, replace(PINNED_SETTINGS, order_types=(38,))]
    )
    def test_entry_is_ignored_when_settings_differ(self, store, other):
        assert not RefreshJournal(store, other, resume=True).is_finished(
            SHIPPING_DETAILS
        )

    def test_new_refresh_for_same_date_clears_entry(self, store):
        RefreshJournal(store, PINNED_SETTINGS, resume=False)
        assert not RefreshJournal(store, PINNED_SETTINGS, resume=True).is_finished(
            SHIPPING_DETAILS
        )

    def test_truncated_journal_is_treated_as_empty(self, store):
        journal_path = Path(store.root, "_refresh.json")
        journal_path.write_text(journal_path.read_text()[:20])
        assert not RefreshJournal(store, PINNED_SETTINGS, resume=True).is_finished(
            SHIPPING_DETAILS
        )
