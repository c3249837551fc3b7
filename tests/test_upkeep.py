"""Incremental jobs are idempotent and produce the same tables as a full rebuild."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazledger import Reports, Store
from hazledger.plans import incremental, log_archive
from hazledger.plans.incremental import ORDER_TOTALS, PRODUCT_ATTRIBUTES
from hazledger.plans.listing import STOCK_LISTING, export_listing
from hazledger.plans.refresh import refresh
from hazledger.reports.shipping import aggregate_order_activity, build_shipment_summary
from hazledger.reports.tables import SHIPMENT_SUMMARY, SHIPPING_DETAILS
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.schemas import SOURCE_COLUMNS
from tests.builders import make_arrow_table, make_reports, make_source_tables
from tests.comparison import assert_rows_equal

JANUARY_SETTINGS = replace(PINNED_SETTINGS, run_date=date(2024, 1, 31))


@pytest.fixture(scope="module")
def reports(spark, messy_dir):
    return Reports.from_folder(spark, messy_dir, PINNED_SETTINGS)


def make_filtered_reports(reports, table, condition, **settings):
    sources = reports.sources.replacing(
        **{table: reports.sources[table].where(condition)}
    )
    return Reports(sources, replace(reports.settings, **settings))


def store_last_run(reports, store, table=SHIPPING_DETAILS):
    refresh(
        make_filtered_reports(
            reports,
            "tran_log",
            "loaded_at < '2024-01-31'",
            run_date=JANUARY_SETTINGS.run_date,
        ),
        store,
        [table],
        record_run=True,
    )
    incremental.rebuild_order_totals(store)


def test_advance_matches_full_rebuild_and_rerun_modifies_no_files(reports, store):
    store_last_run(reports, store, SHIPMENT_SUMMARY)
    incremental.advance(reports, store)
    assert_rows_equal(store.read(SHIPPING_DETAILS), reports.shipping)
    assert_rows_equal(
        store.read(ORDER_TOTALS), aggregate_order_activity(reports.shipping)
    )
    assert_rows_equal(
        store.read(SHIPMENT_SUMMARY),
        build_shipment_summary(reports.shipping, reports.inventory),
    )
    versions = {
        table: store.version(table)
        for table in (SHIPPING_DETAILS, ORDER_TOTALS, SHIPMENT_SUMMARY)
    }
    incremental.advance(reports, store)
    assert {table: store.version(table) for table in versions} == versions


def test_advance_does_not_need_expired_log_rows_and_skips_unchanged_partitions(
    spark, store
):
    def make_pick(order, picked_at, loaded_at):
        return {
            "control_number": order,
            "start_tran_date": picked_at,
            "loaded_at": loaded_at,
        }

    log_rows = [
        make_pick("expired", datetime(2022, 2, 1), datetime(2022, 2, 1)),
        make_pick("redelivered", datetime(2023, 5, 1), datetime(2023, 5, 1)),
        make_pick("redelivered", datetime(2023, 5, 1), datetime(2024, 2, 5)),
        make_pick("late", datetime(2023, 12, 1), None),
        make_pick("loaded early", datetime(2024, 2, 2), datetime(2024, 1, 1)),
    ]
    reports = make_reports(
        spark,
        tran_log=log_rows,
        wms_order=[{"order_number": row["control_number"]} for row in log_rows],
    )
    store_last_run(reports, store)
    may_version = store.version(SHIPPING_DETAILS, date(2023, 5, 1))
    incremental.advance(
        make_filtered_reports(reports, "tran_log", "control_number != 'expired'"), store
    )
    totals_df = store.read(ORDER_TOTALS).select("Ordernumber", "Total_hazmat")
    assert_rows_equal(totals_df, [("redelivered", 3), ("late", 3), ("loaded early", 3)])
    assert store.version(SHIPPING_DETAILS, date(2023, 5, 1)) == may_version


@pytest.mark.parametrize("tracked_by", ["file", "load day"])
def test_late_data_of_any_age_is_detected_and_updates_its_order_in_every_month(
    spark, store, tmp_path, tracked_by
):
    def write_log_file(file_name, *picks):
        log_rows = [
            {
                "control_number": order,
                "start_tran_date": picked_at,
                "loaded_at": picked_at,
            }
            for order, picked_at in picks
        ]
        pq.write_table(
            make_arrow_table(
                SOURCE_COLUMNS["tran_log"],
                make_source_tables(tran_log=log_rows)["tran_log"],
            ),
            log_dir / file_name,
        )

    def build_reports(settings):
        sources = make_reports(
            spark, wms_order=[{}, {"order_number": "quiet"}]
        ).sources.relocating(tran_log=str(log_dir))
        return Reports(
            (
                sources
                if tracked_by == "file"
                else sources.replacing(tran_log=sources["tran_log"])
            ),
            settings,
        )

    log_dir = tmp_path / "log"
    unchanged_pick = ("quiet", datetime(2023, 5, 1))
    log_dir.mkdir()
    write_log_file(
        "in time",
        ("W1", datetime(2022, 2, 1)),
        ("W1", datetime(2023, 1, 9)),
        ("W1", datetime(2024, 1, 30)),
        unchanged_pick,
    )
    refresh(build_reports(JANUARY_SETTINGS), store, [SHIPMENT_SUMMARY], record_run=True)
    incremental.rebuild_order_totals(store)
    may_version = store.version(SHIPMENT_SUMMARY, date(2023, 5, 1))

    write_log_file(
        "delayed",
        ("W1", datetime(2023, 1, 9, 1)),
        ("W1", datetime(2024, 1, 23)),
        unchanged_pick,
    )
    incremental.advance(build_reports(PINNED_SETTINGS), store)
    expected = (
        [(date(2023, 1, 1), 12)] * 2
        + [(date(2023, 5, 1), 3)]
        + [(date(2024, 1, 1), 12)] * 2
    )
    assert_rows_equal(
        store.read(SHIPMENT_SUMMARY).select("tran_date", "Total_hazmat"), expected
    )
    assert_rows_equal(
        store.read(ORDER_TOTALS).select("Ordernumber", "Total_hazmat"),
        [("W1", 12), ("quiet", 3)],
    )
    assert store.version(SHIPMENT_SUMMARY, date(2023, 5, 1)) == may_version


def test_advance_rejects_earlier_run_date(spark, store):
    refresh(make_reports(spark), store, [SHIPPING_DETAILS], record_run=True)
    with pytest.raises(ValueError, match="cannot move back"):
        incremental.advance(make_reports(spark, JANUARY_SETTINGS), store)


def test_backfill_rejects_month_outside_reporting_window(spark, store):
    with pytest.raises(ValueError, match="would only be emptied"):
        incremental.backfill_shipping(make_reports(spark), store, [date(2022, 1, 1)])


def test_backfill_overwrites_only_requested_months_and_is_idempotent(reports, store):
    months = [date(2023, 7, 1), date(2023, 12, 1)]
    store.replace(
        SHIPPING_DETAILS,
        make_filtered_reports(
            reports, "hazmat_classification", "loaded_at < '2023-01-01'"
        ).shipping,
    )
    initial_rows = store.read(SHIPPING_DETAILS).collect()
    rebuilt_rows = reports.shipping.collect()
    expected = [row for row in initial_rows if row.tran_date not in months] + [
        row for row in rebuilt_rows if row.tran_date in months
    ]
    assert len(initial_rows) < len(expected) < len(rebuilt_rows)
    september_version = store.version(SHIPPING_DETAILS, date(2023, 9, 1))
    for _ in range(2):
        incremental.backfill_shipping(reports, store, months)
        assert_rows_equal(store.read(SHIPPING_DETAILS), expected)
    assert store.version(SHIPPING_DETAILS, date(2023, 9, 1)) == september_version


def test_merging_overlapping_declaration_batches_matches_full_rebuild(reports, store):
    for batch_filter in (
        "loaded_at < '2023-07-01'",
        "loaded_at >= '2023-01-01'",
        "loaded_at IS NULL",
        "loaded_at IS NULL",
    ):
        incremental.merge_product_attributes(
            store, reports.declarations.where(batch_filter)
        )
    assert_rows_equal(store.read(PRODUCT_ATTRIBUTES), reports.product_attributes)


def test_archive_deduplicates_movements_and_produces_same_report(reports, store):
    log_df = reports.sources["tran_log"]
    for batch_df in (log_df.where("loaded_at > '2023-07-01'"), log_df, log_df):
        log_archive.archive_log(store, batch_df)

    load_times = {}
    for *movement, loaded_at in log_df.collect():
        load_times.setdefault(tuple(movement), []).append(loaded_at)
    expected = [
        (*movement, min(filter(None, times), default=None))
        for movement, times in load_times.items()
    ]
    assert_rows_equal(
        store.read(log_archive.ARCHIVE), [row for row in expected if row[2]]
    )
    assert_rows_equal(
        store.read(log_archive.QUARANTINE), [row for row in expected if not row[2]]
    )

    archived_sources = reports.sources.replacing(
        tran_log=log_archive.read_archive_window(store, PINNED_SETTINGS)
    )
    assert_rows_equal(
        Reports(archived_sources, PINNED_SETTINGS).shipping, reports.shipping
    )
    one_month_df = log_archive.read_archive_window(
        store, replace(PINNED_SETTINGS, months=1)
    )
    partition_dirs = {
        Path(row[0]).parent.name
        for row in one_month_df.selectExpr("input_file_name()").collect()
    }
    assert partition_dirs == {"tran_month=2024-01-01", "tran_month=2024-02-01"}


def test_listing_export_is_idempotent_and_files_are_sorted_by_warehouse_number(
    uncoalesced, messy_dir, tmp_path
):
    store = Store(uncoalesced, str(tmp_path))
    for _ in range(2):
        returned_rows = export_listing(
            Reports.from_folder(uncoalesced, messy_dir).stock, store
        ).collect()
    files = sorted(Path(store.path(STOCK_LISTING)).glob("part-*"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    sort_keys = [(int(row["WHID"]), row["SprID"]) for row in written_rows]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
    assert [row["sort_rank"] for row in written_rows] == [
        sort_keys.index(key) + 1 for key in sort_keys
    ]
    assert [row.asDict() for row in returned_rows] == written_rows
