"""Test that maintenance jobs report their changes accurately and record a checkpoint for the next run."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest

from hazledger.plans import audit, incremental
from hazledger.plans.last_run import LastRun, IncrementalUpdateError
from hazledger.plans.refresh import RefreshError, refresh
from hazledger.reports.tables import (
    PUBLISHED_TABLES,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
)
from hazledger.settings import PINNED_SETTINGS
from tests.builders import make_reports
from tests.comparison import assert_rows_equal

JANUARY_SETTINGS = replace(PINNED_SETTINGS, run_date=date(2024, 1, 31))
LAST_RUN = LastRun(JANUARY_SETTINGS.run_date)
ORDERS = [
    {"order_number": number} for number in ("expired", "steady", "growing", "new")
]


def make_pick(order_number, picked_at, loaded_at, units=3):
    return {
        "control_number": order_number,
        "start_tran_date": picked_at,
        "loaded_at": loaded_at,
        "tran_qty": units,
    }


EARLY_PICKS = [
    make_pick("expired", datetime(2022, 2, 1), datetime(2022, 2, 1)),
    make_pick("steady", datetime(2023, 5, 1), datetime(2023, 5, 1), units=None),
    make_pick("growing", datetime(2023, 5, 2), datetime(2023, 5, 2)),
]
LATE_PICKS = [
    make_pick("steady", datetime(2023, 5, 1), datetime(2024, 2, 5), units=None),
    make_pick("growing", datetime(2022, 2, 28), None),
    make_pick("new", datetime(2024, 2, 2), datetime(2024, 2, 2)),
]


@pytest.fixture
def february(spark, store):
    """Write January's shipping table to the store and return the February reports."""
    store.replace(
        SHIPPING_DETAILS,
        make_reports(
            spark, JANUARY_SETTINGS, tran_log=EARLY_PICKS, wms_order=ORDERS
        ).shipping,
    )
    return make_reports(spark, tran_log=EARLY_PICKS + LATE_PICKS, wms_order=ORDERS)


def test_monthly_audit_reports_insert_and_delete_in_same_month(february, store):
    assert_rows_equal(
        audit.advance_by_month(february, store, LAST_RUN),
        [
            (date(2022, 2, 1), 1, 1, 1, 1),
            (date(2023, 5, 1), 2, 0, 0, 2),
            (date(2024, 2, 1), 0, 1, 0, 1),
        ],
    )


def test_order_audit_reports_actions_and_distinguishes_null_total_from_missing_row(
    february, store
):
    incremental.rebuild_order_totals(store)
    expected = [
        ("expired", 3, None, "deleted"),
        ("steady", None, None, "unchanged"),
        ("growing", 3, 6, "updated"),
        ("new", None, 3, "inserted"),
    ]
    assert_rows_equal(audit.advance_by_order(february, store, LAST_RUN), expected)


def test_summary_row_counts_as_corrected_when_order_total_changes_in_another_month(
    spark, february, store
):
    refresh(
        make_reports(spark, JANUARY_SETTINGS, tran_log=EARLY_PICKS, wms_order=ORDERS),
        store,
        [SHIPMENT_SUMMARY],
        record_run=True,
    )
    assert_rows_equal(
        audit.advance_summary_by_month(february, store),
        [
            (date(2022, 2, 1), 1, 1, 1, 0, 1),
            (date(2023, 5, 1), 2, 0, 0, 1, 2),
            (date(2024, 2, 1), 0, 1, 0, 0, 1),
        ],
    )


def test_backfill_audit_flags_month_containing_given_date(february, store):
    assert_rows_equal(
        audit.audit_backfill(february, store, [date(2024, 2, 17)]),
        [
            (date(2022, 2, 1), False, 1, 1, 3),
            (date(2023, 5, 1), False, 2, 2, 3),
            (date(2024, 2, 1), True, 0, 1, 3),
        ],
    )


def test_declaration_merge_comparison_is_null_safe_and_nan_safe(spark, store):
    def merge(*rows):
        declarations = make_reports(spark, hazmat_classification=rows).declarations
        return audit.audit_attribute_merge(store, declarations).select(
            "SprID", "Hazard_Classm", "action"
        )

    null_key_row = {"sprid": None, "prname": None, "haz_mat_weight": float("nan")}
    assert_rows_equal(
        merge({}, null_key_row), [(1, "3", "inserted"), (None, "3", "inserted")]
    )
    assert_rows_equal(
        merge({"hazard_class": "8"}, null_key_row, {"sprid": 2}),
        [(1, "8", "updated"), (None, "3", "unchanged"), (2, "3", "inserted")],
    )


def test_run_is_recorded_when_shipping_is_published_even_if_refresh_later_fails(
    spark, store
):
    reports = make_reports(spark)
    with patch(
        "hazledger.plans.refresh.summary_of_published", side_effect=OSError
    ), pytest.raises(RefreshError):
        refresh(reports, store, concurrency=1, record_run=True)
    assert_rows_equal(
        LastRun.load(store, PINNED_SETTINGS).deliveries.select("delivery"),
        [("2023-11-15",)],
    )

    pending_tables = PUBLISHED_TABLES[PUBLISHED_TABLES.index(SHIPMENT_SUMMARY) :]
    expected = [
        (table.name, int(table not in pending_tables), 1, table in pending_tables)
        for table in PUBLISHED_TABLES
    ]
    assert_rows_equal(audit.audit_resumed_refresh(reports, store), expected)
    assert_rows_equal(
        LastRun.load(store, PINNED_SETTINGS).deliveries, LastRun.of(reports).deliveries
    )


def test_shipping_stays_pending_and_unrecorded_until_order_totals_are_rebuilt(
    february, store
):
    incremental.rebuild_order_totals(store)
    with patch.object(
        incremental, "rebuild_order_totals", side_effect=OSError
    ), pytest.raises(RefreshError):
        refresh(february, store, [SHIPPING_DETAILS], record_run=True)
    with pytest.raises(IncrementalUpdateError, match="no record"):
        LastRun.load(store, PINNED_SETTINGS)

    assert refresh(
        february, store, [SHIPPING_DETAILS], resume=True, record_run=True
    ) == [SHIPPING_DETAILS.name]
    totals_df = store.read(incremental.ORDER_TOTALS).select(
        "Ordernumber", "Total_hazmat"
    )
    assert_rows_equal(totals_df, [("steady", None), ("growing", 6), ("new", 3)])
    assert LastRun.load(store, PINNED_SETTINGS).run_date == PINNED_SETTINGS.run_date


def test_refresh_without_record_run_invalidates_last_run(spark, store):
    LastRun.of(make_reports(spark, JANUARY_SETTINGS)).save(store, JANUARY_SETTINGS)
    assert LastRun.load(store, PINNED_SETTINGS).run_date == JANUARY_SETTINGS.run_date
    refresh(make_reports(spark), store, [SHIPPING_DETAILS])
    with pytest.raises(IncrementalUpdateError, match="no record"):
        LastRun.load(store, PINNED_SETTINGS)


def test_only_changed_load_dates_are_reread_including_invalid_and_null_dates(spark):
    log_rows = [
        {"loaded_at": timestamp}
        for timestamp in (
            datetime(2020, 1, 1),
            datetime(2023, 1, 1),
            datetime(2999, 1, 1),
            None,
        )
    ]
    before = make_reports(spark, tran_log=log_rows)
    after = make_reports(spark, tran_log=log_rows + log_rows[:1] + log_rows[2:])
    missed_df = LastRun.of(before).missed(LastRun.of(after), after.sources)
    assert_rows_equal(
        missed_df.selectExpr("year(loaded_at)"), [(2020,), (2999,), (None,)] * 2
    )


def test_summary_audit_does_not_materialize_string_columns(spark, february, store):
    refresh(
        make_reports(spark, JANUARY_SETTINGS, tran_log=EARLY_PICKS, wms_order=ORDERS),
        store,
        [SHIPMENT_SUMMARY],
    )
    with patch.object(audit, "materialize", wraps=audit.materialize) as materialize_spy:
        audit_df = audit.advance_summary_by_month(february, store, LAST_RUN)
    assert "string" not in materialize_spy.call_args.args[0].schema.simpleString()
    assert_rows_equal(
        audit_df,
        [
            (date(2022, 2, 1), 1, 1, 1, 0, 1),
            (date(2023, 5, 1), 2, 0, 0, 1, 2),
            (date(2024, 2, 1), 0, 1, 0, 0, 1),
        ],
    )
