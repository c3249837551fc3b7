import json
from datetime import datetime

import pytest

from hazledger import Store
from hazledger.cli import main
from hazledger.plans.incremental import ORDER_TOTALS, PRODUCT_ATTRIBUTES
from hazledger.reports.stock import STOCK_SOURCES
from hazledger.reports.tables import (
    QUANTITY_ON_HAND,
    SHIPMENT_SUMMARY,
    SHIPPING_DETAILS,
)
from tests.builders import make_source_tables, write_extracts
from tests.comparison import assert_rows_equal


@pytest.fixture
def sources(tmp_path):
    february_pick = {
        "tran_qty": 4,
        "start_tran_date": datetime(2024, 2, 9),
        "loaded_at": datetime(2024, 2, 9),
    }
    return write_extracts(
        tmp_path / "extracts", make_source_tables(tran_log=[{}, february_pick])
    )


@pytest.fixture
def run(sources, store):
    return lambda command: main(
        [*command.split(), "--sources", sources, "--target", store.root]
    )


def test_monthly_workflow_end_to_end(run, sources, store, capsys):
    assert run("archive-log") == 0
    assert run(f"refresh --run-date 2024-01-31 --log-archive {store.root}") == 0
    assert_rows_equal(store.read(SHIPMENT_SUMMARY).select("Total_hazmat"), [(3,)])

    assert run("advance --run-date 2024-02-29 --last-run-date 2024-01-31") == 0
    assert_rows_equal(store.read(SHIPMENT_SUMMARY).select("Total_hazmat"), [(7,), (7,)])

    assert run("backfill 2023-11 --run-date 2024-02-29 --order-types 414") == 0
    assert_rows_equal(store.read(ORDER_TOTALS).select("Total_hazmat"), [(4,)])
    assert_rows_equal(store.read(SHIPMENT_SUMMARY).select("Total_hazmat"), [(4,)])

    assert (
        main(
            [
                "dashboard",
                "--target",
                store.root,
                "--tiles",
                "picks_by_month",
                "--filter",
                "month=2024-02-01",
            ]
        )
        == 0
    )
    assert "month=2024-02-01" in capsys.readouterr().out

    assert (
        main(
            [
                "query",
                "monthly_warehouse_shipments",
                "--sources",
                sources,
                "--published",
                store.root,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "February 2024" in stdout and "November 2023" not in stdout

    assert run("refresh --run-date 2024-02-29 --only Hazmat_shipping_details") == 0
    assert_rows_equal(store.read(ORDER_TOTALS).select("Total_hazmat"), [(7,)])


def test_advance_resumes_from_last_run_and_prints_changes(run, store, capsys, caplog):
    assert run("advance --run-date 2024-02-29") == 1
    assert "no record of a last run" in caplog.text

    assert (
        run(
            "refresh --run-date 2024-01-31 --only Hazmat_shipping_details --register hazmat"
        )
        == 0
    )
    assert run("advance --run-date 2024-02-29 --months 12") == 1
    assert "built with other months" in caplog.text

    assert run("advance --run-date 2024-02-29 --audit orders") == 0
    assert "W1|3|7|updated" in capsys.readouterr().out.replace(" ", "")
    assert run("advance --run-date 2024-02-10") == 1
    assert "cannot move back from 2024-02-29" in caplog.text

    view_df = store.spark.table("hazmat.Hazmat_shipping_details")
    assert view_df.dtypes == list(SHIPPING_DETAILS.columns.items())
    assert_rows_equal(view_df.select("tran_qty"), [(3,), (4,)])


def test_merge_declarations_and_stream_commands_write_tables(run, store):
    assert run("merge-declarations") == 0
    assert run("stream shipping --months 1200") == 0
    assert (
        store.read(PRODUCT_ATTRIBUTES).count(),
        store.read(SHIPPING_DETAILS).count(),
    ) == (1, 2)


def test_table_option_overrides_source_with_qualified_name(
    spark, sources, store, caplog
):
    for namespace, names in {
        "stock": STOCK_SOURCES[1:],
        "erp": STOCK_SOURCES[:1],
    }.items():
        spark.sql(f"CREATE NAMESPACE {namespace}")
        for name in names:
            spark.catalog.createTable(
                f"{namespace}.{name.removeprefix('inventory_')}",
                f"{sources}/{name}.parquet",
            )
    command = [
        "refresh",
        "--only",
        QUANTITY_ON_HAND.name,
        "--target",
        store.root,
        "--sources",
        "stock",
        "--table",
    ]
    assert (
        main([*command, "inventory=erp.quantity"])
        == main([*command, "inventory_quantity=erp.snapshot"])
        == 1
    )
    assert (
        "no sources called ['inventory']" in caplog.text
        and "`erp`.`snapshot`" in caplog.text
    )
    assert main([*command, "inventory_quantity=erp.quantity"]) == 0
    assert_rows_equal(store.read(QUANTITY_ON_HAND).select("QtyInWarehouse"), [(10,)])


def test_failed_report_is_logged_and_returns_nonzero_exit_code(
    run, monkeypatch, caplog
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(Store, "replace", raise_disk_full)
    assert run("refresh --only Hazmat_supplier_details") == 1
    assert "stopped at report Hazmat_supplier_details" in caplog.text


def test_missing_source_returns_nonzero_exit_code(store, tmp_path, caplog):
    assert main(["refresh", "--sources", str(tmp_path), "--target", store.root]) == 1
    assert "source table tran_log" in caplog.text


def test_query_accepts_settings_and_options_and_writes_output(spark, sources, tmp_path):
    output_dir = tmp_path / "idle"
    command = f"query idle_hazmat_stock --sources {sources} --run-date 2024-02-19 --option min_idle_days=5"
    assert (
        main([*command.split(), "--output", str(output_dir), "--format", "json"]) == 0
    )
    (line,) = [
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line)["idle_days"] == 10


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "days_of_cover" in capsys.readouterr().out
