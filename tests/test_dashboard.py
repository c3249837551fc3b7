from datetime import date, datetime

import pytest

from hazledger import Store
from hazledger.analytics.dashboard import TILES, Between, Dashboard, Tile
from hazledger.plans.refresh import refresh
from tests.builders import make_reports
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def dashboard(spark):
    """Item 1 is stored in two bins and has two product classes; item 2 has no hazard class and is in warehouse 2."""
    store = Store.open(spark)
    reports = make_reports(
        spark,
        hazmat_classification=[{}, {"clid": 21}, {"sprid": 2, "hazard_class": None}],
        inventory_quantity=[{}, {"sprid": 2, "whid": 2, "qtyinwarehouse": 4}],
        stock_product=[{}, {"sprid": 2, "item_id": 102}],
        stored_item=[{}, {"location_id": "B"}],
        tran_log=[
            {},
            {
                "item_number": 2,
                "wh_id": "02",
                "tran_qty": 5,
                "start_tran_date": datetime(2024, 1, 9),
            },
        ],
        bin_location=[{}, {"wh_id": "02"}],
    )
    refresh(reports, store)
    return Dashboard(store)


def test_duplicate_rows_per_bin_and_class_do_not_inflate_measures(dashboard):
    assert_rows_equal(
        dashboard.ask(Tile("stock", ("hazard_class",), ("units",))),
        [("3", 10), (None, 4)],
    )
    assert_rows_equal(
        dashboard.ask(Tile("picks", ("hazard_class",), ("units",))),
        [("3", 3), (None, 5)],
    )
    assert_rows_equal(dashboard.ask(Tile("bins", (), ("bins", "items"))), [(2, 2)])
    assert_rows_equal(dashboard.ask(TILES["largest_orders"]), [("W1", 8)])


def test_filters_accept_values_nulls_and_ranges(dashboard):
    units_tile = Tile("picks", (), ("units",))
    assert_rows_equal(dashboard.ask(units_tile.where(hazard_class=[None, "8"])), [(5,)])
    assert_rows_equal(
        dashboard.ask(
            units_tile.where(day=Between(date(2023, 1, 1), date(2023, 11, 15)))
        ),
        [(3,)],
    )


def test_filter_matches_any_published_hazard_and_unknown_hazards_are_reported_separately(
    spark, store
):
    """Item 1 is published with packing groups I and III, item 2 with II and item 3 with none. Item 4 is out of stock."""
    declarations = [
        (1, 20, "I"),
        (1, 21, "III"),
        (2, 20, "II"),
        (3, 20, None),
        (4, 20, "I"),
    ]
    reports = make_reports(
        spark,
        hazmat_classification=[
            {"sprid": item, "clid": clid, "packing_group": group}
            for item, clid, group in declarations
        ],
        inventory_quantity=[{"sprid": item} for item in (1, 2, 3)],
        stock_product=[{"sprid": item} for item in (1, 2, 3, 4)],
        tran_log=[
            {"item_number": item, "tran_qty": 10 ** (item - 1)} for item in (1, 2, 3, 4)
        ],
    )
    refresh(reports, store)
    assert_rows_equal(
        Dashboard(store).ask(TILES["high_danger_picks"]),
        [(date(2023, 11, 1), "10", 1, 1100)],
    )
    packing_group_tile = Tile("picks", ("packing_group",), ("units",))
    assert_rows_equal(
        Dashboard(store).ask(packing_group_tile),
        [("I / III", 1), ("II", 10), (None, 1100)],
    )
    assert_rows_equal(
        Dashboard(store).ask(packing_group_tile.drill("item", packing_group="I / III")),
        [("I / III", 1, 1)],
    )


def test_drill_down_expands_selected_cell(dashboard):
    assert_rows_equal(
        dashboard.ask(TILES["bins_by_warehouse"].drill("bin", warehouse="10")),
        [("10", "A", 1), ("10", "B", 1)],
    )


def test_warehouse_filter_applies_to_stock_and_picks_but_not_catalog(dashboard):
    page_df = dashboard.page(
        {"warehouse": ["02"]}, ["stock_total", "picks_by_month", "products_by_country"]
    )
    assert_rows_equal(
        page_df.where("measure IN ('units', 'products')").select("cell", "figure"),
        [("all", 4), ("month=2024-01-01", 5), ("country=(unknown)", 1)],
    )


def test_page_filter_intersects_with_tile_filter(dashboard):
    assert dashboard.page({"hazard_class": [None]}, ["flammable_liquids"]).isEmpty()


def test_ad_hoc_sql_can_query_published_tables(dashboard):
    statement = "SELECT count(*) FROM Hazmat_loc_DD WHERE location_id = :bin"
    assert_rows_equal(dashboard.sql(statement, bin="B"), [(2,)])


def test_invalid_measures_and_filters_are_rejected(dashboard):
    with pytest.raises(ValueError, match="bins has no"):
        Tile("bins", ("bin",), ("units",))
    with pytest.raises(ValueError, match="colour"):
        dashboard.page({"colour": ["red"]})
    with pytest.raises(TypeError, match="list of values"):
        dashboard.ask(TILES["stock_total"].where(warehouse="10"))
