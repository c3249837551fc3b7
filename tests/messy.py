"""Generate synthetic, deliberately corrupted source extracts that are far dirtier than real data.

Values are sampled from small pools to produce every combination of duplicate, conflicting and unmatched keys. The
pools cover edge cases: window boundaries, NaN and infinities, padded and non-ASCII text, and malformed numbers.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from hazledger.sources.schemas import DECLARED_COLUMNS, SOURCE_COLUMNS
from tests.builders import Tables

ITEMS = [1] * 6 + list(range(-1, 40))
SKUS = [f"P{number}" for number in range(60)] + ["p1", "P1 ", ""]
SUPPLIERS = [1] * 4 + list(range(1, 14))
WAREHOUSES = ["02", "02", "05", "10", "10", "10", "43", "5", "10 ", ""]
BINS = ["A", "A", "B", "a", "FLOOR", "", *(f"R{number}" for number in range(12))]
ORDERS = ["W0"] * 10 + [f"W{number}" for number in range(70)] + ["W1 ", ""]
STORE_NUMBERS = [
    *(
        "7",
        "007",
        "+7",
        " 7\t",
        "\x017\x7f",
        "-7",
        "-0",
        "12.5",
        "12.",
        "1e3",
        "0x1A",
        "",
        "+",
        "1 2",
        "R9",
        "７",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808", "\u00a07"),
]
ANSWERS = ["Yes", "yes", "Y", " y ", "YES\n", "No", "no", "", "N/A"]
UN_NUMBERS = [
    "UN1234",
    "UN1234",
    "un1234",
    "UN 12-34",
    "1234",
    "UN123",
    "UN1234\n",
    "UN１２３４",
    " ",
    "",
    "Un9999",
]
CLASSES = [
    "3",
    "3 ",
    "2.1",
    "5.1",
    "8",
    "1.4",
    "4.2",
    "9",
    "Class 9",
    "",
    "3\n",
    "～",
    "\U0001f525",
    None,
    None,
]
WEIGHTS = [
    0.5,
    2.25,
    40.0,
    7.0,
    0.0,
    -0.0,
    -1.0,
    None,
    None,
    None,
    None,
    None,
    float("nan"),
    float("inf"),
]
UNITS = [-4, 0, 1, 2, 5, 30, 400]
PRICES = [Decimal(price) for price in ("0", "2.5", "-1", "99999.99")]
LABELS = ["North", "north", "Süd - Ost", "", None]
WORDS = ["Red", "RED", "paint", "Lamp", "oil", "2l", "Crème", "Kit", "工房", "can"]
BOUNDARY_TIMES = [
    *(
        datetime(2022, 1, 31),
        datetime(2022, 2, 28),
        datetime(2023, 3, 12, 2),
        datetime(2023, 7, 1),
    ),
    *(
        datetime(2023, 9, 2),
        datetime(2023, 12, 1),
        datetime(2024, 1, 1),
        datetime(2024, 1, 31),
        datetime(2024, 2, 29),
    ),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, -1e-6, 1800, 3660, 54_000, -120_000)
]
TIMES = [boundary + offset for boundary in BOUNDARY_TIMES for offset in OFFSETS]


def generate_messy_tables(seed: int) -> Tables:
    """Generate all source tables, with about one in sixteen values null and one in eight rows duplicated."""
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = {}

    def add_table(name: str, num_rows: int, **pools: Sequence) -> None:
        def sample_value(column: str) -> object:
            return None if rng.random() < 0.06 else rng.choice(pools[column])

        rows = [
            {column: sample_value(column) for column in DECLARED_COLUMNS[name]}
            for _ in range(num_rows)
        ]
        tables[name] = rows + rng.sample(rows, num_rows // 8)

    def add_code_list(
        list_name: str, keys: Sequence, labels: Sequence = LABELS
    ) -> None:
        column = "code_text" if list_name == "warehouse" else "code_id"
        for key in (*keys, *rng.sample(list(keys), 2), None):
            tables["code_list"].append(
                {"list_name": list_name, column: key, "code_label": rng.choice(labels)}
            )

    def generate_product_name() -> str:
        return rng.choice([" ", ", ", "\n"]).join(rng.sample(WORDS, rng.randint(1, 7)))

    product_names = ["", "!?", *(generate_product_name() for _ in range(40))]
    add_table(
        "tran_log",
        1500,
        tran_log_id=range(1300),
        tran_type=["301"] * 8 + ["0301", "302"],
        start_tran_date=TIMES,
        wh_id=WAREHOUSES,
        location_id=BINS[:7],
        control_number=ORDERS,
        item_number=ITEMS,
        tran_qty=[1, 1, 1, 1, 2, 2, 10, 15, *UNITS],
        loaded_at=TIMES,
    )
    redelivered_rows = [
        row | {"loaded_at": rng.choice(TIMES)}
        for row in rng.sample(tables["tran_log"], 150)
    ]
    relocated_rows = [
        row | {"location_id": "B"} for row in rng.sample(tables["tran_log"], 60)
    ]
    tables["tran_log"] += redelivered_rows + relocated_rows
    add_table(
        "wms_order",
        110,
        order_id=range(100),
        order_number=ORDERS[8:],
        store_order_number=STORE_NUMBERS,
        type_id=[38, 414, 416, 419, 41],
    )
    add_table(
        "bin_location",
        60,
        wh_id=WAREHOUSES,
        location_id=BINS[:6],
        item_hu_indicator=["I", "I", "H"],
    )
    add_table("stored_item", 130, item_id=range(45), wh_id=WAREHOUSES, location_id=BINS)
    add_table(
        "inventory_quantity",
        350,
        sprid=ITEMS[:-8],
        whid=[2, 5, 10, 10, 43, 77, -3],
        ownerid=range(12),
        **{
            column: UNITS
            for column in SOURCE_COLUMNS["inventory_quantity"]
            if column.startswith("qty")
        },
    )
    add_table("stock_product", 60, sprid=ITEMS[4:], sprprsku=SKUS, item_id=range(40))
    add_table(
        "supplier_stock_product",
        300,
        sprid=ITEMS,
        sprsuid=SUPPLIERS,
        sprwholesale=PRICES,
    )
    add_table(
        "hazmat_classification",
        110,
        sprid=ITEMS[::2] + ITEMS[::3],
        prsku=SKUS[::3],
        clid=[20, 21],
        prname=product_names[:6],
        supplierid=SUPPLIERS[:8],
        un_id_number=UN_NUMBERS,
        hazard_class=CLASSES,
        packing_group=["I", "I", "II", "III", "ii", " ", None],
        loaded_at=TIMES[::5],
        **dict.fromkeys(
            ["clinternalref", "suname", "battery_comp", "battery_shipment"], LABELS
        ),
        **dict.fromkeys(
            ["haz_goods", "battery_or_battery_included", "lithium_battery"], ANSWERS
        ),
        **dict.fromkeys(["haz_mat_weight", "weight_cells_batts"], WEIGHTS),
    )
    tables["hazmat_classification"] += [
        {
            "sprid": 100 + number,
            "un_id_number": "UN7777",
            "hazard_class": hazard_class,
            "packing_group": group,
        }
        for number, hazard_class in enumerate(["9", "Class 9", "8"])
        for group in ("2", "III")
    ]
    add_table(
        "product",
        90,
        prsku=SKUS,
        prname=product_names,
        prstatus=[1, 1, 2, 3, 9],
        prcyid=range(4),
        prbclgid=range(2),
        clids=[[20], [21], [20, 21], [20, 20, None], [], [99], [22, 99]],
        prdrid=range(4),
        pracsid=range(5),
    )
    add_table(
        "supplier_part",
        220,
        prsku=SKUS,
        supplierid=[*SUPPLIERS[:10], 99],
        isactive=[True, False],
    )
    add_table(
        "catalog_supplier",
        22,
        suid=SUPPLIERS[3:],
        suname=LABELS,
        sudropship=[True, False],
        suparentsuid=[*SUPPLIERS[4:], 99, None],
        sugenerallocation=LABELS,
        sprownerid=range(11),
    )
    tables["code_list"] = [
        {"list_name": "product_status", "code_id": 1, "code_label": "Live Product"}
    ]
    add_code_list("warehouse", ["02", "05", "10", "43", ""])
    add_code_list("wms_warehouse", [2, 5, 10, 43, -3])
    add_code_list("product_class", [20, 21, 22])
    add_code_list("product_status", [2, 3], ["live product", "Discontinued", None])
    for list_name in ("country", "discontinued_reason", "scan_sell_reason"):
        add_code_list(list_name, range(3))
    add_table(
        "stored_lot",
        400,
        lot_id=range(300),
        item_id=range(45),
        wh_id=WAREHOUSES,
        location_id=BINS[:8],
        lot_qty=UNITS,
    )
    add_table(
        "segregation_rule",
        60,
        class_a=[*CLASSES[:9], "5", ""],
        class_b=[*CLASSES[:9], "4"],
    )
    add_table(
        "storage_limit",
        80,
        scope=["bin", "warehouse"],
        wh_id=[*WAREHOUSES, None, None],
        location_id=[*BINS[:4], None, None],
        hazard_class=["3", "2.1", "5", "8", "9"],
        max_weight=[Decimal(weight) for weight in ("0", "4.5", "80", "3000")],
    )
    return tables
