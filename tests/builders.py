"""Builders for small test datasets. All names and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hazledger import Reports, Settings, Sources, Store
from hazledger.settings import PINNED_SETTINGS
from hazledger.sources.schemas import DECLARED_COLUMNS, Columns, to_ddl
from hazledger.sources.store import PartitionValue, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

# One hazmat item that is stocked, binned, offered and picked, with exactly one match in every lookup table.
DEFAULT_ROWS = {
    "tran_log": {
        "tran_log_id": 1,
        "tran_type": "301",
        "start_tran_date": datetime(2023, 11, 15, 9),
        "wh_id": "10",
        "location_id": "A",
        "control_number": "W1",
        "item_number": 1,
        "tran_qty": 3,
        "loaded_at": datetime(2023, 11, 15, 10),
    },
    "wms_order": {
        "order_id": 900,
        "order_number": "W1",
        "store_order_number": "007",
        "type_id": 38,
    },
    "bin_location": {"wh_id": "10", "location_id": "A", "item_hu_indicator": "I"},
    "stored_item": {"item_id": 101, "wh_id": "10", "location_id": "A"},
    "inventory_quantity": {
        "sprid": 1,
        "whid": 10,
        "ownerid": 70,
        "qtyinwarehouse": 10,
        "qtyavailableforsale": 8,
    },
    "stock_product": {"sprid": 1, "sprprsku": "P1", "item_id": 101},
    "supplier_stock_product": {
        "sprid": 1,
        "sprsuid": 7,
        "sprwholesale": Decimal("2.50"),
    },
    "hazmat_classification": {
        "sprid": 1,
        "prsku": "P1",
        "clid": 20,
        "clinternalref": "Paint",
        "prname": "Red Paint",
        "supplierid": 7,
        "haz_goods": "Yes",
        "hazard_class": "3",
        "loaded_at": datetime(2020, 1, 1),
    },
    "product": {"prsku": "P1", "prname": "Red Paint", "prstatus": 1, "clids": [20]},
    "supplier_part": {"prsku": "P1", "supplierid": 7, "isactive": True},
    "catalog_supplier": {"suid": 7, "suname": "Seven", "sprownerid": 70},
    "code_list": {},
    "stored_lot": {
        "lot_id": 1,
        "item_id": 101,
        "wh_id": "10",
        "location_id": "A",
        "lot_qty": 10,
    },
    "segregation_rule": {"class_a": "3", "class_b": "5.1"},
    "storage_limit": {
        "scope": "warehouse",
        "hazard_class": "3",
        "max_weight": Decimal(1000),
    },
}

CODE_LIST_ROWS = [
    *(
        {"list_name": "warehouse", "code_text": f"{n:02d}", "code_label": f"City {n}"}
        for n in (2, 10, 43)
    ),
    *(
        {"list_name": "wms_warehouse", "code_id": n, "code_label": f"Depot {n}"}
        for n in (2, 10, 43)
    ),
    *(
        {"list_name": "product_class", "code_id": n, "code_label": f"Class {n}"}
        for n in (20, 21)
    ),
    {"list_name": "product_status", "code_id": 1, "code_label": "Live Product"},
    {"list_name": "product_status", "code_id": 2, "code_label": "Discontinued"},
]

Tables = Mapping[str, Sequence[dict]]


def make_arrow_table(columns: Columns, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def _make_spark_df(
    spark: SparkSession, columns: Columns, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as `name=type` keyword arguments."""
    return _make_spark_df(spark, columns, (dict(zip(columns, row)) for row in rows))


def make_rows(columns: str, *rows: object) -> list[dict]:
    """Build rows for `make_source_tables` from tuples or scalars, matched by position to the space-separated `columns`."""
    return [
        dict(zip(columns.split(), row if isinstance(row, tuple) else [row]))
        for row in rows
    ]


def make_source_tables(**overrides: Sequence[dict]) -> Tables:
    """Build source tables with default rows. Each keyword replaces a table's rows; omitted fields use `DEFAULT_ROWS`."""
    rows_by_table = (
        {name: [{}] for name in DECLARED_COLUMNS}
        | {"code_list": CODE_LIST_ROWS}
        | overrides
    )
    return {
        name: [DEFAULT_ROWS[name] | row for row in rows_by_table[name]]
        for name in rows_by_table
    }


def make_reports(
    spark: SparkSession,
    settings: Settings = PINNED_SETTINGS,
    **overrides: Sequence[dict],
) -> Reports:
    """Create a `Reports` instance backed by `make_source_tables`."""
    tables = make_source_tables(**overrides)
    return Reports(
        Sources(
            spark,
            lambda name: _make_spark_df(spark, DECLARED_COLUMNS[name], tables[name]),
        ),
        settings,
    )


def write_extracts(output_dir: Path, tables: Tables) -> str:
    """Write all source tables as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in DECLARED_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def simulate_interrupted_swap(
    store: Store, table: Table, partition: PartitionValue
) -> None:
    """Simulate a write that fails after the old partition directory is removed but before the new one is in place."""

    def fail_overwrite(*_: object) -> None:
        partition_dir = Path(store.path(table, partition))
        partition_dir.rename(partition_dir.with_name(".out-of-sight"))
        raise InterruptedError

    with patch.object(store, "_overwrite", fail_overwrite), pytest.raises(
        InterruptedError
    ):
        store.replace_partitions(table, store.read(table), [partition])
