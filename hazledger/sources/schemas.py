"""Schema definitions and validation for the twelve source extracts and the storage tables.

The source systems enforce no constraints: any value may be null, and any key or row may be duplicated or unmatched.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

# The ten attributes of a hazard declaration.
HAZARD_ATTRIBUTES: Columns = {
    "haz_goods": "string",
    "un_id_number": "string",
    "battery_or_battery_included": "string",
    "hazard_class": "string",
    "packing_group": "string",
    "haz_mat_weight": "double",
    "lithium_battery": "string",
    "battery_comp": "string",
    "weight_cells_batts": "double",
    "battery_shipment": "string",
}

SOURCE_COLUMNS: Mapping[str, Columns] = {
    "tran_log": {
        "tran_log_id": "bigint",
        "tran_type": "string",
        "start_tran_date": "timestamp_ntz",
        "wh_id": "string",
        "location_id": "string",
        "control_number": "string",
        "item_number": "bigint",
        "tran_qty": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    "wms_order": {
        "order_id": "bigint",
        "order_number": "string",
        "store_order_number": "string",
        "type_id": "bigint",
    },
    "bin_location": {
        "wh_id": "string",
        "location_id": "string",
        "item_hu_indicator": "string",
    },
    "stored_item": {"item_id": "bigint", "wh_id": "string", "location_id": "string"},
    "inventory_quantity": {
        "sprid": "bigint",
        "whid": "bigint",
        "ownerid": "bigint",
        "qtyinwarehouse": "bigint",
        "qtyonhand": "bigint",
        "qtyonhold": "bigint",
        "qtyavailableforsale": "bigint",
        "qtyunprocessedadjustments": "bigint",
        "qtyunprocessedcyclecount": "bigint",
    },
    "stock_product": {"sprid": "bigint", "sprprsku": "string", "item_id": "bigint"},
    "supplier_stock_product": {
        "sprid": "bigint",
        "sprsuid": "bigint",
        "sprwholesale": "decimal(12,2)",
    },
    "hazmat_classification": {
        "sprid": "bigint",
        "prsku": "string",
        "clid": "bigint",
        "clinternalref": "string",
        "prname": "string",
        "supplierid": "bigint",
        "suname": "string",
        **HAZARD_ATTRIBUTES,
        "loaded_at": "timestamp_ntz",
    },
    "product": {
        "prsku": "string",
        "prname": "string",
        "prstatus": "bigint",
        "prcyid": "bigint",
        "prbclgid": "bigint",
        "clids": "array<bigint>",
        "prdrid": "bigint",
        "pracsid": "bigint",
    },
    "supplier_part": {"prsku": "string", "supplierid": "bigint", "isactive": "boolean"},
    "catalog_supplier": {
        "suid": "bigint",
        "suname": "string",
        "sudropship": "boolean",
        "suparentsuid": "bigint",
        "sugenerallocation": "string",
        "sprownerid": "bigint",
    },
    "code_list": {
        "list_name": "string",
        "code_id": "bigint",
        "code_text": "string",
        "code_label": "string",
    },
}

# These tables are read only by the storage and order content checks.
STORAGE_COLUMNS: Mapping[str, Columns] = {
    "stored_lot": {
        "lot_id": "bigint",
        "item_id": "bigint",
        "wh_id": "string",
        "location_id": "string",
        "lot_qty": "bigint",
    },
    "segregation_rule": {"class_a": "string", "class_b": "string"},
    "storage_limit": {
        "scope": "string",
        "wh_id": "string",
        "location_id": "string",
        "hazard_class": "string",
        "max_weight": "decimal(12,2)",
    },
}
DECLARED_COLUMNS: Mapping[str, Columns] = {**SOURCE_COLUMNS, **STORAGE_COLUMNS}

# Deduplication key: log rows that match on these columns are duplicate deliveries of the same movement.
MOVEMENT_COLUMNS: Columns = {
    name: dtype
    for name, dtype in SOURCE_COLUMNS["tran_log"].items()
    if name != "loaded_at"
}


class SchemaError(ValueError):
    """Raised when a table is missing, or a declared column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items())
    )


def enforce_schema(df: DataFrame, columns: Columns, table_name: str) -> DataFrame:
    """Select the declared columns of `df` in order, or raise `SchemaError` listing all missing or mistyped columns.

    Column names are matched case-insensitively. Undeclared columns are allowed and dropped.
    """
    if df.dtypes == list(columns.items()):
        return df
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in columns.items():
        if name.lower() not in actual_types:
            errors.append(f"{table_name}.{name} is missing")
        elif actual_types[name.lower()] != dtype:
            errors.append(
                f"{table_name}.{name} is {actual_types[name.lower()]}, expected {dtype}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*columns).toDF(*columns)
