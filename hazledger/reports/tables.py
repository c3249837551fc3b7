"""Names and schemas of the five published tables, with columns in the order the dashboard expects."""

from hazledger.reports.classification import ATTRIBUTE_ALIASES
from hazledger.sources.schemas import HAZARD_ATTRIBUTES
from hazledger.sources.store import Partitioning, Table

MERGED_ATTRIBUTES = {
    ATTRIBUTE_ALIASES[name]: dtype for name, dtype in HAZARD_ATTRIBUTES.items()
}

QUANTITY_ON_HAND = Table(
    "Hazmat_quantity_OH",
    {
        "SprID": "bigint",
        "SprPrSKU": "string",
        "WHID": "string",
        "WH_Name": "string",
        "Unit_Wholesale": "decimal(12,2)",
        "Value": "decimal(33,2)",
        "SprOwnerSuID": "bigint",
        "SuName": "string",
        "QtyInWarehouse": "bigint",
        "QtyOnHand": "bigint",
        "QtyOnHold": "bigint",
        "QtyAvailable": "bigint",
        "QtyUnprocessedAdjustments": "bigint",
        "QtyUnprocessedCycleCount": "bigint",
        "QtyActual": "bigint",
        "QtyActualLessCycle": "bigint",
        "Available_Value": "decimal(33,2)",
        "Total_Value": "decimal(33,2)",
        "Total_Value_Less_Cycle": "decimal(33,2)",
    },
    key=(
        "SprID",
        "SprPrSKU",
        "WHID",
        "WH_Name",
        "Unit_Wholesale",
        "SprOwnerSuID",
        "SuName",
    ),
)

INVENTORY_BY_LOCATION = Table(
    "Hazmat_loc_DD",
    {
        **QUANTITY_ON_HAND.columns,
        "ClInternalRef": "string",
        "prname": "string",
        "Hazmat_Goods": "string",
        "clid": "bigint",
        **MERGED_ATTRIBUTES,
        "location_id": "string",
    },
)

SHIPPING_DETAILS = Table(
    "Hazmat_shipping_details",
    {
        "tran_log_id": "bigint",
        "start_date": "date",
        "month_name": "string",
        "start_tran_date": "timestamp_ntz",
        "tran_date": "date",
        "Warehouse": "string",
        "item_number": "bigint",
        "tran_qty": "bigint",
        "item_hu_indicator": "string",
        "order_number": "string",
        "order_id": "bigint",
        "store_order_number": "string",
        "hazmat_sprid": "bigint",
    },
    Partitioning.monthly("tran_date", column="tran_date"),
    order=("start_tran_date", "tran_log_id"),
)

STOCKED_PRODUCT_COLUMNS = {
    "SprID": "bigint",
    "SprPrSKU": "string",
    "ClInternalRef": "string",
    "prname": "string",
    "clid": "bigint",
    "Hazmat_Goods": "string",
    "UN_ID_NUMBERm": "string",
    "Battery_included": "string",
    "Hazard_Classm": "string",
    "Packing_Groupm": "string",
    "Haz_Mat_Weightm": "double",
    "Lithium_Batterym": "string",
}

SHIPMENT_SUMMARY = Table(
    "maintable",
    {
        "Store_order_num_int": "bigint",
        **SHIPPING_DETAILS.columns,
        "Ordernumber": "string",
        "Total_hazmat": "bigint",
        **STOCKED_PRODUCT_COLUMNS,
    },
    SHIPPING_DETAILS.partitioning,
    order=SHIPPING_DETAILS.order,
    # Product attributes make the rows so wide that a shuffle would move several times the table's size.
    regroup=False,
)

CATALOG_COLUMNS = {
    "PrSKU": "string",
    "prname": "string",
    "prcyid": "bigint",
    "cylongname": "string",
    "prstatusname": "string",
    "Status_Reason": "string",
    "SupplierID": "bigint",
    "suname": "string",
    "IsActive": "boolean",
    "sudropship": "boolean",
    "suid": "bigint",
    "SuParentSuID": "bigint",
    "ClInternalRef": "string",
    "clid": "bigint",
    "PrBclgID": "bigint",
    "sugenerallocation": "string",
}

SUPPLIER_DETAILS = Table(
    "Hazmat_supplier_details",
    {
        **CATALOG_COLUMNS,
        "SprID": "bigint",
        "SKU": "string",
        "ClassID": "bigint",
        "Internal_ref": "string",
        "Suppid": "bigint",
        "SupplierName": "string",
        **MERGED_ATTRIBUTES,
    },
)

# Listed in refresh order: the shipment summary depends on the two tables before it.
PUBLISHED_TABLES = (
    INVENTORY_BY_LOCATION,
    SHIPPING_DETAILS,
    SHIPMENT_SUMMARY,
    SUPPLIER_DETAILS,
    QUANTITY_ON_HAND,
)
