"""Data profiling for the raw extracts: missing values, duplicate keys and orphaned foreign keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from hazledger.operators.grouping import summarize
from hazledger.sources.extracts import Sources
from hazledger.sources.schemas import SOURCE_COLUMNS

# The lookup key that the reports use for each table. Uniqueness is expected but not guaranteed.
EXPECTED_KEYS = {
    "stock_product": ("sprid",),
    "catalog_supplier": ("sprownerid",),
    "supplier_stock_product": ("sprid", "sprsuid"),
    "bin_location": ("wh_id", "location_id"),
    "wms_order": ("order_number",),
    "product": ("prsku",),
    "supplier_part": ("prsku", "supplierid"),
    "tran_log": ("tran_log_id",),
}

# Maps each foreign key to the column it references. For `code_list`, the part after the dot is a list name.
FOREIGN_KEYS = {
    "inventory_quantity.sprid": "stock_product.sprid",
    "hazmat_classification.sprid": "stock_product.sprid",
    "tran_log.item_number": "stock_product.sprid",
    "stored_item.item_id": "stock_product.item_id",
    "inventory_quantity.ownerid": "catalog_supplier.sprownerid",
    "inventory_quantity.whid": "code_list.wms_warehouse",
    "hazmat_classification.prsku": "product.prsku",
    "supplier_part.prsku": "product.prsku",
    "supplier_part.supplierid": "catalog_supplier.suid",
}


def profile_columns(sources: Sources) -> DataFrame:
    """Validate all schemas, then count the null, blank and padded values of every column in one scan per table."""
    sources.check()

    def build_metrics_sql(column: str, dtype: str) -> str:
        blank_sql = padded_sql = "CAST(NULL AS bigint)"
        if dtype == "string":
            blank_sql = f"count_if(trim({column}) = '')"
            padded_sql = f"count_if(trim({column}) NOT IN ('', {column}))"
        return (
            f"struct('{column}' AS column_name, count(*) AS row_count, count_if({column} IS NULL) AS null_count,"
            f" {blank_sql} AS blank_count, {padded_sql} AS padded_count)"
        )

    def profile_table(table: str) -> DataFrame:
        metrics_sql = ", ".join(
            build_metrics_sql(column, dtype)
            for column, dtype in SOURCE_COLUMNS[table].items()
        )
        profiled = summarize(sources[table], columns=f"array({metrics_sql})")
        return profiled.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    return reduce(DataFrame.unionByName, map(profile_table, SOURCE_COLUMNS))


def count_duplicate_keys(sources: Sources) -> DataFrame:
    """Count each table's duplicate keys, and the conflicting ones whose rows differ in more than `loaded_at`."""
    sources.check(EXPECTED_KEYS)

    def count_duplicates(table: str) -> DataFrame:
        key_columns = EXPECTED_KEYS[table]
        rows = sources[table].drop("loaded_at")
        row_versions = summarize(rows, *rows.columns, copies="count(*)")
        key_counts = summarize(
            row_versions, *key_columns, copies="sum(copies)", versions="count(*)"
        )
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
        return summarize(
            key_counts.selectExpr("*", f"{key_not_null} AS whole"),
            table_name=f"'{table}'",
            null_key_rows="coalesce(sum(copies) FILTER (WHERE NOT whole), 0)",
            key_count="count_if(whole)",
            repeated_keys="count_if(whole AND copies > 1)",
            conflicting_keys="count_if(whole AND versions > 1)",
            max_rows_per_key="coalesce(max(copies) FILTER (WHERE whole), 0)",
        )

    return reduce(DataFrame.unionByName, map(count_duplicates, EXPECTED_KEYS))


def count_orphan_keys(sources: Sources) -> DataFrame:
    """Count the rows and distinct values of each foreign key that have no match in the referenced table.

    Both sides are reduced to distinct values first, so a hot key cannot skew the join.
    """
    sources.check(
        sorted(
            {column.split(".")[0] for pair in FOREIGN_KEYS.items() for column in pair}
        )
    )

    def select_values(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        if table == "code_list":
            return sources.codes(column, "value", "label").select("value")
        return sources[table].selectExpr(f"{column} AS value")

    def count_orphans(foreign_key: str) -> DataFrame:
        value_counts = summarize(select_values(foreign_key), "value", uses="count(*)")
        parent_keys = (
            select_values(FOREIGN_KEYS[foreign_key])
            .distinct()
            .selectExpr("value", "true AS known")
        )
        is_orphan = "value IS NOT NULL AND known IS NULL"
        return summarize(
            value_counts.join(parent_keys, "value", "left"),
            source_column=f"'{foreign_key}'",
            row_count="coalesce(sum(uses), 0)",
            null_rows="coalesce(sum(uses) FILTER (WHERE value IS NULL), 0)",
            orphan_rows=f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0)",
            orphan_values=f"count_if({is_orphan})",
        )

    return reduce(DataFrame.unionByName, map(count_orphans, FOREIGN_KEYS))
