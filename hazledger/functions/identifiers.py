"""Conversions between the warehouse and order ID formats of the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, when


def warehouse_text(warehouse_col: str) -> Column:
    """Cast a stock system warehouse number to the unpadded string used in reports."""
    return col(warehouse_col).cast("string")


def padded_warehouse(text: str) -> Column:
    """Zero-pad a report's warehouse ID to match the bin system and the movement log: '5' becomes '05'."""
    return when(length(text) == 1, concat(lit("0"), text)).otherwise(col(text))


def warehouse_label(warehouse_col: str, city_col: str) -> Column:
    """Build a label such as '12 - Springfield'. Return null if the city is null."""
    return concat(warehouse_col, lit(" - "), city_col)


def try_parse_long(text: str) -> Column:
    """Parse `text` as a 64-bit integer ('007', ' +7 '). Return null if it is not one ('12.5', 'R12')."""
    return col(text).try_cast("bigint")
