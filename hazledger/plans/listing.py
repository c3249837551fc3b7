"""Sorted export of the stock report, since published tables do not preserve row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazledger.operators.joins import join_skewed
from hazledger.operators.ranking import add_running_totals
from hazledger.reports.tables import QUANTITY_ON_HAND
from hazledger.sources.scratch import materialize
from hazledger.sources.store import Store, Table

LISTING_COLUMNS = (*QUANTITY_ON_HAND.key, "QtyInWarehouse", "Value")
# Use the table key as a tie-breaker so that a rank with many rows can be split across files.
ORDER = ("sort_rank", *QUANTITY_ON_HAND.key)
STOCK_LISTING = Table(
    "stock_listing",
    {"sort_rank": "bigint"}
    | {name: QUANTITY_ON_HAND.columns[name] for name in LISTING_COLUMNS},
)


def rank_stock(stock: DataFrame) -> DataFrame:
    """Rank stock rows by warehouse number and item. Rows with the same warehouse and item share a rank."""
    listing = materialize(stock.select(*LISTING_COLUMNS), "listing")
    counts = listing.groupBy("WHID", "SprID").count()
    running_counts, _ = add_running_totals(
        counts, [col("WHID").cast("bigint"), "SprID"], {"rows_so_far": "count"}
    )
    ranks = running_counts.selectExpr(
        "WHID", "SprID", "rows_so_far - count + 1 AS sort_rank"
    )
    return join_skewed(listing, ranks, ["WHID", "SprID"]).select(
        "sort_rank", *LISTING_COLUMNS
    )


def export_listing(stock: DataFrame, store: Store) -> DataFrame:
    """Overwrite the stock listing and read it back. The output is globally sorted when read in file name order."""
    store.replace(
        STOCK_LISTING,
        rank_stock(stock).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER),
    )
    return store.read(STOCK_LISTING).orderBy(*ORDER)
