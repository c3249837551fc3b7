"""Report DataFrames for a given set of sources and settings."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hazledger.operators.joins import join_skewed
from hazledger.reports import classification, shipping, stock, suppliers, tables
from hazledger.settings import Settings
from hazledger.sources.extracts import Sources
from hazledger.sources.store import Store


class Reports:
    """Lazy views of the reports and their intermediate stages. Nothing is computed or written here."""

    def __init__(self, sources: Sources, settings: Settings | None = None):
        self.sources = sources
        self.settings = settings or Settings()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> Reports:
        """Create reports from the Parquet extracts in a folder."""
        return cls(Sources.from_folder(spark, folder), settings)

    @classmethod
    def of(
        cls, spark: SparkSession, data: str | Reports, settings: Settings | None = None
    ) -> Reports:
        """Resolve a named query's input: an extract folder, or a `Reports` instance, which keeps its own settings."""
        return (
            data
            if isinstance(data, Reports)
            else cls.from_folder(spark, data, settings)
        )

    @property
    def declarations(self) -> DataFrame:
        """The raw hazard declarations."""
        return self.sources["hazmat_classification"]

    @cached_property
    def product_attributes(self) -> DataFrame:
        """Declarations aggregated by item, product, class and name."""
        return classification.product_attributes(self.declarations)

    @cached_property
    def stock(self) -> DataFrame:
        """The stock report."""
        return stock.quantity_on_hand(self.sources)

    @cached_property
    def locations(self) -> DataFrame:
        """The bins of hazmat items in the configured warehouses."""
        return stock.get_hazmat_locations(self.sources, self.settings.warehouse_ids)

    @cached_property
    def inventory(self) -> DataFrame:
        """The location report."""
        return stock.build_inventory_by_location(
            self.stock, self.product_attributes, self.locations
        )

    @cached_property
    def stocked_attributes(self) -> DataFrame:
        """The distinct item attributes of the location report, derived without building the full report."""
        stocked_items = self.stock.select("SprID", "SprPrSKU").distinct()
        return stock.get_stocked_product_attributes(
            join_skewed(stocked_items, self.product_attributes, "SprID")
        )

    @cached_property
    def picks(self) -> DataFrame:
        """All customer order picks in the shipping window, including non-hazmat picks."""
        return shipping.build_pick_transactions(self.sources, self.settings)

    @cached_property
    def shipping(self) -> DataFrame:
        """The shipping report."""
        return shipping.shipping_details(self.sources, self.settings)

    @cached_property
    def live_products(self) -> DataFrame:
        """Live catalog products per product class."""
        return suppliers.live_products(self.sources, self.settings.live_status)

    @cached_property
    def suppliers(self) -> DataFrame:
        """The supplier report."""
        return suppliers.supplier_details(self.sources, self.settings.live_status)


class PublishedReports(Reports):
    """Reports read from the tables published by a refresh, so analyses do not have to rejoin the sources.

    `settings` should match those used for that refresh. Unpublished views are still derived from the sources.
    """

    def __init__(self, sources: Sources, settings: Settings, store: Store):
        super().__init__(sources, settings)
        self._store = store

    @cached_property
    def stock(self) -> DataFrame:
        return self._store.read(tables.QUANTITY_ON_HAND)

    @cached_property
    def inventory(self) -> DataFrame:
        return self._store.read(tables.INVENTORY_BY_LOCATION)

    @cached_property
    def shipping(self) -> DataFrame:
        return self._store.read(tables.SHIPPING_DETAILS)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self._store.read(tables.SUPPLIER_DETAILS)
