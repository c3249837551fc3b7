"""Dashboard tiles, filters and drill-downs, computed from the five published tables.

Two of those tables duplicate quantities across rows: the location report per bin, and the shipment summary per
product variant. Each dataset therefore exposes only measures that are safe to aggregate at its grain. Dimension
names are consistent across datasets.

An item can be published with multiple hazards. It passes a filter if any of them matches. When grouping, it gets a
combined label such as '3 / 8', so that the groups sum to the total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, exists, lit, substring_index

from hazledger.functions.identifiers import padded_warehouse
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed
from hazledger.reports import tables
from hazledger.sources.store import Store, Table

# Maps each hazard dimension to its source column in the published tables.
HAZARD_COLUMNS = {
    "hazard_class": "Hazard_Classm",
    "un_number": "UN_ID_NUMBERm",
    "packing_group": "Packing_Groupm",
}


@dataclass(frozen=True)
class Between:
    """An inclusive range filter."""

    low: object
    high: object


# Maps each dimension to a range or a list of allowed values. Include None in the list to match nulls.
Filters = Mapping[str, Sequence[object] | Between]


def _add_hazard_columns(rows: DataFrame, store: Store) -> DataFrame:
    """Add each item's published hazards as arrays and labels, without join fan-out. Sold-out items get nulls."""
    agg_exprs = {
        f"{dimension}_values": f"sort_array(collect_set({source_col}))"
        for dimension, source_col in HAZARD_COLUMNS.items()
    }
    hazards = summarize(
        store.read(tables.INVENTORY_BY_LOCATION),
        col("SprID").alias("item"),
        **agg_exprs,
    )
    label_exprs = (
        f"if(size({name}_values) > 0, array_join({name}_values, ' / '), NULL) AS {name}"
        for name in HAZARD_COLUMNS
    )
    return join_skewed(rows, hazards.selectExpr("*", *label_exprs), "item", "left")


def _prepare_stock(rows: DataFrame) -> DataFrame:
    renamed = rows.withColumnsRenamed(
        {
            "SprID": "item",
            "SprPrSKU": "product",
            "SprOwnerSuID": "supplier",
            "location_id": "bin",
        }
    )
    return renamed.withColumn("warehouse", padded_warehouse("WHID"))


def _prepare_shipping(rows: DataFrame) -> DataFrame:
    renames = {
        "item_number": "item",
        "tran_date": "month",
        "start_date": "day",
        "Store_order_num_int": "store_order",
    }
    return rows.withColumnsRenamed(renames).withColumn(
        "warehouse", substring_index("Warehouse", " - ", 1)
    )


def _prepare_suppliers(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {
            "SprID": "item",
            "PrSKU": "product",
            "SupplierID": "supplier",
            "cylongname": "country",
            "ClInternalRef": "product_class",
            **{
                source_col: dimension
                for dimension, source_col in HAZARD_COLUMNS.items()
            },
        }
    )


@dataclass(frozen=True)
class Dataset:
    """A published table mapped to the shared dimension names, with a SQL expression for each measure."""

    table: Table
    prepare: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]
    measures: Mapping[str, str]


DATASETS = {
    "stock": Dataset(
        tables.QUANTITY_ON_HAND,
        _prepare_stock,
        ("warehouse", "supplier", "product", "item", *HAZARD_COLUMNS),
        {
            "units": "sum(QtyInWarehouse)",
            "available_units": "sum(QtyAvailable)",
            "stock_value": "sum(Value)",
            "items": "count(DISTINCT item)",
        },
    ),
    "bins": Dataset(
        tables.INVENTORY_BY_LOCATION,
        _prepare_stock,
        ("warehouse", "bin", "supplier", "product", "item", *HAZARD_COLUMNS),
        {"bins": "count(DISTINCT warehouse, bin)", "items": "count(DISTINCT item)"},
    ),
    "picks": Dataset(
        tables.SHIPPING_DETAILS,
        _prepare_shipping,
        ("month", "day", "warehouse", "order_number", "item", *HAZARD_COLUMNS),
        {
            "picks": "count(*)",
            "units": "sum(tran_qty)",
            "orders": "count(DISTINCT order_number)",
        },
    ),
    "orders": Dataset(
        tables.SHIPMENT_SUMMARY,
        _prepare_shipping,
        (
            "month",
            "day",
            "warehouse",
            "store_order",
            "order_number",
            "item",
            *HAZARD_COLUMNS,
        ),
        {
            "store_orders": "count(DISTINCT store_order)",
            "largest_order_units": "max(Total_hazmat)",
        },
    ),
    "offers": Dataset(
        tables.SUPPLIER_DETAILS,
        _prepare_suppliers,
        ("supplier", "country", "product_class", "product", "item", *HAZARD_COLUMNS),
        {
            "products": "count(DISTINCT product)",
            "suppliers": "count(DISTINCT supplier)",
        },
    ),
}


@dataclass(frozen=True)
class Tile:
    """A query that aggregates a dataset's measures by dimension. `top` keeps the top N rows by the first measure.

    With `show_unknown`, each measure is followed by `<measure>_of_unknown_hazard`, which aggregates the rows
    that were filtered out only because a hazard attribute is null, e.g. for a sold-out item.
    """

    subject: str
    by: tuple[str, ...]
    measures: tuple[str, ...]
    filters: Filters = field(default_factory=dict)
    top: int | None = None
    show_unknown: bool = False

    def __post_init__(self) -> None:
        if self.subject not in DATASETS:
            raise ValueError(
                f"unknown subject {self.subject!r}; choose from {list(DATASETS)}"
            )
        dataset = DATASETS[self.subject]
        for requested, available in (
            ((*self.by, *self.filters), dataset.dimensions),
            (self.measures, dataset.measures),
        ):
            if unknown := [name for name in requested if name not in available]:
                raise ValueError(
                    f"{self.subject} has no {unknown}; choose from {list(available)}"
                )

    def where(self, **filters: Sequence[object] | Between) -> Tile:
        """Return a copy of the tile with these filters, overriding existing filters on the same dimensions."""
        return replace(self, filters={**self.filters, **filters})

    def drill(self, dimension: str, **cell_values: object) -> Tile:
        """Drill down by filtering to one cell's dimension values and adding `dimension` to the grouping."""
        return replace(
            self.where(**{name: [value] for name, value in cell_values.items()}),
            by=(*self.by, dimension),
        )


TILES = {
    "stock_total": Tile("stock", (), ("stock_value", "units", "items")),
    "stock_by_warehouse": Tile(
        "stock", ("warehouse",), ("stock_value", "units", "available_units")
    ),
    "stock_by_class": Tile("stock", ("hazard_class",), ("stock_value", "units")),
    "flammable_liquids": Tile("stock", ("hazard_class",), ("units",)).drill(
        "warehouse", hazard_class="3"
    ),
    "largest_owners": Tile("stock", ("supplier",), ("stock_value",), top=10),
    "bins_by_warehouse": Tile("bins", ("warehouse",), ("bins",)),
    "picks_by_month": Tile("picks", ("month",), ("picks", "units", "orders")),
    "high_danger_picks": Tile(
        "picks",
        ("month", "warehouse"),
        ("units",),
        {"packing_group": ["I"]},
        show_unknown=True,
    ),
    "largest_orders": Tile(
        "orders", ("order_number",), ("largest_order_units",), top=10
    ),
    "products_by_country": Tile("offers", ("country",), ("products", "suppliers")),
}


def _build_filter_condition(
    rows: DataFrame, dimension: str, allowed: Sequence[object] | Between
) -> Column:
    """Build a filter predicate that evaluates to null when a row fails only because its value is missing."""
    if f"{dimension}_values" not in rows.columns:
        return _build_value_predicate(allowed, dimension, col(dimension))
    return exists(
        f"{dimension}_values",
        lambda value: _build_value_predicate(allowed, dimension, value),
    ) | (_build_value_predicate(allowed, dimension, col(dimension)))


def _build_value_predicate(
    allowed: Sequence[object] | Between, dimension: str, column: Column
) -> Column:
    if isinstance(allowed, Between):
        return column.between(allowed.low, allowed.high)
    if isinstance(allowed, str):
        raise TypeError(
            f"the filter on {dimension} must be a list of values, not the text {allowed!r}"
        )
    is_allowed = column.isin([value for value in allowed if value is not None])
    return is_allowed | column.isNull() if None in allowed else is_allowed


class Dashboard:
    """Query interface for the tables that a refresh has published to a store."""

    def __init__(self, store: Store):
        self._store = store

    def ask(self, tile: Tile, page_filters: Filters | None = None) -> DataFrame:
        """Run the tile's query, returning one row per group and one column per measure.

        `page_filters` apply on top of the tile's own filters. Those on dimensions the dataset lacks are ignored.
        """
        dataset = DATASETS[tile.subject]
        applicable_filters = {
            name: allowed
            for name, allowed in (page_filters or {}).items()
            if name in dataset.dimensions
        }
        df = dataset.prepare(self._store.read(dataset.table))
        if {*tile.by, *tile.filters, *applicable_filters} - set(df.columns):
            df = _add_hazard_columns(df, self._store)
        hazard_predicate = lit(True)
        for dimension, allowed in (*tile.filters.items(), *applicable_filters.items()):
            if tile.show_unknown and dimension in HAZARD_COLUMNS:
                hazard_predicate &= _build_filter_condition(df, dimension, allowed)
            else:
                df = df.where(_build_filter_condition(df, dimension, allowed))
        suffix_conditions = (
            {"": "passes", "_of_unknown_hazard": "passes IS NULL"}
            if tile.show_unknown
            else {"": "passes"}
        )
        measures = {
            name + suffix: f"{dataset.measures[name]} FILTER (WHERE {condition})"
            for name in tile.measures
            for suffix, condition in suffix_conditions.items()
        }
        result = summarize(
            df.withColumn("passes", hazard_predicate).where("passes IS NOT FALSE"),
            *tile.by,
            **measures,
        )
        return (
            result
            if tile.top is None
            else result.orderBy(desc(tile.measures[0]), *tile.by).limit(tile.top)
        )

    def page(
        self, filters: Filters | None = None, tiles: Iterable[str] = TILES
    ) -> DataFrame:
        """Run the standard tiles with shared filters and union the results, one row per tile, cell and measure."""
        filters = filters or {}
        if unknown := set(filters).difference(
            *(dataset.dimensions for dataset in DATASETS.values())
        ):
            raise ValueError(f"no tile can be filtered by {sorted(unknown)}")
        return reduce(
            DataFrame.unionByName, (self._figures(name, filters) for name in tiles)
        )

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run ad hoc SQL with the published tables registered as temp views. Use `:name` for named parameters."""
        for table in tables.PUBLISHED_TABLES:
            self._store.read(table).createOrReplaceTempView(table.name)
        return self._store.spark.sql(statement, args=parameters)

    def _figures(self, tile_name: str, filters: Filters) -> DataFrame:
        tile = TILES[tile_name]
        cell_label_args = (
            ", ".join(
                f"concat('{key}=', coalesce(string({key}), '(unknown)'))"
                for key in tile.by
            )
            or "'all'"
        )
        result = self.ask(tile, filters)
        measures = result.columns[len(tile.by) :]
        stack_args = ", ".join(
            f"'{measure}', CAST({measure} AS decimal(38,2))" for measure in measures
        )
        return result.selectExpr(
            f"'{tile_name}' AS tile",
            f"concat_ws(', ', {cell_label_args}) AS cell",
            f"stack({len(measures)}, {stack_args}) AS (measure, figure)",
        )
