"""Catalog-to-catalog refresh, for deployments that access their data only through a catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hazledger.plans.refresh import refresh
from hazledger.reports.tables import PUBLISHED_TABLES
from hazledger.reports.views import Reports
from hazledger.settings import Settings
from hazledger.sources.catalog import qualified_name, register_views
from hazledger.sources.extracts import Sources
from hazledger.sources.scratch import materialize
from hazledger.sources.store import Store, Table


def publish_to_catalog(
    store: Store, table_names: Mapping[str, str], namespace: str, settings: Settings
) -> None:
    """Refresh the reports from catalog tables and register them as views in `namespace`.

    `table_names` maps each source to its catalog table. Data files are written to `store`. A missing table,
    missing column or type mismatch fails the job before anything is written.
    """
    refresh(
        Reports(Sources.from_catalog(store.spark, names=table_names), settings),
        store,
        record_run=True,
    )
    register_views(store, PUBLISHED_TABLES, namespace)


def describe_catalog_reports(spark: SparkSession, namespace: str) -> DataFrame:
    """Snapshot the row count and sorted column names of each report, as SQL clients see it in the catalog."""

    def describe_table(table: Table) -> DataFrame:
        df = spark.table(qualified_name(namespace, table.name))
        column_names = lit(sorted(name.lower() for name in df.columns)).alias(
            "column_names"
        )
        return df.select(
            lit(table.name).alias("report"), count("*").alias("row_count"), column_names
        )

    return materialize(
        reduce(DataFrame.unionByName, map(describe_table, PUBLISHED_TABLES)), "sizes"
    )
