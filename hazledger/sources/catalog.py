"""Register stored tables as views in the session catalog for SQL clients and dashboard tools."""

from __future__ import annotations

from collections.abc import Iterable

from hazledger.sources.store import Store, Table


def register_views(store: Store, tables: Iterable[Table], namespace: str) -> None:
    """Create a permanent view named after each table in `namespace`, creating the namespace if needed.

    A view over the folder preserves the declared column order, picks up new data without a refresh or partition
    repair, and does not own the files. The view of an empty table still has the full schema.
    """
    store.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(namespace)}")
    for table in tables:
        store.declare(table)
        view_name = qualified_name(namespace, table.name)
        quoted_path = _quote_identifier(store.address(table))
        columns = ", ".join(map(_quote_identifier, table.columns))
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM parquet.{quoted_path}"
        )


def qualified_name(namespace: str, *name: str) -> str:
    """Return the quoted SQL identifier for a dot-separated namespace or an object within it."""
    return ".".join(map(_quote_identifier, (*namespace.split("."), *name)))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
