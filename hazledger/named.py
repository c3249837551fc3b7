"""Registry of named queries and their reference SQL definitions.

A named query is a public function in a `queries` module. It takes a session and either a directory of extracts or,
for batch queries, an existing `Reports` instance. Most have a reference definition in DuckDB SQL in the adjacent
`sql` directory, which the tests compare them against.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "reports",
    "analytics",
    "quality",
    "models",
    "streaming",
    "steps",
)
# A definition declares its dependencies on other definitions in a line such as "-- uses: first, second".
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by name."""
    queries = {}
    for package in QUERY_PACKAGES:
        module = import_module(f"hazledger.{package}.queries")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                queries[name] = member
    return queries


@cache
def sql_definitions() -> dict[str, str]:
    """Return the text of all SQL definitions, keyed by name."""
    sql_dirs = (
        resources.files(f"hazledger.{package}") / "sql" for package in QUERY_PACKAGES
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def build_standalone_sql(name: str) -> str:
    """Return the definition of `name` as a single statement over the source tables."""
    return prepend_ctes(sql_definitions()[name])


def prepend_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in USES_DIRECTIVE_PATTERN.findall(sql):
            for name in line.split(", "):
                collect_dependencies(sql_definitions()[name])
                ctes.setdefault(name, f"{name} AS (\n{sql_definitions()[name]})")

    collect_dependencies(statement)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )
