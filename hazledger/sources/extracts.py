"""Load source extracts, validating each against its declared schema on first access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazledger.session import SparkThreadPool
from hazledger.sources.schemas import (
    DECLARED_COLUMNS,
    SOURCE_COLUMNS,
    SchemaError,
    enforce_schema,
    create_empty_df,
)

SourceReader = Callable[[str], DataFrame]


def get_extract_path(folder: str, name: str) -> str:
    """Return the path of an extract, which is either a Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def read_available_files(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Recursively read a source's files under `path`, returning an empty DataFrame if none have arrived yet."""
    try:
        return enforce_schema(
            spark.read.parquet(path, recursiveFileLookup=True),
            SOURCE_COLUMNS[name],
            name,
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise SchemaError(
                f"source table {name} cannot be read: {error.getMessage()}"
            ) from error
        return create_empty_df(spark, SOURCE_COLUMNS[name])


class Sources:
    """Source tables accessed by name, such as `sources["tran_log"]`. Each table is loaded lazily on first use."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: SourceReader,
        reopen_table: SourceReader | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._open_table = open_table
        self._reopen_table = reopen_table or open_table
        self._paths = paths or {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources from extracts stored as `<folder>/<name>.parquet`."""
        paths = {name: get_extract_path(folder, name) for name in DECLARED_COLUMNS}
        return cls(spark, lambda name: spark.read.parquet(paths[name]), paths=paths)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str | None = None,
        names: Mapping[str, str] | None = None,
    ) -> Sources:
        """Create sources from tables or views in the session catalog, in any format.

        `names` maps sources to qualified table names. Other sources use their own name, within `namespace` if given.
        """
        if unknown_names := sorted((names or {}).keys() - DECLARED_COLUMNS.keys()):
            raise SchemaError(f"there are no sources called {unknown_names}")
        prefix = f"{namespace}." if namespace else ""
        qualified_names = {name: prefix + name for name in DECLARED_COLUMNS} | dict(
            names or {}
        )

        def refresh_and_read(name: str) -> DataFrame:
            spark.catalog.refreshTable(qualified_names[name])
            return spark.table(qualified_names[name])

        return cls(spark, refresh_and_read)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            columns = DECLARED_COLUMNS[name]
            try:
                df = self._open_table(name)
            except AnalysisException as error:
                raise SchemaError(
                    f"source table {name} cannot be read: {error.getMessage()}"
                ) from error
            self._opened[name] = enforce_schema(df, columns, name)
        return self._opened[name]

    def path(self, name: str) -> str | None:
        """Return the table's path if it is a direct, unfiltered read of the files there, otherwise None."""
        return self._paths.get(name)

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, for example to replace the log with only its new rows."""

        def with_overrides(fallback: SourceReader) -> SourceReader:
            return lambda name: tables[name] if name in tables else fallback(name)

        paths = {name: path for name, path in self._paths.items() if name not in tables}
        return Sources(
            self._spark,
            with_overrides(self.__getitem__),
            with_overrides(self._reopen_table),
            paths,
        )

    def relocating(self, **paths: str) -> Sources:
        """Return a copy that reads the given tables from different Parquet files or folders."""

        def with_paths(fallback: SourceReader) -> SourceReader:
            return lambda name: (
                self._spark.read.parquet(paths[name])
                if name in paths
                else fallback(name)
            )

        return Sources(
            self._spark,
            with_paths(self.__getitem__),
            with_paths(self._reopen_table),
            {**self._paths, **paths},
        )

    def reopened(self) -> Sources:
        """Return a copy that reloads its tables. A loaded table keeps the file listing from when it was opened."""
        return Sources(self._spark, self._reopen_table, paths=self._paths)

    def check(self, names: Iterable[str] = SOURCE_COLUMNS) -> None:
        """Eagerly load and validate the tables in parallel, reporting all failures in a single `SchemaError`."""
        with SparkThreadPool(self._spark, len(SOURCE_COLUMNS)) as pool:
            futures = [
                pool.submit(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ]
        errors = []
        for future in futures:
            try:
                future.result()
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("; ".join(errors))

    def codes(self, list_name: str, code_col: str, label_col: str) -> DataFrame:
        """Return one lookup from `code_list`, including duplicates, with columns named `code_col` and `label_col`."""
        source_col = "code_text" if list_name == "warehouse" else "code_id"
        lookup_df = self["code_list"].where(col("list_name") == list_name)
        return lookup_df.selectExpr(
            f"{source_col} AS {code_col}", f"code_label AS {label_col}"
        )
