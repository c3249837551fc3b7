"""Parquet tables under one root directory, with full overwrite, partition overwrite, append and upsert.

Each table is stored at `<root>/table=<name>`, which any Parquet reader can open. Treating the table name as a
partition of the root lets every overwrite use Spark's dynamic partition overwrite: new files are staged and
swapped in when the job commits. A failed job therefore leaves the old data readable, and a job may read the
table it overwrites. Each table supports one writer at a time.

The swap is not atomic: it deletes a directory, then renames its replacement. If the application crashes in between,
a marker file tells the next writer which partitions were lost, so that it does not write to an incomplete table.

Appends add files. A partition is compacted once its file count has doubled since it was last fully written. This
keeps the file count proportional to the data, at an amortized cost of at most two rewritten files per appended file.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date

from hazledger.functions.dates import in_day_ranges
from hazledger.operators.broadcast import prefilter_by_columns
from hazledger.operators.joins import join_null_safe
from hazledger.sources import files
from hazledger.sources.schemas import Columns, enforce_schema, to_ddl, create_empty_df
from hazledger.sources.scratch import COMPRESSION, create_scratch_folder, staged

PartitionValue = date | int | str
# Extra files allowed per partition before compaction, so that small file counts never trigger it.
SPARE_FILES = 16


class LostPartitionsError(RuntimeError):
    """Raised when an interrupted overwrite has lost partitions, which must be rewritten."""


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column, its data type, and the SQL expression that derives it from `inputs`."""

    column: str
    kind: str
    expression: str
    inputs: tuple[str, ...]

    @classmethod
    def monthly(cls, time: str, column: str = "month") -> Partitioning:
        """Partition by calendar month of the `time` column, which must not be null."""
        return cls(column, "date", f"trunc({time}, 'month')", (time,))

    @classmethod
    def hashed(cls, *key: str, buckets: int = 16) -> Partitioning:
        """Hash-partition by key into a fixed number of buckets."""
        return cls(
            "bucket", "bigint", f"pmod(xxhash64({', '.join(key)}), {buckets})", key
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `key` is the primary key; if it is empty, all columns together identify a row.

    A monthly table can set a sort `order` starting with its timestamp column, which enables data skipping on date
    filters. A table with a `merge` function is merge-on-read and is upserted by appending: on every read or
    compaction, the function reduces the rows to one per key, regardless of their order or any duplicates.

    Rows are shuffled by partition before writing to minimize the file count. With `regroup=False`, each task
    writes its own rows, one file per partition, and only compaction shuffles them.
    """

    name: str
    columns: Columns
    partitioning: Partitioning | None = None
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    regroup: bool = True


class Store:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        if not root or set(root) & set("*?[]{}\\"):
            raise ValueError(f"the root must be a plain folder, not {root!r}")
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Store:
        """Open the store at `root`, or create a temporary one for the lifetime of the application."""
        return cls(spark, root or create_scratch_folder(spark, "tables"))

    def path(self, table: Table, partition: PartitionValue | None = None) -> str:
        """Return the path of a table or of one of its partitions."""
        table_path = f"{self.root}/table={table.name}"
        return (
            table_path
            if partition is None
            else f"{table_path}/{table.partitioning.column}={partition}"
        )

    def address(self, table: Table) -> str:
        """Return the fully qualified table path, for use by other applications."""
        return files.qualify_path(self.spark, self.path(table))

    def exists(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return files.has_data(self.spark, self.path(table))

    def keeps(self, table: Table) -> bool:
        """Return whether the table directory exists, even if it contains no data."""
        return files.exists(self.spark, self.path(table))

    def create(self, table: Table) -> None:
        """Create the table directory if it is missing, so that it can be read as an empty table."""
        files.make_folder(self.spark, self.path(table))

    def declare(self, table: Table) -> None:
        """Write an empty Parquet file if the table has no data files, so that external readers can infer its schema."""
        if not self.exists(table):
            placeholder_partition = table.partitioning and (
                date(1970, 1, 1) if table.partitioning.kind == "date" else 0
            )
            empty_df, partition_cols = self._laid_out(
                table, create_empty_df(self.spark, table.columns)
            )
            empty_df.drop(*partition_cols).write.mode("append").parquet(
                self.path(table, placeholder_partition)
            )

    def read(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions, applying its merge function if it has one."""
        df = self.appended(table, partitions)
        return (
            enforce_schema(table.merge(df), table.columns, table.name)
            if table.merge
            else df
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no data files."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table.columns)
        )

    def appended(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Like `read`, but return the raw rows, so that callers can filter them before merging."""
        df = self._scan(table)
        if partitions is not None:
            df = df.where(col(table.partitioning.column).isin(*partitions))
        return enforce_schema(df, table.columns, table.name)

    def appended_on(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the raw rows of a sorted table for the given days. May also include whole days in between."""
        return self.appended(table, {day.replace(day=1) for day in days}).where(
            in_day_ranges(table.order[0], days)
        )

    def partitions(
        self, table: Table, rows: DataFrame | None = None
    ) -> list[PartitionValue]:
        """Return the distinct partition values of `rows`, or of the stored rows by default."""
        if rows is not None:
            values_df = rows.selectExpr(table.partitioning.expression)
        elif self.exists(table):
            # Selecting only the partition column reads just the Parquet footers.
            values_df = self._scan(table).select(table.partitioning.column)
        else:
            return []
        return sorted(row[0] for row in values_df.distinct().collect())

    def days(self, table: Table, rows: DataFrame) -> list[date]:
        """Return the distinct dates in `rows`, taken from the table's first sort column."""
        return [
            row[0] for row in rows.select(to_date(table.order[0])).distinct().collect()
        ]

    def version(
        self, table: Table, partition: PartitionValue | None = None
    ) -> str | None:
        """Return a fingerprint that changes on every write, since Spark file names are unique per job."""
        depth = 2 if table.partitioning and partition is None else 1
        return files.fingerprint(self.spark, self.path(table, partition), depth)

    def lost_partitions(self, table: Table) -> list[str]:
        """Return the partitions left without files by an interrupted overwrite. Rewriting them repairs the table."""
        marker_text = files.read_text(self.spark, self._swap_note(table)) or ""
        return [
            partition
            for partition in marker_text.split()
            if self.version(table, partition) is None
        ]

    def require_whole(self, table: Table) -> None:
        """Raise `LostPartitionsError` if the table has lost partitions."""
        if lost := self.lost_partitions(table):
            raise LostPartitionsError(
                f"{table.name} lost the partitions {lost} in an interrupted write"
            )

    def restore(
        self, table: Table, recompute: Callable[[], DataFrame] | None = None
    ) -> None:
        """Rewrite lost partitions from `recompute`, which returns the full table, or as empty if it is omitted."""
        if lost := self.lost_partitions(table):
            self.replace_partitions(
                table,
                (
                    recompute()
                    if recompute
                    else create_empty_df(self.spark, table.columns)
                ),
                lost,
            )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        if table.partitioning:
            self._swap_partitions(
                table, rows, self.partitions(table) + self.lost_partitions(table)
            )
        else:
            self._overwrite(table, rows, [None])

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with the matching `rows`, leaving all other partitions untouched."""
        if partitions:
            partition_filter = expr(table.partitioning.expression).isin(*partitions)
            self._swap_partitions(table, rows.where(partition_filter), partitions)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a partitioned table without reading it, then compact the affected partitions if needed."""
        self.require_whole(table)
        counts_before = files.count_files_per_folder(self.spark, self.path(table))
        rows, partition_cols = self._laid_out(table, rows)
        # With the default attempt ID, the commit would pick up task output left by a killed writer.
        writer = rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.partitionBy(*partition_cols).mode("append").parquet(
            self.path(table), compression=COMPRESSION
        )
        if counts_before:
            self._compact(table, counts_before)

    def append_missing(self, table: Table, rows: DataFrame) -> None:
        """Idempotently append the rows not yet in a partitioned table. `rows` must already be deduplicated."""
        self.require_whole(table)
        if not self.exists(table):
            self.append(table, rows)
            return
        key_cols = table.key or tuple(table.columns)
        with staged(self.spark, rows, "arrivals") as incoming_df:
            if table.order:
                # Scan only the sort columns first, then read the rest just for days with possible duplicates.
                sort_keys_df = incoming_df.select(*table.order)
                candidates_df = prefilter_by_columns(
                    self.appended_on(table, self.days(table, incoming_df)), sort_keys_df
                )
                existing_df = prefilter_by_columns(
                    self.appended_on(table, self.days(table, candidates_df)),
                    sort_keys_df,
                )
            else:
                existing_df = prefilter_by_columns(
                    self.read(table, self.partitions(table, incoming_df)),
                    incoming_df.select(*key_cols),
                )
            self.append(
                table,
                join_null_safe(
                    incoming_df, existing_df.select(*key_cols), key_cols, "left_anti"
                ),
            )

    def upsert(self, table: Table, changes: DataFrame, deleted: str = "false") -> None:
        """Upsert `changes`, with one row per key, into a partitioned table. Key matching is null-safe.

        Each change replaces the existing row, or deletes it if the SQL condition `deleted` is true. Only the
        affected partitions are rewritten.
        """
        self.require_whole(table)
        if not self.exists(table):
            self.append(table, changes.where(f"NOT ({deleted})"))
            return
        with staged(self.spark, changes, "changes") as staged_df:
            keys_df = staged_df.select(*table.key)
            upserts_df = staged_df.where(f"NOT ({deleted})").select(*table.columns)
            matched_df = join_null_safe(
                self.read(table), keys_df, table.key, "left_semi"
            )
            affected_partitions = self.partitions(
                table, upserts_df.unionByName(matched_df)
            )
            unchanged_df = join_null_safe(
                self.read(table, affected_partitions), keys_df, table.key, "left_anti"
            )
            self.replace_partitions(
                table, unchanged_df.unionByName(upserts_df), affected_partitions
            )

    def _scan(self, table: Table) -> DataFrame:
        spec = table.partitioning
        read_schema = (
            {**table.columns, spec.column: spec.kind} if spec else table.columns
        )
        return self.spark.read.schema(to_ddl(read_schema)).parquet(self.path(table))

    def _laid_out(self, table: Table, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        rows = enforce_schema(rows, table.columns, table.name)
        spec = table.partitioning
        if spec is None:
            return rows, []
        output_df = rows.withColumn(spec.column, expr(spec.expression))
        if table.regroup:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            output_df = output_df.hint("rebalance", spec.column)
        return (
            output_df.sortWithinPartitions(spec.column, *table.order)
            if table.order
            else output_df
        ), [spec.column]

    def _compact(self, table: Table, before: dict[str, int]) -> None:
        """Compact existing partitions whose file count has grown since `before` and exceeds the threshold."""
        metadata_path, counts = (
            f"{self.path(table)}/_compacted.json",
            files.count_files_per_folder(self.spark, self.path(table)),
        )
        baseline_counts = before | files.read_json_object(self.spark, metadata_path)
        to_compact = [
            name
            for name in before
            if counts[name] > max(before[name], 2 * baseline_counts[name] + SPARE_FILES)
        ]
        if to_compact:
            partitions = [name.partition("=")[2] for name in to_compact]
            self._swap_partitions(
                replace(table, regroup=True), self.read(table, partitions), partitions
            )
            counts = files.count_files_per_folder(self.spark, self.path(table))
        files.write_text(
            self.spark,
            metadata_path,
            json.dumps(baseline_counts | {name: counts[name] for name in to_compact}),
        )

    def _swap_note(self, table: Table) -> str:
        return f"{self.path(table)}/_swapping"

    def _swap_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        targets = set(map(str, partitions))
        lost = set(self.lost_partitions(table))
        at_risk = lost | {
            partition for partition in targets if self.version(table, partition)
        }
        if at_risk:
            files.write_text(
                self.spark, self._swap_note(table), " ".join(sorted(at_risk))
            )
        self._overwrite(table, rows, targets)
        files.write_text(
            self.spark, self._swap_note(table), " ".join(sorted(lost - targets))
        )

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[PartitionValue | None],
    ) -> None:
        versions_before = {
            partition: self.version(table, partition) for partition in partitions
        }
        rows, partition_cols = self._laid_out(table, rows)
        writer = rows.withColumn("table", lit(table.name)).write.partitionBy(
            "table", *partition_cols
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.root, compression=COMPRESSION
        )
        self.create(table)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for partition, version in versions_before.items():
            if (version or partition is None) and version == self.version(
                table, partition
            ):
                empty_df = create_empty_df(
                    self.spark, dict(rows.drop(*partition_cols).dtypes)
                )
                empty_df.write.mode("overwrite").parquet(self.path(table, partition))
