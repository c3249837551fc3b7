"""An incremental suffix array index, built in batches with the logarithmic method of Bentley and Saxe.

Each new batch gets its own suffix array. That array is merge-joined with every existing level, and tied suffixes
(those with the same indexed prefix) are logged as candidate long matches. Levels of similar size are then
compacted, so both the number of levels and the number of times a suffix is rewritten are logarithmic.

The arrays are sparse. Each window of `min_match` bytes selects one suffix that starts inside it (its minimizer),
based only on content, so identical windows select identical suffixes and no match is missed. Suffixes are sorted
by their first `depth` bytes, which are stored inline so that scans do not need the source texts;
`hazledger.llm.repeats` extends the sort order for tied suffixes.

Each level is a table bucketed and sorted by suffix, so scans and merges are bucketed sort-merge joins with no
shuffle. A level has one row per distinct suffix, regardless of how often a passage occurs.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazledger.llm.arrays import split_batches
from hazledger.llm.documents import ROW_KEY_TYPE, row_key, shuffles_freed, sanitize_text
from hazledger.operators.joins import join_skewed
from hazledger.sources import files
from hazledger.sources.scratch import staged

# A suffix is selected by `windows` consecutive windows starting at offset `first`, and starts at `first + lead`.
# If those windows then repeat, `periodic` is the length of the repeating span, whose other suffixes are not indexed.
POSITION_FIELDS = ("first", "lead", "windows", "periodic")
POSITION_TYPE = f"struct<key {ROW_KEY_TYPE}, {', '.join(f'{name} int' for name in POSITION_FIELDS)}>"
# The position is null for a tied suffix; all of its occurrences are recorded in the tie log instead.
LEVEL_SCHEMA = f"suffix binary, position {POSITION_TYPE}"
# Two levels are merged unless the older one is more than this many times the size of the newer one.
LEVEL_GROWTH_FACTOR = 1.5
GRAM_BYTES = 8
GRAM_MIXER = np.uint64(0x9E3779B97F4A7C15)
HASH_BITS = np.uint64(0xFFFFFFFF00000000)
WINDOWS_AT_ONCE = 2**17


@dataclass(frozen=True)
class SuffixSampling:
    """Minimizer sampling parameters. About two suffixes are indexed per `min_match - depth` bytes."""

    min_match: int = 400
    depth: int = 64

    def __post_init__(self) -> None:
        if not GRAM_BYTES <= self.depth <= self.min_match:
            raise ValueError(f"depth must be between {GRAM_BYTES} and min_match")

    def places(self, text: bytes) -> list[list[int]]:
        """Return the `POSITION_FIELDS` values of each sampled suffix of a text."""
        positions, previous_context = [], None
        for window_start, suffix_start, n_windows in self._elections(text):
            window_end = window_start + n_windows - 1 + self.min_match
            context = text[window_start:window_end]
            if context == previous_context:
                positions[-1][3] = window_end - positions[-1][0]
            else:
                positions.append(
                    [window_start, suffix_start - window_start, n_windows, 0]
                )
            previous_context = context
        return positions

    def _elections(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield (first window offset, suffix offset, window count) for each run of windows that share a minimizer.

        The minimizer is the leftmost suffix whose leading n-gram has the smallest hash.
        """
        total_windows = len(text) - self.min_match + 1
        n_candidates = self.min_match - self.depth + 1
        for chunk_start in range(0, total_windows, WINDOWS_AT_ONCE):
            n_windows = min(WINDOWS_AT_ONCE, total_windows - chunk_start)
            ngrams = np.ndarray(
                n_windows + n_candidates - 1, "<u8", text, chunk_start, strides=(1,)
            )
            minimizers = (ngrams * GRAM_MIXER & HASH_BITS) | np.arange(
                chunk_start, chunk_start + len(ngrams), dtype=np.uint64
            )
            span = 1
            while span < n_candidates:
                step = min(span, n_candidates - span)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            boundaries = np.concatenate(
                (
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [n_windows],
                )
            )
            run_starts = boundaries[:-1]
            yield from zip(
                (chunk_start + run_starts).tolist(),
                (minimizers[run_starts] & ~HASH_BITS).tolist(),
                np.diff(boundaries).tolist(),
            )


class SuffixIndex:
    """Index levels and a tie log stored in `folder`. Reopening a folder resumes after its last committed batch.

    For a new index, `buckets` defaults to the session's number of shuffle partitions. Concurrent writers are not
    supported. Levels written by this instance are deleted after compaction; compacted levels from earlier runs
    stay on disk and are listed in `retired`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sampling: SuffixSampling = SuffixSampling(),
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.sampling = sampling
        manifest = {
            "sampling": asdict(sampling),
            "buckets": buckets or self._shuffle_partitions(),
            "logs": [],
        }
        while next_manifest := files.read_json_object(
            spark, self._manifest(len(manifest["logs"]) + 1)
        ):
            manifest = next_manifest
        if manifest["sampling"] != asdict(sampling):
            raise ValueError(
                f"the index in {folder} was built with {manifest['sampling']}"
            )
        self.buckets: int = manifest["buckets"]
        # (name, suffix count) for each level, oldest and largest first.
        self.levels: list[tuple[str, int]] = [
            tuple(level) for level in manifest.get("levels", [])
        ]
        self.retired: list[str] = manifest.get("retired", [])
        self._logs: list[str] = manifest["logs"]
        self._written: set[str] = set()

    def add(self, batch_df: DataFrame) -> None:
        """Index a batch of documents and log suffix ties within the batch and against all earlier batches."""
        log = f"ties-{uuid.uuid4().hex}"
        with shuffles_freed(self.spark):
            with staged(
                self.spark, self._suffixes(batch_df), "suffixes"
            ) as suffixes_df:
                position_if_unique = expr(
                    "if(count(*) = 1 AND max(position.periodic) = 0, min(position), NULL) AS position"
                )
                levels = [
                    *self.levels,
                    self._write_level(
                        suffixes_df.groupBy("suffix").agg(position_if_unique)
                    ),
                ]
                self._log_ties(suffixes_df, self.level(levels[-1][0]), log)
            compacted_levels = []
            while (
                len(levels) > 1 and levels[-2][1] <= LEVEL_GROWTH_FACTOR * levels[-1][1]
            ):
                (newer, _), (older, _) = levels.pop(), levels.pop()
                levels.append(
                    self._write_level(
                        merge_levels(self.level(older), self.level(newer)),
                        in_buckets=True,
                    )
                )
                compacted_levels += [older, newer]
        self._commit(levels, log, compacted_levels)

    def ties(self) -> DataFrame:
        """Return the `position` of every suffix that shares its first `depth` bytes with another. Rows may repeat."""
        if not self._logs:
            return self.spark.createDataFrame([], f"position {POSITION_TYPE}")
        return self.spark.read.schema(f"position {POSITION_TYPE}").parquet(
            *(f"{self.folder}/{log}" for log in self._logs)
        )

    def level(self, name: str) -> DataFrame:
        """Read a level as a bucketed table so the query planner can use its bucketing."""
        with self._table_name() as table:
            location = files.qualify_path(self.spark, f"{self.folder}/{name}").replace(
                "'", "\\'"
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({LEVEL_SCHEMA}) USING parquet "
                f"CLUSTERED BY (suffix) SORTED BY (suffix) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _suffixes(self, batch_df: DataFrame) -> DataFrame:
        texts_df = batch_df.select(
            row_key(), sanitize_text().cast("binary").alias("text")
        )
        return texts_df.mapInArrow(
            partial(_sample_suffixes, self.sampling), LEVEL_SCHEMA
        )

    def _log_ties(
        self, suffixes_df: DataFrame, new_level_df: DataFrame, log: str
    ) -> None:
        ties_df = new_level_df.where("position IS NULL")
        for name, _ in self.levels:
            ties_df = ties_df.union(scan_level(self.level(name), new_level_df))
        # A hash is a sufficient join key for the batch's occurrences: later comparison discards any false positives.
        select_exprs = ["xxhash64(suffix) AS tag", "position"]
        with staged(self.spark, ties_df.selectExpr(*select_exprs), "ties") as ties_df:
            batch_ties_df = join_skewed(
                suffixes_df.selectExpr(*select_exprs),
                ties_df.select("tag"),
                "tag",
                "left_semi",
            )
            batch_ties_df.union(ties_df.where("position IS NOT NULL")).select(
                "position"
            ).write.parquet(f"{self.folder}/{log}")

    def _write_level(
        self, rows: DataFrame, in_buckets: bool = False
    ) -> tuple[str, int]:
        """Write rows grouped by suffix as a new level and return its name and row count.

        When partitions align with buckets, each bucket is written as a single sorted file.
        """
        if not in_buckets and self.buckets != self._shuffle_partitions():
            rows = rows.repartition(self.buckets, "suffix")
        name = f"level-{uuid.uuid4().hex}"
        self._written.add(name)
        with self._table_name() as table:
            writer = (
                rows.write.bucketBy(self.buckets, "suffix")
                .sortBy("suffix")
                .option("compression", "zstd")
            )
            writer.saveAsTable(
                table,
                "parquet",
                path=files.qualify_path(self.spark, f"{self.folder}/{name}"),
            )
        return (
            name,
            self.spark.read.schema(LEVEL_SCHEMA)
            .parquet(f"{self.folder}/{name}")
            .count(),
        )

    def _commit(
        self, levels: list[tuple[str, int]], log: str, compacted_levels: list[str]
    ) -> None:
        logs = [*self._logs, log]
        retired = [
            *self.retired,
            *(name for name in compacted_levels if name not in self._written),
        ]
        manifest = dict(
            sampling=asdict(self.sampling),
            buckets=self.buckets,
            levels=levels,
            logs=logs,
            retired=retired,
        )
        files.write_text(self.spark, self._manifest(len(logs)), json.dumps(manifest))
        self.levels, self._logs, self.retired = levels, logs, retired
        for name in self._written.intersection(compacted_levels):
            file_system, location = files.resolve_hadoop_path(
                self.spark, f"{self.folder}/{name}"
            )
            file_system.delete(location, True)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary name for an external table, and drop the table on exit, leaving its files in place.

        A table is needed because bucketing metadata can only be stored in the catalog.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _manifest(self, batches: int) -> str:
        return f"{self.folder}/manifest-{batches:06}.json"

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))


def scan_level(level_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Return the rows of `level_df` whose suffix is also in `probe_df`, using a sort-merge semi join."""
    return level_df.join(probe_df.hint("merge"), "suffix", "left_semi")


def merge_levels(older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
    """Merge two levels with a sort-merge join. A suffix present in both is marked as tied with a null position."""
    joined_df = older_df.selectExpr("suffix", "struct(position) AS a").join(
        newer_df.selectExpr("suffix", "struct(position) AS b").hint("merge"),
        "suffix",
        "full",
    )
    return joined_df.selectExpr(
        "suffix",
        "CASE WHEN a IS NULL THEN b.position WHEN b IS NULL THEN a.position END AS position",
    )


def _sample_suffixes(
    sampling: SuffixSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        suffixes, positions, counts = [], [], []
        for text in chunk["text"].to_pylist():
            doc_positions = sampling.places(text)
            suffixes += [
                text[first + lead : first + lead + sampling.depth]
                for first, lead, _, _ in doc_positions
            ]
            positions += doc_positions
            counts.append(len(doc_positions))
        keys = chunk["key"].take(np.repeat(np.arange(chunk.num_rows), counts))
        columns = np.array(positions, np.int32).reshape(-1, len(POSITION_FIELDS)).T
        position_structs = pa.StructArray.from_arrays(
            [keys, *columns], ["key", *POSITION_FIELDS]
        )
        yield pa.record_batch(
            {"suffix": pa.array(suffixes, pa.binary()), "position": position_structs}
        )
