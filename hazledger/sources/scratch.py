"""Materialize intermediate results on the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hazledger.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet compression codec for stored tables and staged data.
COMPRESSION = "zstd"
# Tracks the scratch folders created while `IterationCheckpointer.compute` runs in the current thread.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    path = f"{shared_root(spark)}/hazledger-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_folders.get([]).append(path)
    return path


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` with the given writer options and read them back to truncate lineage and get size statistics."""
    return _write_and_read(
        rows.sparkSession,
        rows,
        create_scratch_folder(rows.sparkSession, label),
        **options,
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch folder when the context exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield _write_and_read(spark, rows, folder, compression=COMPRESSION)
    finally:
        _delete_scratch_folder(spark, folder)


class IterationCheckpointer:
    """Checkpoint the state of each loop iteration, deleting the previous checkpoint once the next is written."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` as the next state. The previously returned DataFrame can no longer be read."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, self._label
        )
        state_df = _write_and_read(rows.sparkSession, rows, self._folder)
        if previous_folder:
            _delete_scratch_folder(rows.sparkSession, previous_folder)
        return state_df

    def compute(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the result of `step` as the next state, then delete any scratch folders the step created."""
        created_folders: list[str] = []
        token = _scratch_folders.set(created_folders)
        try:
            df = step()
        finally:
            _scratch_folders.reset(token)
        state_df = self.write(df)
        for folder in created_folders:
            _delete_scratch_folder(df.sparkSession, folder)
        return state_df


def _delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
