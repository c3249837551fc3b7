"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import hashlib
import json

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore or a dot.
VISIBLE_FILES_GLOB = "/[^_.]*"
# Batch size for fetching file listings from the JVM.
NAMES_AT_ONCE = 10_000


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves to the same location in any application."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def count_files_per_folder(spark: SparkSession, parent: str) -> dict[str, int]:
    """Return the number of data files in each immediate subfolder of `parent`, keyed by folder name."""
    fs, pattern = resolve_hadoop_path(spark, parent + VISIBLE_FILES_GLOB)
    folder_names = [
        status.getPath().getName() for status in fs.globStatus(pattern) or ()
    ]
    return {
        name: len(
            fs.globStatus(pattern.getParent().suffix(f"/{name}{VISIBLE_FILES_GLOB}"))
        )
        for name in folder_names
    }


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains any data files or partition folders."""
    fs, pattern = resolve_hadoop_path(spark, folder + VISIBLE_FILES_GLOB)
    return bool(fs.globStatus(pattern))


def fingerprint(spark: SparkSession, folder: str, depth: int = 1) -> str | None:
    """Return a hash of the data file paths `depth` levels below `folder`, or None if there are none."""
    fs, pattern = resolve_hadoop_path(spark, folder + VISIBLE_FILES_GLOB * depth)
    statuses = fs.globStatus(pattern)
    if not statuses:
        return None
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    array_utils = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
    digest = hashlib.sha256()
    for start in range(0, len(paths), NAMES_AT_ONCE):
        batch = spark.sparkContext._gateway.new_array(
            spark._jvm.Object, min(NAMES_AT_ONCE, len(paths) - start)
        )
        spark._jvm.System.arraycopy(paths, start, batch, 0, len(batch))
        digest.update(array_utils.toString(batch).encode())
    return digest.hexdigest()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json_object(spark: SparkSession, path: str) -> dict:
    """Parse a small JSON file, returning an empty dict if it is missing or corrupted by an interrupted write."""
    try:
        return json.loads(read_text(spark, path) or "{}")
    except (json.JSONDecodeError, Py4JJavaError):
        return {}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
