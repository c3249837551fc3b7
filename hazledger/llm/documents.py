"""Shared column expressions and transformations for tokenization, row keys and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import repartition_for_fan_out
from hazledger.operators.ranking import top_k
from hazledger.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Data type of the column returned by `row_key`.
ROW_KEY_TYPE = "struct<doc_id long, content long>"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row is replicated in chunks of at most this many copies, and the chunks are distributed across tasks.
COPIES_PER_CHUNK = 10_000


def sanitize_text(column: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*extra_cols: str) -> Column:
    """Build a composite `key` from the id and a hash of the text and `extra_cols`, since ids may not be unique."""
    return struct(
        document_id(), xxhash64(sanitize_text(), *extra_cols).alias("content")
    ).alias("key")


def row_variant() -> Column:
    """Hash all columns into a `variant` that distinguishes rows with the same key but different values."""
    return xxhash64(struct("*").cast("string")).alias("variant")


def select_rows_by_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each of the distinct keys in `keys_df`, breaking ties deterministically."""
    return (
        _deduplicate_by_key(docs, key)
        .join(keys_df.select("key"), "key")
        .select("row.*")
    )


def replicate_rows(
    docs: DataFrame, key: Column, copies_df: DataFrame, portion: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Like `select_rows_by_key`, but repeat each row by the sum of `copies` for its key in `copies_df`."""
    totals = stored(
        summarize(copies_df, "key", copies="sum(copies)").where("copies > 0"), "copies"
    )
    small_keys = totals.where(f"copies <= {portion}")
    large_keys = totals.where(f"copies > {portion}")
    rows = _deduplicate_by_key(docs, key).join(small_keys, "key")
    if num_chunked_copies := large_keys.agg(F.sum("copies")).first()[0]:
        offsets = explode(expr(f"sequence(0, copies - 1, {portion})"))
        chunks = (
            _deduplicate_by_key(docs, key)
            .join(large_keys, "key")
            .withColumn("start", offsets)
        )
        repartitioned = repartition_for_fan_out(
            chunks, ["key", "start"], num_chunked_copies
        )
        rows = rows.union(
            repartitioned.selectExpr("key", "row", f"least(copies - start, {portion})")
        )
    return rows.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per `key`, packed into the struct `row`. Duplicates are dropped before the shuffle."""
    packed = docs.select(key, row_variant(), struct("*").alias("row"))
    return top_k(packed, ["key"], ["variant"], 1).select("key", "row")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark otherwise re-evaluates it per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each job. The files are not needed once the result is written."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the shared scratch directory, clean up its shuffle files, and read it back."""
    with shuffles_freed(df.sparkSession):
        return materialize(df, label, compression="zstd")
