"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions.

Texts are duplicates if they are identical after removing whitespace; null and blank texts form a single group.
Each group keeps the row with the longest original text, breaking ties by smallest id, nulls last. Exactly one of
several identical rows is kept.

Aggregation runs in three stages: within each task, per digest and salt, and across salts. Every stage groups by
the full content as well as the digest, so a hash collision never merges distinct texts. However many duplicates a
text has, it contributes one row per task to the second stage and one row per salt to the third.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
)

from hazledger.llm.documents import (
    WHITESPACE_PATTERN,
    row_key,
    stored,
    select_rows_by_key,
    sanitize_text,
)
from hazledger.operators.joins import join_skewed

NUM_SALTS = 64
DigestFunction = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, a `kept` flag and its `digest`."""
    candidates = _prepare_candidates(docs, digest)
    aggregated = _aggregate_duplicates(candidates, salts)
    groups = stored(aggregated.drop("content"), "copy-groups")
    join_keys = ["digest"]
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():
        # Hash collision: distinct texts share a digest, so the join key must also include the content.
        groups = aggregated
        join_keys = ["digest", "content"]

    # Materialize to make the generated row ids stable; they are the only way to distinguish identical rows.
    members = stored(
        candidates.select(
            *join_keys, "rank", monotonically_increasing_id().alias("row")
        ),
        "copy-members",
    )
    first_rows = members.groupBy(*join_keys, "rank").agg(F.min("row").alias("keep_row"))
    canonical_rows = groups.join(first_rows, [*join_keys, "rank"]).select(
        *join_keys, col("rank.key.doc_id").alias("keep_id"), "group_size", "keep_row"
    )
    return join_skewed(members, canonical_rows, join_keys).selectExpr(
        "rank.key.doc_id", "keep_id", "group_size", "row = keep_row AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Deduplicate `docs`, keeping one row per group of exact duplicates."""
    keep_keys = stored(
        _aggregate_duplicates(_prepare_candidates(docs, digest), salts).select(
            "rank.key"
        ),
        "copy-winners",
    )
    return select_rows_by_key(docs, row_key(), keep_keys)


def _prepare_candidates(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    """Return each row's normalized `content`, its `digest`, and a `rank` that is lowest for the row to keep."""
    rank = struct(
        (-length(sanitize_text())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        row_key(),
    )
    normalized = docs.select(
        regexp_replace(sanitize_text(), WHITESPACE_PATTERN, "").alias("content"),
        rank.alias("rank"),
    )
    return normalized.withColumn("digest", digest(col("content")))


def _aggregate_duplicates(candidates: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with the minimum `rank` and the `group_size`."""
    # The salt is constant within a task, so the map-side partial aggregation serves as the first stage.
    salted = candidates.withColumn("salt", spark_partition_id() % salts)
    per_salt = salted.groupBy("digest", "salt", "content").agg(
        F.min("rank").alias("rank"), count("*").alias("n")
    )
    return per_salt.groupBy("digest", "content").agg(
        F.min("rank").alias("rank"), F.sum("n").alias("group_size")
    )
