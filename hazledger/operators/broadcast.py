"""Prefilter large tables before a shuffle join. No extra work is added when the other side can be broadcast.

The session's broadcast threshold selects the strategy. Downstream joins return the same rows either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed

# Maximum Bloom filter size in 64-bit words, regardless of the session's broadcast threshold.
MAX_FILTER_WORDS = 2**22
# Offsets into a key's hash from which its three bit positions are read.
BIT_OFFSETS = (46, 52, 58)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcast joins are disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast_all(*lookups: DataFrame) -> bool:
    """Return whether every lookup's estimated size, as shown by `explain("cost")`, fits the broadcast threshold."""
    threshold = get_broadcast_threshold(lookups[0].sparkSession)
    return all(
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
        for lookup in lookups
    )


def distinct_if_shuffled(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Deduplicate `df` early if joining the lookups requires a shuffle. Use only when the result is distinct anyway.

    Duplicate rows compress so well that adaptive query execution (AQE) does not detect them as skew.
    """
    return df if can_broadcast_all(*lookups) else df.distinct()


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most non-matching rows without shuffling `df`, when `keys_df` is too large to broadcast.

    `keys_df` has one column, with the name and type of the join key. Matching rows are never dropped, but false
    positives can remain, so an exact join must follow.
    """
    words = _get_bloom_filter_words(df.sparkSession)
    return (
        df
        if words < 1 or can_broadcast_all(keys_df)
        else apply_bloom_filter(df, keys_df, words)
    )


def prefilter_by_columns(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows that match `keys_df` on all its columns, without shuffling `df`."""
    hash_expr = f"xxhash64({', '.join(keys_df.columns)}) AS _wanted"
    hashed_df = df.selectExpr("*", hash_expr)
    key_hashes = keys_df.selectExpr(hash_expr)
    return (
        hashed_df.join(key_hashes, "_wanted", "left_semi")
        if can_broadcast_all(key_hashes)
        else prefilter(hashed_df, key_hashes)
    ).drop("_wanted")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that match `keys_df` on all its columns. Few non-matching rows are shuffled."""
    candidates = df if can_broadcast_all(keys_df) else prefilter_by_columns(df, keys_df)
    return join_skewed(candidates, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is not in the single-column `keys_df`. Few of those rows are shuffled."""
    words = _get_bloom_filter_words(df.sparkSession)
    if words < 1 or can_broadcast_all(keys_df):
        return join_skewed(df, keys_df, keys_df.columns, "left_anti")
    false_positives = join_skewed(
        apply_bloom_filter(df, keys_df, words), keys_df, keys_df.columns, "left_anti"
    )
    return apply_bloom_filter(df, keys_df, words, "left_anti").union(false_positives)


def approx_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the `semi_join` rows plus all rows of a few false-positive keys.

    `df` is shuffled only if broadcast joins are disabled.
    """
    return (
        prefilter_by_columns(df, keys_df)
        if _get_bloom_filter_words(df.sparkSession) > 0
        else semi_join(df, keys_df)
    )


def _get_bloom_filter_words(spark: SparkSession) -> int:
    return min(get_broadcast_threshold(spark) // 8, MAX_FILTER_WORDS)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, words: int, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that pass a Bloom filter built from `keys_df`, broadcasting at most `words` rows.

    Each key sets three bits in one word. At eight keys per word, the false positive rate is about 4%. Spark's own
    runtime filters do not help here, as they are built only from a small side that has a selective filter.
    With `how='left_anti'`, return the rows that do not pass.
    """
    (key,) = keys_df.columns
    word_index = f"pmod(xxhash64(`{key}`), {words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {offset}) & 63))"
        for offset in BIT_OFFSETS
    )
    bloom_filter = summarize(
        keys_df, expr(f"{word_index} AS _word"), _bits=f"bit_or({bitmask})"
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )
