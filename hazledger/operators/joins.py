"""Skew-tolerant equi-joins.

Join keys must have the same names and types on both sides. Results have the left columns, then the right non-key ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

JoinKeys = str | Sequence[str]

# Maximum number of salted keys, which bounds the broadcast size. Any other key holds less than
# 1 / MAX_SALTED_KEYS of the rows and is joined without salting.
MAX_SALTED_KEYS = 2000
# Target number of output rows per task for `repartition_for_fan_out` and `join_tiled`.
ROWS_PER_TASK = 4_000_000


def _quote_keys(keys: JoinKeys) -> list[str]:
    return [f"`{key}`" for key in _normalize_keys(keys)]


def _normalize_keys(keys: JoinKeys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _keys_not_null_sql(keys: JoinKeys) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in _quote_keys(keys))


def _get_key_types(df: DataFrame, keys: JoinKeys) -> list[str]:
    types = {name.lower(): dtype for name, dtype in df.dtypes}
    return [types[key.lower()] for key in _normalize_keys(keys)]


def _join_with_operator(
    operator: str, left: DataFrame, right: DataFrame, keys: JoinKeys, how: str
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in _normalize_keys(keys)}
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def join_skewed(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key across tasks. Null keys never match.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A lookup that was just grouped by the key, or a later `distinct` that
    includes it, silently disables the optimization. Adding a synthetic 64-bit key, used only by this join,
    keeps other operators from sharing the join's shuffle. Spark still broadcasts a side that is small enough.

    Hashes do not compress, so when the lookup adds columns the hash is computed in the join condition instead of being
    shuffled. It is seeded with those column names to distinguish it from that of an adjacent join on the same key.
    """
    keys = _quote_keys(on)
    types = _get_key_types(left, on)
    if types != _get_key_types(right, on):
        raise TypeError(
            f"the keys {_normalize_keys(on)} are {types} on the left but {_get_key_types(right, on)} on the right"
        )
    keys_not_null = _keys_not_null_sql(on)
    if how in ("inner", "left_semi"):
        left = left.where(keys_not_null)
    added_cols = [
        name
        for name in right.columns
        if name.lower() not in map(str.lower, _normalize_keys(on))
    ]
    if added_cols and how in ("inner", "left") and types != ["bigint"]:
        seed = zlib.crc32(" ".join(added_cols).encode())
        aliases = {key: f"_right_{key}" for key in _normalize_keys(on)}
        left_exprs, right_exprs = (
            [f"xxhash64({seed}, {', '.join(side)})", *side]
            for side in (keys, _quote_keys(aliases.values()))
        )
        predicates = list(map(" = ".join, zip(left_exprs, right_exprs)))
        # Sort on a single key before its hash: rows with adjacent keys tend to be similar, so the next shuffle is smaller.
        condition = expr(
            " AND ".join(reversed(predicates) if len(keys) == 1 else predicates)
        )
        return left.join(
            right.where(keys_not_null).withColumnsRenamed(aliases), condition, how
        ).drop(*aliases.values())
    if types == ["bigint"]:
        # A bigint needs no hash, only an identity expression that the planner does not trace back to the column.
        synthetic_key = f"greatest({keys[0]}, {keys[0]}) AS _tag"
        compared_keys = []
        redundant_keys = _normalize_keys(on)
    else:
        # A hash also sorts much faster than strings with a common prefix, such as order numbers.
        synthetic_key = f"xxhash64({', '.join(keys)}) AS _tag"
        compared_keys = _normalize_keys(on)
        redundant_keys = []
    lookup = (
        right.where(keys_not_null).selectExpr("*", synthetic_key).drop(*redundant_keys)
    )
    return _join_with_operator(
        "=", left.selectExpr("*", synthetic_key), lookup, ["_tag", *compared_keys], how
    ).drop("_tag")


def salted_left_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, rows_per_salt: int = 10_000
) -> DataFrame:
    """Left join with salting, for when one left row may match a very large number of distinct right rows.

    AQE never splits the nullable side of an outer join. Instead, the right rows of each hot key are
    distributed across salts, and only the left rows of those keys are replicated for every salt.
    """
    keys = _normalize_keys(on)
    # Dropping null keys here gives the count and the join the same input, which Spark then computes once.
    right = right.where(_keys_not_null_sql(on))
    hot_keys = right.groupBy(*keys).count().where(f"count > {rows_per_salt}")
    salt_counts = broadcast(
        hot_keys.orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .selectExpr(*_quote_keys(on), f"ceil(count / {rows_per_salt}) AS _salts")
    )
    salted_right = right.join(salt_counts, keys, "left").withColumn(
        "_salt",
        expr(
            f"pmod(xxhash64({', '.join(_quote_keys(right.columns))}), coalesce(_salts, 1))"
        ),
    )
    replicated_left = left.join(salt_counts, keys, "left").selectExpr(
        *_quote_keys(left.columns),
        "_salts",
        "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt",
    )
    joined = join_skewed(
        replicated_left,
        salted_right.withColumnRenamed("_salts", "_met"),
        [*keys, "_salt"],
        "left",
    )
    # A salted key always has matches, so an empty salt bucket must not add a null-padded row.
    return joined.where("_salts IS NULL OR _met IS NOT NULL").drop(
        "_salts", "_salt", "_met"
    )


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    rows_per_tile: int = ROWS_PER_TASK,
    share_shuffles: bool = False,
) -> DataFrame:
    """Inner join distinct rows on a many-to-many key.

    AQE detects skew from input size, which can be tiny compared with the output. Each key with a large output is
    therefore split into a grid of tiles: left rows are hashed across the grid's rows, and right rows across its columns.

    Counting the keys recomputes each side with fewer columns. If both sides come from shuffles and the result
    keeps their columns, `share_shuffles` makes the count reuse the same shuffles as the join instead.
    """
    keys = _normalize_keys(on)
    tile_side = math.isqrt(rows_per_tile)
    if share_shuffles:
        left = left.where(_keys_not_null_sql(on))
        right = right.where(_keys_not_null_sql(on))

    def count_duplicate_keys(df: DataFrame, count_col: str) -> DataFrame:
        # Spark reuses a shuffle only if it has the same columns. An always-true predicate prevents column pruning.
        predicate = (
            f"hash({', '.join(_quote_keys(df.columns))}) % 2 < 2"
            if share_shuffles
            else "true"
        )
        return (
            df.groupBy(*keys)
            .agg(expr(f"count_if({predicate}) AS {count_col}"))
            .where(f"{count_col} > 1")
        )

    counts = count_duplicate_keys(left, "_lefts").join(
        count_duplicate_keys(right, "_rights"), keys
    )
    output_rows = expr("double(_lefts) * _rights")
    hot_keys = (
        counts.where(output_rows > rows_per_tile)
        .orderBy(output_rows.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    grids = hot_keys.selectExpr(
        *_quote_keys(on),
        f"ceil(_lefts / greatest({tile_side}, {rows_per_tile} / _rights)) AS _rows",
        f"ceil(_rights / greatest({tile_side}, {rows_per_tile} / _lefts)) AS _columns",
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        columns = _quote_keys(df.columns)
        return df.join(broadcast(grids), keys, "left").selectExpr(
            *columns,
            f"if({hash_axis}s > 1, pmod(xxhash64({', '.join(columns)}), {hash_axis}s), 0) AS {hash_axis}",
            f"explode(sequence(0, coalesce({replicate_axis}s, 1) - 1)) AS {replicate_axis}",
        )

    # Force a sort-merge join: broadcasting the small side would leave the tiles in the other side's few partitions.
    tiled_right = assign_tiles(right, "_column", "_row").hint("merge")
    return join_skewed(
        assign_tiles(left, "_row", "_column"), tiled_right, [*keys, "_row", "_column"]
    ).drop("_row", "_column")


def get_hot_keys(counts: DataFrame, threshold: int) -> DataFrame:
    """Return the most frequent keys above `threshold`, few enough to broadcast, from a table of key and `count`."""
    key = counts.columns[0]
    hot_keys = counts.where(f"{_keys_not_null_sql(key)} AND count > {threshold}")
    return hot_keys.orderBy(desc("count"), key).limit(MAX_SALTED_KEYS).select(key)


def split_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is in `keys_df` and all other rows, broadcasting `keys_df` to avoid a shuffle."""
    broadcast_keys = broadcast(keys_df.toDF("_listed"))
    condition = expr(f"`{key}` = _listed")
    return df.join(broadcast_keys, condition, "left_semi"), df.join(
        broadcast_keys, condition, "left_anti"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other. The key columns come from the left side."""
    return _join_with_operator("<=>", left, right, on, how)


def join_group_total(df: DataFrame, keys: JoinKeys, *aggregates: Column) -> DataFrame:
    """Add group-level aggregates to every row. Rows with a null key are dropped.

    A window function would move each group into one task; this uses map-side aggregation and joins the result back.
    """
    return join_skewed(df, df.groupBy(*_normalize_keys(keys)).agg(*aggregates), keys)


def deduplicate_with_count(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows and record each row's number of occurrences in `count_col`.

    Weighting a sum by this count is equivalent to joining every duplicate, without the fan-out.
    """
    return df.groupBy(*df.columns).count().withColumnRenamed("count", count_col)


def repartition_for_fan_out(
    df: DataFrame, keys: JoinKeys, estimated_rows: int = 0
) -> DataFrame:
    """Repartition by `keys` before a fan-out step. `estimated_rows` is that step's output row count, if known.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their input size.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, estimated_rows // ROWS_PER_TASK
    )
    return df.repartition(num_partitions, *_normalize_keys(keys))
