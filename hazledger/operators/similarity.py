"""Exact Jaccard similarity join on token sets.

Tokens in each set are sorted by ascending frequency. Two similar sets can differ in only a few tokens, so
their first few shared tokens fall within a short prefix of both. Each set emits a signature for every
combination of positions those tokens could occupy, and only sets that share a signature are compared. This is
multi-token prefix filtering (Wang, Li and Feng, SIGMOD 2012): a single frequent token, such as a brand or
colour, is not enough to produce a candidate pair, and there are no false negatives.
"""

from __future__ import annotations

import math
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import (
    join_group_total,
    join_skewed,
    join_tiled,
    repartition_for_fan_out,
)
from hazledger.sources.scratch import materialize

# Target number of signatures per set, which limits the signature width.
# Sets with at least `LONG_SET_THRESHOLD` tokens use single-token signatures.
SIGNATURE_BUDGET = 35
LONG_SET_THRESHOLD = 32
# Floating-point tolerance, so that a product such as 0.7 * 10 is not rounded up to the next integer.
EPSILON = 1e-9


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return all (`left_id`, `right_id`) pairs whose Jaccard `similarity` is at least `threshold`.

    `members` must have an `id`, an array of distinct `tokens`, and an `on_left` flag giving the join side.
    Identical sets are deduplicated before comparison. Members with no tokens never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    member_sets = members.where("size(tokens) > 0").selectExpr(
        "id", "on_left", "sort_array(tokens) AS tokens"
    )
    member_sets = materialize(
        member_sets.selectExpr(
            "*", "unhex(md5(to_json(struct(on_left, tokens)))) AS set_id"
        ),
        "members",
    )
    sets = materialize(
        _sort_tokens_by_frequency(member_sets.drop("id").distinct()), "sets"
    )

    pairs = _generate_candidate_pairs(sets, threshold)
    for side in ("left", "right"):
        pairs = join_skewed(
            pairs,
            sets.selectExpr(f"set_id AS {side}_set", f"tokens AS {side}_tokens"),
            f"{side}_set",
        )
    overlap = "size(array_intersect(left_tokens, right_tokens))"
    pairs = pairs.selectExpr(
        "left_set",
        "right_set",
        f"{overlap} / (size(left_tokens) + size(right_tokens) - {overlap}) AS similarity",
    ).where(col("similarity") >= threshold)
    return _expand_to_member_pairs(pairs, member_sets).select(
        "left_id", "right_id", "similarity"
    )


def get_signature_positions(threshold: float) -> set[tuple[int, bool, tuple[int, ...]]]:
    """Return the signature patterns for pairs of short sets, as (set size, is larger set, token positions)."""
    patterns = set()
    for larger_size in range(1, LONG_SET_THRESHOLD):
        min_size = max(1, math.ceil(threshold * larger_size - EPSILON))
        widths = [
            w
            for w in range(1, min_size + 1)
            if math.comb(larger_size - min_size + w, w) <= SIGNATURE_BUDGET
        ]
        width = max(widths, default=1)
        for smaller_size in range(min_size, larger_size + 1):
            overlap = max(
                min_size,
                math.ceil(
                    threshold / (1 + threshold) * (larger_size + smaller_size) - EPSILON
                ),
            )
            for size, as_larger in ((larger_size, True), (smaller_size, False)):
                patterns.update(
                    (size, as_larger, pos)
                    for pos in combinations(range(size - overlap + width), width)
                )
    return patterns


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by the number of sets that contain them, rarest first."""
    tokens = sets.selectExpr("set_id", "on_left", "explode(tokens) AS token")
    with_counts = join_group_total(tokens, "token", count("*").alias("uses"))
    return summarize(
        with_counts,
        "set_id",
        "on_left",
        tokens="sort_array(collect_list(struct(uses, token))).token",
    )


def _generate_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate each set's signatures for both roles: as the larger and as the smaller set of a pair."""
    spark = sets.sparkSession
    sizes, roles, positions = zip(*sorted(get_signature_positions(threshold)))
    patterns = spark.createDataFrame(
        pa.table({"size": sizes, "as_larger": roles, "positions": positions})
    )
    sets = sets.selectExpr("*", "bigint(size(tokens)) AS size")
    set_cols = ("set_id", "on_left", "size")

    joined = repartition_for_fan_out(
        sets, "set_id", sets.count() * SIGNATURE_BUDGET
    ).join(broadcast(patterns), "size")
    short_signatures = joined.selectExpr(
        *set_cols,
        "as_larger",
        "xxhash64(transform(positions, position -> tokens[int(position)])) AS signature",
    )

    def build_single_token_signatures(
        as_larger: bool, min_size: float, min_overlap_ratio: float
    ) -> DataFrame:
        prefix = f"slice(tokens, 1, int(size - ceil({min_overlap_ratio}D * size - {EPSILON}) + 1))"
        tokens = sets.where(col("size") >= min_size - EPSILON).selectExpr(
            *set_cols, f"explode({prefix}) AS token"
        )
        return tokens.selectExpr(
            *set_cols, f"{as_larger} AS as_larger", "xxhash64(token) AS signature"
        )

    long_as_larger = build_single_token_signatures(True, LONG_SET_THRESHOLD, threshold)
    long_as_smaller = build_single_token_signatures(
        False, threshold * LONG_SET_THRESHOLD, 2 * threshold / (1 + threshold)
    )
    return short_signatures.unionByName(long_as_larger).unionByName(long_as_smaller)


def _generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs of sets that share a signature in opposite roles and pass the length filter."""
    signatures = _generate_signatures(sets, threshold)
    left = signatures.where("on_left").selectExpr(
        "signature",
        "as_larger AS left_is_larger",
        "set_id AS left_set",
        "size AS left_size",
    )
    right = signatures.where("NOT on_left").selectExpr(
        "signature",
        "NOT as_larger AS left_is_larger",
        "set_id AS right_set",
        "size AS right_size",
    )
    candidates = join_tiled(left, right, ["signature", "left_is_larger"]).where(
        "left_is_larger = (left_size >= right_size)"
        f" AND least(left_size, right_size) >= {threshold}D * greatest(left_size, right_size) - {EPSILON}"
    )
    return candidates.select("left_set", "right_set").distinct()


def _expand_to_member_pairs(pairs: DataFrame, member_sets: DataFrame) -> DataFrame:
    """Expand set pairs into member pairs, salting the join into tiles because both sides can be heavily skewed."""
    left = member_sets.where("on_left").selectExpr(
        "set_id AS left_set", "id AS left_id"
    )
    right = member_sets.where("NOT on_left").selectExpr(
        "set_id AS right_set", "id AS right_id"
    )
    tile_counts = summarize(right, "right_set", tiles="floor(sqrt(count(*)))")
    salted_right = join_skewed(right, tile_counts, "right_set").selectExpr(
        *right.columns, "pmod(xxhash64(right_id), tiles) AS tile"
    )
    left_pairs = repartition_for_fan_out(
        join_skewed(join_skewed(pairs, tile_counts, "right_set"), left, "left_set"),
        "left_id",
    )
    return join_skewed(
        left_pairs.selectExpr("*", "explode(sequence(0, tiles - 1)) AS tile"),
        salted_right,
        ["right_set", "tile"],
    )
