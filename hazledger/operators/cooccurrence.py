"""Exact co-occurrence counts for item pairs, without self-joining the largest baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from hazledger.operators.grouping import summarize
from hazledger.operators.joins import (
    MAX_SALTED_KEYS,
    join_skewed,
    repartition_for_fan_out,
)
from hazledger.operators.ranking import top_k
from hazledger.sources.scratch import materialize


def find_frequent_pairs(
    basket_items: DataFrame, min_shared: int, tile_size: int = 500
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_shared` baskets, with the count as `shared`.

    `basket_items` must hold distinct, non-null pairs of `basket` and `item`, and is scanned several times.

    Uses prefix filtering. An item's `min_shared - 1` largest baskets form its suffix, and the rest its prefix.
    A frequent pair must co-occur in at least one basket in both prefixes, so only prefixes generate candidates,
    and a very large basket that is in the suffix of all its items generates none. The suffix baskets are then
    checked for each candidate, which makes the counts exact.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    with_sizes = _add_basket_sizes(basket_items, tile_size)
    largest_baskets = top_k(
        with_sizes, ["item"], [desc("size"), desc("basket")], min_shared - 1
    )
    suffixes = summarize(
        largest_baskets,
        "item",
        cut="min(struct(size, basket))",
        held="sort_array(collect_list(basket))",
    )
    prefixes = join_skewed(with_sizes, suffixes, "item", "left").where(
        "cut IS NULL OR struct(size, basket) < cut"
    )

    # Shared baskets below the lower cutoff are in both prefixes. The rest are in the suffix of the item with that cutoff.
    prefix_matches = _tiled_self_join(
        materialize(prefixes, "baskets"), tile_size
    ).selectExpr(
        "least(one.item, other.item) AS item_a",
        "greatest(one.item, other.item) AS item_b",
        "if((one.cut, one.item) < (other.cut, other.item), one.held, other.held) AS held",
        "if((one.cut, one.item) < (other.cut, other.item), other.item, one.item) AS item",
    )
    candidates = summarize(prefix_matches, *prefix_matches.columns, meetings="count(*)")
    lookups = candidates.selectExpr(
        "item_a", "item_b", "meetings", "item", "explode_outer(held) AS basket"
    )
    checked = join_skewed(
        lookups,
        basket_items.selectExpr("basket", "item", "true AS found"),
        ["basket", "item"],
        "left",
    )
    pairs = summarize(
        checked.where(f"found OR meetings >= {min_shared}"),
        "item_a",
        "item_b",
        shared="max(meetings) + count(found)",
    )
    return pairs.where(f"shared >= {min_shared}")


def _add_basket_sizes(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Add the basket `size` to each row and drop single-item baskets.

    The rows of a very large basket compress too well to be detected as skew. The sizes of a bounded number of the
    largest baskets are therefore broadcast, and only the remaining rows are shuffled.
    """
    sizes = summarize(basket_items, "basket", size="count(*)").where("size > 1")
    hot_baskets = broadcast(
        sizes.where(f"size > {tile_size}")
        .orderBy(desc("size"), "basket")
        .limit(MAX_SALTED_KEYS)
    )
    regular_rows = join_skewed(
        basket_items.join(hot_baskets, "basket", "left_anti"), sizes, "basket"
    )
    return regular_rows.unionByName(basket_items.join(hot_baskets, "basket"))


def _tiled_self_join(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Self-join the prefix rows on `basket`, using tiles to distribute a large basket across tasks."""
    num_blocks = f"ceil(size / {tile_size})"
    with_blocks = prefixes.selectExpr(
        "basket",
        "size",
        "struct(item, cut, held) AS line",
        f"pmod(xxhash64(item), {num_blocks}) AS block",
    )
    tile_keys = ["basket", "low", "high"]
    left = with_blocks.selectExpr(
        "basket",
        "block AS low",
        f"explode(sequence(block, {num_blocks} - 1)) AS high",
        "line AS one",
    )
    right = with_blocks.selectExpr(
        "basket", "explode(sequence(0, block)) AS low", "block AS high", "line AS other"
    )
    (max_pairs,) = (
        prefixes.groupBy("basket")
        .count()
        .selectExpr("coalesce(sum(count * count), 0) DIV 2")
        .first()
    )
    return (
        repartition_for_fan_out(left, tile_keys, max_pairs)
        .join(right.hint("merge"), tile_keys)
        .where("low < high OR one.item < other.item")
    )
