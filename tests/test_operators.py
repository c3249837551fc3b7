"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from hazledger.operators.broadcast import apply_bloom_filter, anti_join
from hazledger.operators.components import connected_components
from hazledger.operators.cooccurrence import find_frequent_pairs
from hazledger.operators.hierarchy import find_roots, sum_descendants
from hazledger.operators.joins import salted_left_join, join_skewed, join_tiled
from hazledger.operators.ranking import compute_group_medians, add_running_totals
from hazledger.operators.similarity import find_similar_sets
from tests.builders import make_df
from tests.comparison import assert_rows_equal


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def sides(spark, chance):
    def make_join_input(row_count, keys, payload_column):
        rows = [
            (chance.choice(keys), chance.choice(["x", "", None]), row_id)
            for row_id in range(row_count)
        ]
        return make_df(
            spark, rows, key="bigint", part="string", **{payload_column: "bigint"}
        )

    return make_join_input(60, [0, 0, 1, 2, 3, None], "mine"), make_join_input(
        90, [0, 0, 0, 0, 1, 4, None], "theirs"
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(sides, how, keys):
    left_df = sides[0]
    right_df = sides[1].select(*keys, "theirs")
    assert_rows_equal(
        join_skewed(left_df, right_df, keys, how), left_df.join(right_df, keys, how)
    )


@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_tiled_join_matches_plain_join(sides, keys):
    left_df = sides[0]
    right_df = sides[1].select(*keys, "theirs")
    assert_rows_equal(
        join_tiled(left_df, right_df, keys, rows_per_tile=20),
        left_df.join(right_df, keys).select(*left_df.columns, "theirs"),
    )


def test_tiled_join_spreads_high_fanout_key_across_partitions(uncoalesced):
    left_df, right_df = (
        uncoalesced.range(400, numPartitions=2).selectExpr(
            "id * 0 AS key", f"id AS {n}"
        )
        for n in "ab"
    )
    partition_counts = (
        join_tiled(left_df, right_df, "key", rows_per_tile=1000)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts)
        == 160_000
        > 4 * max(count for _, count in partition_counts)
    )


def test_skew_join_rejects_mismatched_key_types(sides):
    left_df, right_df = sides
    with pytest.raises(TypeError, match="on the right"):
        join_skewed(
            left_df, right_df.selectExpr("int(key) AS key", "part"), ["key", "part"]
        )


@pytest.mark.parametrize("rows_per_salt", [1, 7, 1000])
def test_salted_join_matches_plain_left_join(sides, rows_per_salt):
    left_df, right_df = sides
    assert_rows_equal(
        salted_left_join(left_df, right_df, ["key", "part"], rows_per_salt),
        left_df.join(right_df, ["key", "part"], "left"),
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, kind):
    df = spark.range(-40_000, 40_000).selectExpr(
        f"{kind}(id) AS key", "id % 10 = 0 AS wanted"
    )
    keys_df = df.where("wanted").select("key")
    passed_counts = dict(
        apply_bloom_filter(df, keys_df, words=1000).groupBy("wanted").count().collect()
    )
    assert passed_counts[True] == 8000
    assert passed_counts[False] < 0.05 * 72_000
    assert apply_bloom_filter(df, keys_df, words=1).count() == 80_000


def test_running_totals_accumulate_across_range_partitions(uncoalesced, chance):
    rows = [
        (row_id, Decimal(chance.choice([500, 500, chance.randint(-999, 999)])) / 100)
        for row_id in range(500)
    ]
    amounts_df = make_df(uncoalesced, rows, id="bigint", amount="decimal(12,2)")
    running_totals_df, grand_totals = add_running_totals(
        amounts_df, [desc("amount"), "id"], {"so_far": "amount"}
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    cumulative_sums = list(accumulate(amount for _, amount in rows))
    assert_rows_equal(
        running_totals_df, [(*row, total) for row, total in zip(rows, cumulative_sums)]
    )
    assert grand_totals == {"so_far": cumulative_sums[-1]}


def test_medians_are_exact(spark, chance):
    groups = {
        key: [chance.choice([1, 1, 2, 9, 2**62]) for _ in range(key + 1)]
        for key in range(30)
    }
    df = make_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        key="bigint",
        value="bigint",
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(compute_group_medians(df, "key", "value", "median"), expected)


def test_connected_components_on_path_star_and_sparse_graphs(spark, chance):
    edges = [("path", node, node + 1) for node in range(400)] + [
        ("star", 999, node) for node in range(400)
    ]
    edges += [
        ("sparse", chance.randrange(-150, 150), chance.randrange(-150, 150))
        for _ in range(160)
    ]
    edges += [("loop", 5, 5), *edges[:10]]
    expected = {}
    for scope, a, b in (edge for edge in edges if edge[1] != edge[2]):
        merged = expected.get((scope, a), frozenset([(scope, a)])) | expected.get(
            (scope, b), frozenset([(scope, b)])
        )
        expected.update(dict.fromkeys(merged, merged))

    labelled_nodes = connected_components(
        make_df(spark, edges, scope="string", a="bigint", b="bigint"), ["scope"]
    ).collect()
    actual = {}
    for scope, node, component in labelled_nodes:
        actual.setdefault((scope, component), set()).add((scope, node))
    assert len(labelled_nodes) == len(expected)
    assert all(members == expected[label] for label, members in actual.items())


def make_chain(start, end):
    return {node: node + 1 for node in range(start, end)}


HIERARCHIES = {
    "flat": {1: None, 2: None},
    "deep chain and a hub": {
        **make_chain(0, 70),
        70: None,
        **dict.fromkeys(range(100, 200), 35),
    },
    "bare loops": {
        **make_chain(0, 36),
        36: 0,
        50: 51,
        51: 50,
        **make_chain(60, 67),
        67: 60,
    },
    "long tail into a loop": {**make_chain(0, 42), 42: 40, 90: 41, 91: None, 92: 91},
    "random": {
        node: random.Random(node).choice([None, *range(node), *range(node + 1, 60)])
        for node in range(60)
    },
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_roots_and_descendant_sums_match_naive_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    expected_roots, expected_totals = [], Counter()
    for node, parent in parents.items():
        path = [node]
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
        reaches_root = parents[path[-1]] is None
        expected_roots.append(
            (node, parent, path[-1], len(path) - 1, False)
            if reaches_root
            else (node, parent, None, None, True)
        )
        expected_totals.update(dict.fromkeys(path, node + 1))

    edges_df = make_df(spark, parents.items(), node="bigint", parent="bigint")
    assert_rows_equal(find_roots(edges_df), expected_roots)
    totals_df = sum_descendants(
        edges_df.selectExpr("*", "node + 1 AS weight"), ["weight"]
    )
    assert_rows_equal(totals_df.select("node", "total_weight"), expected_totals.items())


@pytest.mark.parametrize("min_shared", [1, 2, 4])
def test_frequent_pairs_match_brute_force_counts(spark, chance, min_shared):
    baskets = [
        {0, *chance.sample(range(60), chance.choice([0, 1, 2, 3, 8, 30]))}
        for _ in range(50)
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [
        (f"B{basket_id}", item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, rows, basket="string", item="bigint"), min_shared, tile_size=7
    )
    assert_rows_equal(
        pairs_df,
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )


def test_frequent_pairs_count_large_basket_without_generating_all_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(6).selectExpr("id DIV 2 AS basket", "id AS item")
    assert_rows_equal(
        find_frequent_pairs(large_basket_df.union(small_baskets_df), 2),
        [(0, 1, 2), (2, 3, 2), (4, 5, 2)],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.75, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, chance, threshold):
    vocabulary = [f"w{i}" for i in range(150)]
    token_sets = [set()]
    for size in (*range(1, 16), 20, 24, 28, 31, 32, 33, 40, 90):
        base_tokens = chance.sample(vocabulary, size)
        for _ in range(14):
            sampled_tokens = chance.sample(
                base_tokens, size - chance.randint(0, size // 3)
            )
            token_sets.append(
                {
                    *sampled_tokens,
                    *chance.sample(vocabulary, chance.choice([0, 0, 1, size // 6])),
                }
            )
        token_sets += [set(base_tokens), set(base_tokens)]
    rows = [
        (set_id, list(tokens), set_id % 2 == 0)
        for set_id, tokens in enumerate(token_sets)
    ]
    scored_pairs = (
        (
            left,
            right,
            len(token_sets[left] & token_sets[right])
            / len(token_sets[left] | token_sets[right]),
        )
        for left in range(0, len(token_sets), 2)
        for right in range(1, len(token_sets), 2)
    )
    result_df = find_similar_sets(
        make_df(spark, rows, id="bigint", tokens="array<string>", on_left="boolean"),
        threshold,
    )
    assert_rows_equal(
        result_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_similar_sets_avoid_all_pairs_comparison_for_templated_names(spark):
    tokens_expr = "array('red', 'paint', 'can', 'gloss', 'large', 'trade', concat('a', id), concat('b', id))"
    sets_df = spark.range(40_000).selectExpr(
        "id", f"{tokens_expr} AS tokens", "id % 2 = 0 AS on_left"
    )
    assert find_similar_sets(sets_df, 0.75).collect() == []


@pytest.mark.parametrize("threshold", ["-1", "64", "10m"])
def test_anti_join_drops_only_matching_keys_and_preserves_nulls_and_duplicates(
    spark, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(None,), *((f"K{n % 400}",) for n in range(500))]
    excluded_keys = [(f"K{n}",) for n in range(0, 400, 3)]
    result_df = anti_join(
        make_df(session, rows, key="string"),
        make_df(session, [(None,), *excluded_keys], key="string"),
    )
    assert_rows_equal(result_df, [row for row in rows if row not in excluded_keys])
