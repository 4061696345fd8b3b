"""Test the generic operators against brute-force results, with skew handling forced on."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from playmart.operators import joins
from playmart.operators.components import find_connected_components
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.near_matches import join_nearest_value, join_within_two_edits
from playmart.operators.numbering import with_sequential_ids
from playmart.operators.pagerank import pagerank
from playmart.operators.pairs import generate_tiled_pairs
from playmart.operators.relational import select_with_fingerprint
from playmart.operators.similar_sets import find_similar_sets
from tests.support.compare import assert_same_rows
from tests.support.rows import table


@pytest.fixture
def rng():
    return random.Random(7)


def make_memberships_df(spark, groups):
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    return table(spark, rows + rows[:20], group="bigint", member="bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(shuffling_spark, rng, how):
    keys = ["hot"] * 6 + [None] * 3 + ["absent", *"abc"]
    values = [(rng.choice(keys), rng.randrange(20)) for _ in range(400)]
    df = table(shuffling_spark, values, key="string", value="int")
    labels = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = table(shuffling_spark, labels, key="string", label="int")
    salted_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        joins.lookup_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError):
        joins.lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_select_with_fingerprint_preserves_distinct_count(spark):
    texts = [None, "", "a", "b", "ab"]
    values = list(product([1, 2], texts, texts, [None, 0.0, -0.0, 1.0]))
    df = table(
        spark, values * 2, key="int", left="string", right="string", real="double"
    )
    assert (
        select_with_fingerprint(df, ["key"]).distinct().count()
        == df.distinct().count()
        == 150
    )


def test_sequential_ids_preserve_sort_order(spark):
    partitioned_df = spark.range(500).repartitionByRange(6, desc("id"))
    sorted_df = partitioned_df.sortWithinPartitions(desc("id"))
    numbered_df = with_sequential_ids(sorted_df, "no")
    assert all(row.no + row.id == 499 for row in numbered_df.collect())


def test_tiling_generates_each_pair_once(spark):
    groups = [range(40), [1], [1, 2]]
    pairs_df = generate_tiled_pairs(
        make_memberships_df(spark, groups).distinct(), ["group"], "member", tile_size=6
    )
    expected = [
        (n, *pair) for n, group in enumerate(groups) for pair in combinations(group, 2)
    ]
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("crowded_above", [1, 8, 1000])
def test_top_cooccurring_items_are_independent_of_large_basket_threshold(
    spark, rng, crowded_above
):
    baskets = [rng.sample(range(40), rng.randint(1, 6)) for _ in range(60)]
    baskets += [range(70), range(70), range(20, 60), rng.sample(range(80), 30)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        ranked = sorted(
            (-n, b) for (a, b), n in pair_counts.items() if a == item and n > 1
        )
        for rank, (_, other) in enumerate(ranked[:3], start=1):
            cosine = pair_counts[item, other] / math.sqrt(
                item_counts[item] * item_counts[other]
            )
            expected.append((item, rank, other, pair_counts[item, other], cosine))

    result_df = top_cooccurring_items(
        make_memberships_df(spark, baskets), ["group"], "member", 3, crowded_above
    )
    assert_same_rows(result_df.collect(), expected)


def test_large_baskets_avoid_pair_explosion(spark):
    # Enumerating all pairs would produce 1.5 billion rows for each of the three baskets.
    df = spark.range(165_000).selectExpr("id % 3 AS basket", "id div 3 AS item")
    last_item_df = (
        top_cooccurring_items(df, ["basket"], "item", 2)
        .filter("item = 54999")
        .orderBy("place")
    )
    assert last_item_df.collect() == [(54999, 1, 0, 3, 1.0), (54999, 2, 1, 3, 1.0)]


def test_frequent_itemsets_respect_max_size(spark, rng):
    baskets = [sorted(rng.sample(range(9), rng.randint(1, 6))) for _ in range(86)]
    baskets += [range(100, 114)] * 14
    counts = Counter(
        c for basket in baskets for n in (2, 3, 4) for c in combinations(basket, n)
    )
    result_df = find_frequent_itemsets(
        make_memberships_df(spark, baskets),
        ["group"],
        "member",
        max_size=4,
        min_baskets=3,
        min_share=Fraction(7, 100),
    )
    assert_same_rows(
        result_df.collect(),
        [(list(c), n, n / 100) for c, n in counts.items() if n >= 7],
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, rng):
    chain = rng.sample(range(300), 300)
    star = range(1000, 1200)
    edges = [*zip(chain, chain[1:]), *((1100, leaf) for leaf in star), (5000, 5000)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in star[1:]
    ]
    assert_same_rows(
        find_connected_components(table(spark, edges, a="int", b="int")).collect(),
        expected,
    )


def test_pagerank_matches_power_iteration(spark, rng):
    num_nodes, weights = 12, np.zeros((12, 12))
    for _ in range(40):
        weights[rng.randrange(8), rng.choice([0, 0, rng.randrange(11)])] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        scores = 0.2 / num_nodes + 0.8 * scores @ transitions

    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    edges_df = table(spark, edges, source="bigint", target="bigint", weight="double")
    ranks_df = pagerank(
        spark.range(num_nodes).toDF("node"), edges_df, iterations=6, damping=0.8
    )
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for diagonal, upper, target_char in zip(prev_row, prev_row[1:], target):
            row.append(
                min(diagonal + (source_char != target_char), upper + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("crowded_above", [0, 1000])
def test_edit_distance_join_finds_all_matches(spark, rng, crowded_above):
    alphabet = "abé\U0001f3b5"
    titles = {"".join(rng.choices(alphabet, k=rng.randrange(18))) for _ in range(120)}
    edited_titles = set()
    for title in sorted(titles) * 4:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(title))
            title = (
                title[:pos]
                + rng.choice(["", *alphabet])
                + title[pos + rng.randint(0, 1) :]
            )
        edited_titles.add(title)

    df = table(spark, product([1], edited_titles), key="int", typed="string")
    candidates_df = table(spark, product([1, 2], titles), key="int", title="string")
    result_df = join_within_two_edits(
        df, candidates_df, "key", "typed", "title", crowded_above
    ).distinct()
    distances = (
        (1, *pair, edit_distance(*pair)) for pair in product(edited_titles, titles)
    )
    assert_same_rows(result_df.collect(), [row for row in distances if row[-1] <= 2])


def test_nearest_value_join_matches_across_bands(spark, rng):
    targets = [(key, step / 2) for key in (1, 2) for step in range(-50, 50)]
    candidates = [
        (rng.choice([1, 2]), float(rng.randint(-20, 20)), label) for label in range(16)
    ]
    expected = []
    for key, value in targets:
        distance, label = min(
            (abs(v - value), label) for k, v, label in candidates if k == key
        )
        expected += [(key, value, label, distance)] * (distance <= 2)

    df = table(spark, targets, key="int", value="double")
    candidates_df = table(spark, candidates, key="int", value="double", label="int")
    result_df = join_nearest_value(
        df, candidates_df, [col("key")], "value", "label", tolerance=2.0
    )
    assert_same_rows(result_df.collect(), expected)


def test_chunked_similar_sets_have_exact_scores_and_include_all_duplicates(spark, rng):
    sets = [set(rng.sample(range(size + size // 3), size)) for size in range(3, 70)]
    sets += [sets[30]] * 3 + [sets[31], sets[0]]
    expected = {
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 10
        and 2 * len(set_a & set_b) >= len(set_a | set_b)
    }
    df = make_memberships_df(spark, sets)
    actual = find_similar_sets(
        df, "group", ["member"], threshold=0.5, min_size=10, chunk_size=8
    )
    actual = [tuple(row) for row in actual.collect()]
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 100
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected
