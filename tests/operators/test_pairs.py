import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starload.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from starload.operators.pairs import (
    symmetrize_pairs,
    count_partners,
    generate_pairs,
    find_frequent_pairs,
    split_groups_by_size,
)
from tests.comparing import collect_sorted_rows

_RNG = random.Random(3)
GROUPS = [
    sorted(_RNG.sample(range(40), size))
    for size in [1, 2, 2, 3, 4, 4] * 6 + [9, 9, 12, 25, 30]
]


def create_members_df(spark, groups):
    members = [(key, item) for key, items in enumerate(groups) for item in items]
    return spark.createDataFrame(members, "key int, item int")


@pytest.mark.parametrize(
    ("small_group", "min_groups"), [(1, 3), (4, 1), (4, 4), (100, 3)]
)
def test_frequent_pairs_are_exact_for_any_group_size_threshold(
    spark, small_group, min_groups
):
    expected = Counter(pair for items in GROUPS for pair in combinations(items, 2))
    counts, occurrences = find_frequent_pairs(
        split_groups_by_size(create_members_df(spark, GROUPS), ["key"], small_group),
        min_groups,
    )
    assert collect_sorted_rows(counts) == sorted(
        (*pair, count) for pair, count in expected.items() if count >= min_groups
    )
    actual = Counter(collect_sorted_rows(occurrences, "item_a", "item_b"))
    assert actual <= expected
    assert all(
        actual[pair] == count for pair, count in expected.items() if count >= min_groups
    )


@pytest.mark.parametrize("small_group", [1, 4, 10, 100])
def test_partner_counts_are_exact_for_any_group_size_threshold(spark, small_group):
    expected = defaultdict(set)
    for items in GROUPS:
        for item in items:
            expected[item].update(set(items) - {item})
    groups = split_groups_by_size(
        create_members_df(spark, GROUPS), ["key"], small_group
    )
    small_pairs = symmetrize_pairs(groups.small_pairs().drop("key").distinct())
    assert dict(count_partners(groups, small_pairs).collect()) == {
        i: len(p) for i, p in expected.items() if p
    }


def test_two_very_large_groups_avoid_pair_explosion(spark):
    groups = split_groups_by_size(
        create_members_df(
            spark, [range(30_000), range(10_000, 40_000), [10_001, 10_002]]
        ),
        ["key"],
    )
    assert collect_sorted_rows(find_frequent_pairs(groups, 3).occurrences) == [
        (key, 10_001, 10_002) for key in range(3)
    ]
    partners = count_partners(
        groups, symmetrize_pairs(groups.small_pairs().drop("key"))
    )
    assert collect_sorted_rows(partners.groupBy("partners").count()) == [
        (29_999, 20_000),
        (39_999, 20_000),
    ]


def test_overlapping_large_groups_shuffle_each_pair_once_per_64_groups(spark, events):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(200), 150)) for _ in range(70)]
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts = find_frequent_pairs(
        split_groups_by_size(create_members_df(spark, baskets), ["key"]), 3
    ).counts
    assert collect_sorted_rows(counts) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
    assert events.most_rows_moved() < expected.total() / 8


def test_partner_counts_for_overlapping_large_groups_avoid_pair_explosion(
    spark, events
):
    rng = random.Random(4)
    baskets = [set(rng.sample(range(3000), 800)) for _ in range(20)]
    expected = {
        item: len(set().union(*(b for b in baskets if item in b))) - 1
        for item in set().union(*baskets)
    }
    groups = split_groups_by_size(create_members_df(spark, baskets), ["key"])
    assert (
        dict(
            count_partners(
                groups, symmetrize_pairs(groups.small_pairs().drop("key"))
            ).collect()
        )
        == expected
    )
    assert events.most_rows_moved() < sum(expected.values()) / 8


def test_members_are_deduplicated_in_small_and_large_groups(spark):
    groups = split_groups_by_size(
        create_members_df(spark, [[7] * 9, [7, 8, 8, 8, 8], [9, 7, 7]]),
        ["key"],
        small_group=4,
    )
    assert groups.count() == 3
    assert collect_sorted_rows(groups.members(), "item", "group_size") == [
        (7, 1),
        (7, 2),
        (7, 2),
        (8, 2),
        (9, 2),
    ]
    assert collect_sorted_rows(find_frequent_pairs(groups, 1).occurrences) == [
        (1, 7, 8),
        (2, 7, 9),
    ]


def test_tiled_pair_generation_emits_each_pair_once(spark):
    members = spark.range(2500).select(
        F.lit(0).alias("key"),
        F.col("id").alias("item"),
        F.lit(2500).alias("group_size"),
    )
    count, total = (
        generate_pairs(members, ["key"])
        .agg(F.count("*"), F.sum(F.col("item_a") + F.col("item_b")))
        .first()
    )
    assert (count, total) == (2500 * 2499 // 2, 2499 * sum(range(2500)))


def test_connected_components_handles_long_chain_and_hot_key(spark):
    chain = random.Random(5).sample(range(100, 300), 200)
    item_keys = [
        (item, f"link {index + offset}")
        for index, item in enumerate(chain)
        for offset in (0, 1)
    ]
    item_keys += [(item, "hot") for item in range(1000, 3000)] + [
        (5, "alone"),
        (6, "twice"),
        (6, "twice"),
    ]
    edges = build_edges_by_shared_key(
        spark.createDataFrame(item_keys, "item bigint, key string")
    )
    assert edges.count() == 199 + 1999
    expected = [(item, 100, 200) for item in range(100, 300)] + [
        (item, 1000, 2000) for item in range(1000, 3000)
    ]
    assert collect_sorted_rows(connected_components(edges)) == expected
