"""Test pair and itemset counts against brute force, varying the number of oversized groups."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reelstats.operators.cooccurrence import (
    find_cooccurring_pairs,
    top_cooccurring_items,
)
from reelstats.operators.itemsets import find_frequent_itemsets
from reelstats.operators.pairs import mark_hubs
from tests.support import assert_rows_equal, make_df

BASKET_SCHEMA = "basket bigint, film bigint"


def random_baskets(num_large_baskets: int) -> list[list[int]]:
    rng = random.Random(num_large_baskets)
    large_baskets = [
        rng.sample(range(-5, 75), rng.randint(30, 45)) for _ in range(num_large_baskets)
    ]
    return large_baskets + [
        rng.sample(range(-5, 30), rng.randint(1, 7)) for _ in range(40)
    ]


def make_baskets_df(spark, baskets: list[list[int]]):
    return make_df(
        spark,
        BASKET_SCHEMA,
        [(b, film) for b, films in enumerate(baskets) for film in films],
    )


def find_shared_baskets(baskets: list[list[int]]) -> dict[tuple, list[int]]:
    baskets_by_pair = {}
    for basket_id, films in enumerate(baskets):
        for pair in combinations(sorted(films), 2):
            baskets_by_pair.setdefault(pair, []).append(basket_id)
    return baskets_by_pair


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize("num_giants", [0, 1, 3, 7])
def test_pair_counts_and_weights_match_brute_force(spark, num_giants):
    baskets = random_baskets(num_giants)
    baskets_df = make_baskets_df(spark, baskets).selectExpr(
        "*", "basket + 10 AS weight"
    )
    expected = [
        (*pair, len(basket_ids), sum(basket_id + 10 for basket_id in basket_ids))
        for pair, basket_ids in find_shared_baskets(baskets).items()
        if len(basket_ids) >= 2
    ]
    assert_rows_equal(
        find_cooccurring_pairs(baskets_df, "basket", "film", "weight", 2), expected
    )


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize(
    ("num_giants", "min_shared"), [(0, 2), (1, 1), (2, 3), (3, 2), (7, 3)]
)
def test_top_cooccurring_items_match_brute_force(spark, num_giants, min_shared):
    baskets = random_baskets(num_giants)
    partners = {}
    for (a, b), basket_ids in find_shared_baskets(baskets).items():
        if len(basket_ids) >= min_shared:
            partners.setdefault(a, []).append((-len(basket_ids), b))
            partners.setdefault(b, []).append((-len(basket_ids), a))
    expected = [
        (film, rank, partner, -neg_count)
        for film, candidates in partners.items()
        for rank, (neg_count, partner) in enumerate(sorted(candidates)[:2], 1)
    ]
    assert_rows_equal(
        top_cooccurring_items(
            make_baskets_df(spark, baskets), "basket", "film", min_shared, 2
        ),
        expected,
    )


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize("num_giants", [0, 2, 6])
def test_frequent_itemsets_match_brute_force(spark, num_giants):
    baskets = random_baskets(num_giants) + [list(range(100, 111))] * 4
    basket_sets = [set(films) for films in baskets]
    expected, frequent_itemsets = [], [()]
    while frequent_itemsets:
        counts = Counter(
            (*prefix, film)
            for prefix in frequent_itemsets
            for films in basket_sets
            if films.issuperset(prefix)
            for film in films
            if not prefix or film > prefix[-1]
        )
        frequent_itemsets = [films for films, count in counts.items() if count >= 4]
        expected += [
            (list(films), counts[films])
            for films in frequent_itemsets
            if len(films) > 1
        ]
    assert_rows_equal(
        find_frequent_itemsets(make_baskets_df(spark, baskets), ["basket"], "film", 4),
        expected,
    )


def test_counts_oversized_groups_without_enumerating_pairs(spark):
    baskets_df = spark.range(300_000).selectExpr("id % 3 AS basket", "id div 3 AS film")
    assert mark_hubs(baskets_df, ["basket"], "film").candidates(min_shared=4).isEmpty()
    partners_df = top_cooccurring_items(baskets_df, "basket", "film", min_shared=3, n=1)
    assert_rows_equal(
        partners_df.groupBy("partner", "num_shared").count(),
        [(0, 3, 99_999), (1, 3, 1)],
    )
