"""Test similarity joins against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelstats.operators import edit_distance
from reelstats.operators.set_similarity import set_similarity_self_join
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("small_limits")


def edits(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(costs[-1] + 1, previous_costs[column + 1] + 1, substitution_cost)
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        char = rng.choice(["", *"abé€\U0001f3ac"])
        text = text[:position] + char + text[position + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowded"), [(0, 4), (1, 4), (2, 4), (2, 1000), (3, 20)]
)
def test_edit_distance_join_returns_each_matching_pair_once(
    spark, monkeypatch, max_edits, crowded
):
    monkeypatch.setattr(edit_distance, "CROWDED_BUCKET", crowded)
    rng = random.Random(max_edits + crowded)
    # Synthetic titles with deliberate typos, covering UTF-8 characters of one to four bytes.
    originals = [
        "",
        "ab",
        "aaaaaaa",
        "the old mill",
        "the odd hill",
        "é€\U0001f3ac" * 3,
    ]
    texts = list(enumerate(add_typos(rng, rng.choice(originals)) for _ in range(150)))
    distances = [
        (a, b, edits(left, right)) for (a, left), (b, right) in combinations(texts, 2)
    ]
    titles_df = make_df(spark, "film bigint, title string", texts)
    result_df = edit_distance.edit_distance_self_join(
        titles_df, "film", "title", max_edits
    )
    assert_rows_equal(result_df, [pair for pair in distances if pair[2] <= max_edits])


def test_long_texts_are_compared_without_truncation(spark):
    prefix = "very long " * 2000
    texts = [(1, prefix + "abcdef"), (2, prefix + "abXdeY"), (3, prefix + "UVWXYZ")]
    titles_df = make_df(spark, "film bigint, title string", texts)
    assert_rows_equal(
        edit_distance.edit_distance_self_join(titles_df, "film", "title", 2),
        [(1, 2, 2)],
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1"])
def test_set_similarity_join_returns_each_matching_pair_once(spark, threshold):
    rng = random.Random(threshold)
    casts = [{0, *rng.sample(range(12), rng.randint(0, 10))} for _ in range(80)]
    casts += [set(range(100, 107)), set(range(100, 110)), set(range(100, 110))]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(casts), 2)
        if min(len(left), len(right)) >= 3
        and Fraction(len(left & right), len(left | right)) >= Fraction(threshold)
    ]
    rows = [(film, actor) for film, cast in enumerate(casts) for actor in cast]
    film_actors_df = make_df(spark, "film bigint, actor bigint", rows)
    assert_rows_equal(
        set_similarity_self_join(
            film_actors_df, "film", "actor", float(threshold), min_size=3
        ),
        expected,
    )
