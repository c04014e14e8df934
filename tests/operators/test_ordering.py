"""Test ranks, running aggregates and percentiles against Python reference implementations."""

import math
from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from reelstats.operators.percentiles import exact_percentiles
from reelstats.operators.ranking import with_dense_rank
from reelstats.operators.running import (
    preceding_max,
    running_count,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_rows_equal, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

keys = st.sampled_from(["hot", "hot", "hot", "a", "z", None])
small_values = st.none() | st.integers(-5, 5)


def groups(rows: list[tuple]):
    def get_group_key(row: tuple) -> str:
        return str(row[0])

    return (
        list(group)
        for _, group in groupby(sorted(rows, key=get_group_key), get_group_key)
    )


@given(st.lists(st.tuples(keys, small_values), min_size=20, max_size=80))
@example([("hot", None)] * 20 + [("hot", 3)] + [("hot", None)] * 20)
@example([(None, i % 7) for i in range(60)])
def test_running_aggregates_carry_across_blocks(spark, keyed_values):
    rows = [
        (key, -position, value) for position, (key, value) in enumerate(keyed_values)
    ]
    expected = []
    for group in groups(rows[::-1]):
        seen = []
        for row_number, row in enumerate(group, 1):
            previous_max = max(seen, default=None)
            seen += [] if row[2] is None else [row[2]]
            expected.append(
                (*row, row_number, sum(seen) if seen else None, previous_max)
            )
    result_df = with_running_aggregates(
        make_df(spark, "key string, place bigint, value bigint", rows),
        ["key"],
        ["place"],
        number=running_count(),
        total=running_sum("value"),
        highest=preceding_max("value"),
    )
    assert_rows_equal(result_df, expected)


@given(st.lists(st.tuples(keys, st.integers(0, 6)), min_size=10), st.integers(1, 4))
@example([("a", 4), ("a", 4), ("a", 3), ("a", 2), ("a", 1)], 3)
def test_dense_ranks_keep_all_ties(spark, rows, max_rank):
    ranked = [
        (key, n, 1 + len({m for k, m in rows if k == key and m > n})) for key, n in rows
    ]
    counts_df = make_df(spark, "key string, n bigint", rows)
    result_df = with_dense_rank(counts_df, "n", "rank", ["key"], max_rank)
    assert_rows_equal(result_df, [row for row in ranked if row[2] <= max_rank])


@given(
    st.lists(
        st.tuples(keys, st.integers(-40, 40) | st.integers(-(2**63), 2**62)),
        min_size=30,
    )
)
@example([("a", 2**63 - 1)] * 3 + [("z", -(2**63))])
@example([(None, value) for value in range(-100, 100)])
def test_percentiles_match_nearest_rank_method(spark, rows):
    percents = [1, 7, 50, 99, 100]
    expected = []
    for group in groups(rows):
        values = sorted(value for _, value in group)
        percentiles = [
            values[math.ceil(percent * len(values) / 100) - 1] for percent in percents
        ]
        expected.append((group[0][0], len(values), sum(values), *percentiles))
    values = make_df(spark, "key string, value bigint", rows)
    result_df = exact_percentiles(values, ["key"], "value", percents, bucket_bits=3)
    assert set(map(tuple, result_df.collect())) == set(expected)


@pytest.mark.parametrize("percents", [[], [0], [101], [50, 50], [99.9]])
def test_rejects_invalid_percents(spark, percents):
    with pytest.raises(ValueError, match="percents"):
        exact_percentiles(spark.range(1), [], "id", percents)
