"""Test sweep-line interval operators against brute-force per-minute counts."""

from datetime import datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from reelstats.operators.intervals import covered_time, overlapping_pairs, peak_overlap
from tests.support import assert_rows_equal, make_df, collect_rows


def timestamp_at(minute: int) -> datetime:
    return datetime(2024, 3, 10, 1, 50) + timedelta(minutes=minute)


@pytest.mark.usefixtures("like_a_cluster")
@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.integers(0, 90), st.integers(1, 9)), min_size=25
    )
)
@example([(1, 0, 1000), *((1, 2 * i, 2) for i in range(600))])
def test_coverage_peak_and_overlapping_pairs_match_brute_force(spark, spans):
    minute_sets = [
        (key, set(range(start, start + length))) for key, start, length in spans
    ]
    rows = [
        (key, row_id, timestamp_at(min(m)), timestamp_at(max(m) + 1))
        for row_id, (key, m) in enumerate(minute_sets)
    ]
    intervals_df = make_df(
        spark, "key bigint, id bigint, start timestamp_ntz, end timestamp_ntz", rows
    )

    expected_coverage, expected_peaks = [], []
    for key in {key for key, _ in minute_sets}:
        group = [minutes for other_key, minutes in minute_sets if other_key == key]
        concurrency = {
            minute: sum(minute in minutes for minutes in group)
            for minute in set().union(*group)
        }
        peak_minute = max(sorted(concurrency), key=concurrency.get)
        expected_coverage.append((key, len(group), 60 * len(concurrency)))
        expected_peaks.append(
            (key, concurrency[peak_minute], timestamp_at(peak_minute))
        )
    expected_pairs = [
        (key, a, b, 60 * len(minutes_a & minutes_b))
        for (a, (key, minutes_a)), (b, (other_key, minutes_b)) in combinations(
            enumerate(minute_sets), 2
        )
        if key == other_key and minutes_a & minutes_b
    ]

    assert sorted(collect_rows(covered_time(intervals_df, "key", "id"))) == sorted(
        expected_coverage
    )
    assert_rows_equal(peak_overlap(intervals_df, "key", "id"), expected_peaks)
    actual_pairs = collect_rows(overlapping_pairs(intervals_df, "key", "id"))
    assert sorted(
        (key, *sorted(ids), seconds) for key, *ids, seconds in actual_pairs
    ) == sorted(expected_pairs)
