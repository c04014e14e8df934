"""Edge cases in job logic, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelstats import customers, quality, revenue, stock
from tests.inputs import SHOP_TABLES
from tests.support import assert_rows_equal, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the small shop dataset with table overrides."""
    return lambda job, **tables: job(
        spark, write_tables(tmp_path, **SHOP_TABLES | tables)
    )


def test_name_collisions_ignore_case_spacing_and_unicode_form_but_not_accents(run):
    actors = [
        (1, "Zo\xeb", "Ray"),
        (2, " ZOE\u0308  RAY", None),
        (3, "Zo\xeb", "Ray"),
        (4, "Zoe", "Ray"),
        (5, "Zo\xeb\tRay", None),
        (6, None, None),
        (7, " ", ""),
    ]
    collisions_df = run(quality.actor_name_collisions, actor=actors)
    assert_rows_equal(collisions_df, [(1, 1, 3, 2), (2, 1, 3, 1), (3, 1, 3, 2)])


def test_reconciliation_reports_first_unmatched_join(run):
    rentals = [(1, 1), (2, 3), (3, 7), (4, 99), (5, 8)]
    payments = [(i, i, f"{i}.00") for i in range(1, 7)]
    result = run(
        revenue.revenue_reconciliation,
        film=[*SHOP_TABLES["film"], (9, "Unfiled")],
        inventory=[*SHOP_TABLES["inventory"], (8, 9)],
        rental=rentals,
        payment=payments,
    )
    expected = [
        ("counted_repeatedly", 1, 2),
        ("counted_once", 2, 2),
        ("no_film", 3, 0),
        ("no_copy", 4, 0),
        ("no_category", 5, 0),
        ("no_rental", 6, 0),
    ]
    assert_rows_equal(
        result, [(status, 1, *map(Decimal, amounts)) for status, *amounts in expected]
    )


def test_utilization_counts_open_rental_until_latest_checkout(run):
    rentals = [
        (1, 1, 1, "2024-01-01 00:00", "2024-01-01 03:00"),
        (2, 1, 1, "2024-01-01 01:00", "2024-01-01 02:00"),
        (3, 1, 1, "2024-01-01 08:00", None),
        (4, 2, 1, "2024-01-01 10:00", "2024-01-01 09:00"),
    ]
    utilization_df = run(
        stock.copy_utilization, rental=rentals, inventory=[(1, 1), (2, 1), (3, 1)]
    )
    assert_rows_equal(
        utilization_df, [(1, 3, 5.0, 0.5), (2, 1, 0.0, 0.0), (3, 0, 0.0, 0.0)]
    )


def test_utilization_is_null_for_empty_observation_window(run):
    utilization_df = run(
        stock.copy_utilization, rental=[(1, 1, 1, "2024-01-01")], inventory=[(1, 1)]
    )
    assert_rows_equal(utilization_df, [(1, 1, 0.0, None)])


def test_return_and_checkout_at_same_timestamp_do_not_overlap(run):
    rentals = [(2, 1, 1, "2024-01-01", "2024-01-02"), (1, 2, 1, "2024-01-02", None)]
    peaks_df = run(stock.film_peak_demand, rental=rentals)
    assert_rows_equal(peaks_df, [(1, 2, 1, datetime(2024, 1, 1), False)])


def test_daily_series_fills_gaps_and_ends_at_latest_checkout(run):
    rentals = [
        (1, 1, 1, "2024-02-28", "9999-12-31"),
        (2, 1, 1, "2024-03-01", "2024-03-01"),
    ]
    assert_rows_equal(
        run(stock.rentals_out_per_day, rental=rentals),
        [
            (date(2024, 2, 28), 1, 0, 1),
            (date(2024, 2, 29), 0, 0, 1),
            (date(2024, 3, 1), 1, 1, 1),
        ],
    )


def test_running_share_is_null_when_net_revenue_is_zero(run):
    films_df = run(
        revenue.film_revenue_concentration, payment=[(1, 1, "5.00"), (2, 2, "-5.00")]
    )
    assert_rows_equal(films_df.select("running_share").distinct(), [(None,)])


def test_tied_values_get_equal_scores(run):
    customer_ids = [
        customer
        for customer, count in enumerate([1, 1, 1, 2, 3], 1)
        for _ in range(count)
    ]
    rentals = [
        (rental_id, 1, customer, "2024-01-01")
        for rental_id, customer in enumerate(customer_ids)
    ]
    scores_df = run(customers.customer_value_scores, rental=rentals)
    assert_rows_equal(
        scores_df.select("customer_id", "recency_score", "frequency_score"),
        [(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 1, 5)],
    )
