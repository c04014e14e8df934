"""Tests against hand-computed results for the small shop dataset, independent of any SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from reelstats import customers, estimates, quality, rankings, reports, revenue, stock
from tests.inputs import SHOP_TABLES
from tests.support import assert_rows_equal, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
NOTHING, CHILDREN, COMEDY, DRAMA = map(Decimal, ["0", "11.96", "6.97", "10.97"])
ACTOR_NAMES = {actor: name for actor, *name in SHOP_TABLES["actor"]}
EXTRA_ACTOR_IDS = range(6, 13)
RANKED_ACTORS = [(1, 4, 1), (3, 4, 1), (2, 3, 2), (4, 2, 3), (5, 2, 3)]
RANKED_EXTRA_ACTORS = [(actor, 1, 4) for actor in EXTRA_ACTOR_IDS]
A_CITY_ROWS = [(1, "Avon"), (5, "Avon"), (6, "Avon"), (2, "Ash-Vale"), (7, "Ash-Vale")]
HYPHEN_CITY_ROWS = [(2, "Ash-Vale"), (7, "Ash-Vale"), (3, "Port-Elm"), (8, "Port-Elm")]
RENTAL_SECONDS = [
    *map(Decimal, ["36000", "95400", "108000", "8100.9", "3600", "360000"]),
    None,
]
ON, OFF = "active", "inactive"
STATUSES = [ON, ON, OFF, ON, OFF, OFF, None, None, OFF]
DRAMA_CITIES = [
    ("Port-Elm", 1, Decimal("5.99")),
    ("Ash-Vale", 1, Decimal("0.99")),
    ("alton", 1, Decimal("3.99")),
]

EXPECTED_SHOP_ROWS = {
    reports.film_titles: SHOP_TABLES["film"],
    reports.films_in_category: [(*film, 1) for film in SHOP_TABLES["film"][:5]],
    reports.stock_levels: [(1, 2), (2, 1), (3, 1), (4, 1), (6, 1), (None, 1)],
    reports.titled_films_per_actor: [
        row[:2] for row in RANKED_ACTORS + RANKED_EXTRA_ACTORS
    ],
    reports.actors_ranked_by_films: RANKED_ACTORS + RANKED_EXTRA_ACTORS,
    reports.leading_actors: RANKED_ACTORS,
    reports.category_revenues: [
        ("Children", 4, CHILDREN),
        ("Comedy", 3, COMEDY),
        ("Drama", 3, DRAMA),
    ],
    reports.customer_statuses: [
        (customer_id, flag, status)
        for (customer_id, _, flag), status in zip(
            SHOP_TABLES["rental_customer"], STATUSES
        )
    ],
    reports.customer_activity_by_address: [
        (1, 1, 1),
        (2, 1, 0),
        (3, 0, 1),
        (4, 1, 0),
        (5, 0, 1),
        (None, 0, 1),
    ],
    reports.customers_by_city_prefix: A_CITY_ROWS,
    reports.customers_by_city_substring: HYPHEN_CITY_ROWS,
    reports.city_group_customers: [("A% condition", *row) for row in A_CITY_ROWS],
    reports.all_city_group_customers: [
        *(("A% condition", *row) for row in A_CITY_ROWS),
        *(("%-% condition", *row) for row in HYPHEN_CITY_ROWS),
    ],
    reports.rental_details: [
        (1, 1, "Avon", 1, "Children", 1),
        (1, 1, "Avon", 1, "Comedy", 1),
        (2, 5, "Avon", 2, "Children", 1),
        (3, 3, "Port-Elm", 6, "Drama", 1),
        (4, 2, "Ash-Vale", 6, "Drama", 1),
        (5, 2, "Ash-Vale", 3, "Children", 1),
        (6, 4, "alton", 6, "Drama", 1),
        (7, 1, "Avon", 1, "Children", 1),
        (7, 1, "Avon", 1, "Comedy", 1),
    ],
    reports.rental_lengths_in_seconds: list(enumerate(RENTAL_SECONDS, 1)),
    reports.rental_lengths_in_hours: list(
        enumerate([10.0, 26.5, 30.0, 2.25025, 1.0, 100.0, None], 1)
    ),
    reports.category_hours_across_cities: [
        ("Children", 2, 37.5),
        ("Comedy", 1, 10.0),
        ("Drama", 3, 132.25025),
    ],
    reports.city_group_hours: [
        ("A% condition", "Children", 37.5, 37.5),
        ("A% condition", "Comedy", 10.0, 10.0),
        ("A% condition", "Drama", 2.25025, 132.25025),
        ("%-% condition", "Children", 1.0, 37.5),
        ("%-% condition", "Drama", 32.25025, 132.25025),
    ],
    rankings.rental_hours_by_category_city: [
        ("Children", "Avon", 3, 36.5),
        ("Children", "Ash-Vale", 1, 1.0),
        ("Comedy", "Avon", 2, 10.0),
        ("Drama", "Port-Elm", 1, 30.0),
        ("Drama", "Ash-Vale", 1, 2.25025),
        ("Drama", "alton", 1, 100.0),
    ],
    rankings.top_category_per_city: [
        ("Avon", "Children", 36.5),
        ("Ash-Vale", "Drama", 2.25025),
        ("Port-Elm", "Drama", 30.0),
        ("alton", "Drama", 100.0),
    ],
    rankings.category_scorecard: [
        ("Children", 5, 1, 5, 4, 3, 37.5, CHILDREN),
        ("Comedy", 1, 0, 2, 2, 1, 10.0, COMEDY),
        ("Drama", 2, 1, 1, 3, 3, 132.25025, DRAMA),
        ("Empty", 0, 0, 0, 0, 0, 0.0, NOTHING),
        ("children", 1, 1, 0, 0, 0, 0.0, NOTHING),
    ],
    rankings.top_actors_per_category: [
        *(
            ("Children", actor, *ACTOR_NAMES[actor], *metrics)
            for actor, *metrics in RANKED_ACTORS[:4]
        ),
        *(("Comedy", actor, *ACTOR_NAMES[actor], 1, 1) for actor in range(1, 6)),
        ("children", 5, "Di", "Fox", 1, 1),
    ],
    rankings.top_films_per_category_month: [
        ("Children", MARCH, 1, "Amber", 2, 1),
        ("Children", MARCH, 2, "Basalt", 1, 2),
        ("Children", MARCH, 3, "Cobalt", 1, 2),
        ("Comedy", MARCH, 1, "Amber", 2, 1),
        ("Drama", MARCH, 6, "Ember", 3, 1),
    ],
    rankings.actor_rental_ranking: [
        (1, 4, 4, CHILDREN, 1),
        (2, 3, 4, CHILDREN, 1),
        (3, 4, 4, CHILDREN, 1),
        (4, 2, 3, CHILDREN, 2),
        (5, 3, 2, COMEDY, 3),
        *((actor, 1, 1, NOTHING, 4) for actor in EXTRA_ACTOR_IDS),
    ],
    revenue.revenue_subtotals: [
        ("category_city", "Children", "Avon", 4, CHILDREN),
        ("category_city", "Comedy", "Avon", 3, COMEDY),
        *(("category_city", "Drama", *row) for row in DRAMA_CITIES),
        ("category", "Children", None, 4, CHILDREN),
        ("category", "Comedy", None, 3, COMEDY),
        ("category", "Drama", None, 3, DRAMA),
        ("city", None, "Avon", 4, CHILDREN),
        *(("city", None, *row) for row in DRAMA_CITIES),
        ("all", None, None, 7, Decimal("22.93")),
    ],
    stock.films_never_rented: [(4, "Dune", 1)],
    stock.return_curve_by_category: [
        ("Children", 0, 4, 2, 1 / 2),
        ("Children", 1, 1, 1, 0.0),
        ("Comedy", 0, 2, 1, 1 / 2),
        ("Drama", 0, 3, 1, 2 / 3),
        ("Drama", 1, 2, 1, 1 / 3),
        ("Drama", 4, 1, 1, 0.0),
    ],
    estimates.approx_top_films: [(6, 3, 7), (1, 2, 7), (2, 1, 7), (3, 1, 7)],
}

# Maps each job to its overrides of the shop tables and its expected rows.
VARIANT_CASES = {
    reports.table_rows: (
        {"rental": [(1, None, 3, "2024-03-10 02:30")]},
        [(1, None, 3, datetime(2024, 3, 10, 2, 30), None)],
    ),
    reports.copies_without_film: (
        {"inventory": [(1, 1), (2, 99), (3,)]},
        [(2, 99), (3, None)],
    ),
    reports.actor_names: (
        {"actor": [(1, "Ann", "Lee"), (2, "Cy", None), (3, None, None)]},
        [(1, "Ann Lee"), (2, "Cy "), (3, " ")],
    ),
    quality.join_integrity_audit: (
        {"address": [*SHOP_TABLES["address"], (7, 99)]},
        [
            ("film_category", "category", 9, 0, 0, 1),
            ("film_category", "film", 9, 0, 0, 0),
            ("film_actor", "actor", 23, 0, 0, 0),
            ("film_actor", "film", 23, 0, 0, 2),
            ("inventory", "film", 7, 1, 0, 3),
            ("rental", "inventory", 7, 0, 0, 2),
            ("rental", "rental_customer", 7, 0, 0, 4),
            ("payment", "rental", 8, 1, 0, 1),
            ("rental_customer", "address", 9, 1, 0, 2),
            ("address", "city", 7, 0, 1, 0),
        ],
    ),
    revenue.monthly_category_revenue: (
        {
            "payment": [
                (1, 3, "5.00", "2024-01-31 23:59"),
                (2, 3, "-1.00", "2024-02-01"),
                (3, 4, None, "2024-03-01"),
                (4, 4, "2.00", "2024-04-01"),
            ]
        },
        [
            ("Drama", JANUARY, Decimal(5), None, Decimal(5)),
            ("Drama", FEBRUARY, Decimal(-1), Decimal(-6), Decimal(4)),
            ("Drama", APRIL, Decimal(2), None, Decimal(6)),
        ],
    ),
    revenue.unpaid_rentals: (
        {"payment": [*SHOP_TABLES["payment"], (9, 2, "-4.99"), (10, 7, "-0.99")]},
        [(2, 5, 2, NOTHING), (5, 2, 0, NOTHING)],
    ),
    revenue.repeated_payments: (
        {
            "payment": [
                *SHOP_TABLES["payment"],
                (1, 1, "2.99"),
                (9, 2, "0.00"),
                (10, 2, "0.00"),
            ]
        },
        [(1, Decimal("2.99"), 3, 2, Decimal("5.98"))],
    ),
    stock.overdue_rentals: (
        {
            "film": [(1, "Amber", None, 2)],
            "rental": [
                (1, 1, None, "2024-03-01 08:00"),
                (2, 1, 1, "2024-03-02 09:30"),
                (3, 1, 1, "2024-03-04 09:30"),
                (4, 1, 1, "2024-02-01", "2024-03-01"),
            ],
        },
        [(1, None, 1, datetime(2024, 3, 3, 8), 25.5)],
    ),
    customers.dormant_customers_by_city: (
        {"rental": [*SHOP_TABLES["rental"], (8, 1, 6, "2024-06-13")]},
        [
            ("Avon", 3, 0, 1),
            ("Ash-Vale", 2, 1, 0),
            ("Port-Elm", 2, 0, 0),
            ("alton", 1, 0, 0),
        ],
    ),
    customers.cohort_retention: (
        {
            "rental": [
                (1, 1, 1, "2024-03-01"),
                (2, 1, 1, "2024-03-02"),
                (3, 1, 1, "2024-01-31"),
                (4, 1, 2, "2024-01-01"),
                (5, 1, 99, "2024-03-05"),
            ]
        },
        [(JANUARY, 0, 2, 1.0), (JANUARY, 2, 1, 0.5), (MARCH, 0, 1, 1.0)],
    ),
    customers.rolling_renting_customers: (
        {
            "rental": [
                (1, 1, 1, "2024-03-01"),
                (2, 1, 2, "2024-03-02"),
                (3, 1, 2, "2024-03-08"),
            ]
        },
        [
            (date(2024, 3, day), *counts)
            for day, counts in enumerate(
                [(1, 1, 1), (1, 2, 2), *[(0, 2, 2)] * 5, (1, 1, 2)], 1
            )
        ],
    ),
    customers.customer_favorite_actor: (
        {"film_actor": [*SHOP_TABLES["film_actor"], (9, 6), (9, 6)]},
        [(1, 1, 2, 1), (2, 9, 2, 2), (3, 9, 1, 1), (4, 9, 1, 1), (5, 1, 1, 1)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SHOP_ROWS)
def test_job_returns_expected_rows(spark, shop, job):
    assert_rows_equal(job(spark, shop), EXPECTED_SHOP_ROWS[job])


@pytest.mark.parametrize("job", VARIANT_CASES)
def test_job_returns_expected_rows_with_table_overrides(spark, tmp_path, job):
    overrides, expected = VARIANT_CASES[job]
    assert_rows_equal(
        job(spark, write_tables(tmp_path, **SHOP_TABLES | overrides)), expected
    )


def test_table_profile_reports_payment_column_metrics(spark, shop):
    profile_df = quality.table_profile(spark, shop).where("table_name = 'payment'")
    counts = {
        "payment_id": (0, 8),
        "rental_id": (1, 6),
        "amount": (0, 6),
        "payment_date": (8, 0),
    }
    assert_rows_equal(
        profile_df,
        [("payment", column, 8, *metrics) for column, metrics in counts.items()],
    )


def test_rankings_are_sorted_with_ascending_tie_break(spark, tmp_path):
    source = write_tables(
        tmp_path, **SHOP_TABLES | {"film_actor": [(3, 2), (12, 6), (9, 1), (7, 6)]}
    )
    expected_actors = [("Flo Ray", 3), ("Kit Roe", 3), ("Hal Ng", 2), ("Bo Kim", 1)]
    assert_rows_equal(
        reports.actor_names_by_rentals(spark, source), expected_actors, ordered=True
    )
    expected_films = [(6, "Ember", 3), (1, "Amber", 2), (2, "Basalt", 1)]
    assert_rows_equal(
        reports.most_rented_films(spark, source, n=3), expected_films, ordered=True
    )
