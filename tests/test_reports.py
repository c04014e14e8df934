"""Tests for the standard reports on a shop dataset small enough to verify by hand."""

from decimal import Decimal

import pytest
from hypothesis import settings

from reelstats import InputError, Tables, reports
from reelstats.reports.publish import STANDARD_REPORTS
from tests.inputs import SHOP_TABLES, generate_messy_tables
from tests.support import (
    assert_rows_equal,
    write_tables,
)

EXPECTED_ORDERED_ROWS = {
    reports.films_per_category: [
        ("Children", 5),
        ("Drama", 2),
        ("Comedy", 1),
        ("children", 1),
    ],
    reports.top_actors_by_rentals: [
        ("Ann Lee", 8),
        ("Bo Kim", 4),
        ("Cy ", 3),
        ("Di Fox", 2),
        *(
            (name, 1)
            for name in ["Ed Orr", "Flo Ray", "Gil Poe", "Hal Ng", "Ida Wu", "Jo Ash"]
        ),
    ],
    reports.top_revenue_category: [("Children", Decimal("11.96"))],
    reports.customer_activity_by_city: [
        ("Avon", 1, 2),
        ("Port-Elm", 0, 1),
        ("Ash-Vale", 1, 0),
        ("alton", 1, 0),
    ],
}
EXPECTED_UNORDERED_ROWS = {
    reports.films_not_in_inventory: [(5, None), (7, "Flint"), (8, "Flint")],
    reports.top_actors_in_category: [
        ("Ann", "Lee", 4),
        ("Bo", "Kim", 4),
        ("Ann", "Lee", 3),
        ("Cy", None, 2),
    ],
    reports.top_category_by_rental_hours: [
        ("A% condition", "Children", 37.5),
        ("%-% condition", "Drama", 32.25025),
    ],
}


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("report", STANDARD_REPORTS)
def test_report_returns_expected_rows(spark, shop, report):
    assert_rows_equal(
        report(spark, shop),
        (EXPECTED_ORDERED_ROWS | EXPECTED_UNORDERED_ROWS)[report],
        ordered=report in EXPECTED_ORDERED_ROWS,
    )


def test_null_rental_hours_rank_first(spark, tmp_path):
    open_rental = (8, 2, 3, "2024-03-21 09:00", None)
    source = write_tables(
        tmp_path, **SHOP_TABLES | {"rental": [*SHOP_TABLES["rental"], open_rental]}
    )
    top_df = reports.top_category_by_rental_hours(spark, source)
    assert_rows_equal(
        top_df, [("A% condition", "Children", 37.5), ("%-% condition", "Comedy", None)]
    )


def test_null_revenue_ranks_first(spark, tmp_path):
    payments = [
        row[:2] if row[1] in (3, 4, 6) else row for row in SHOP_TABLES["payment"]
    ]
    source = write_tables(tmp_path, **SHOP_TABLES | {"payment": payments})
    assert_rows_equal(reports.top_revenue_category(spark, source), [("Drama", None)])


def test_city_group_without_rentals_is_omitted(spark, tmp_path):
    cities = [row for row in SHOP_TABLES["city"] if "-" not in row[1]]
    source = write_tables(tmp_path, **SHOP_TABLES | {"city": cities})
    top_df = reports.top_category_by_rental_hours(spark, source)
    assert_rows_equal(top_df, [("A% condition", "Children", 36.5)])


def test_reports_handle_empty_inventory(spark, tmp_path):
    source = write_tables(tmp_path, **SHOP_TABLES | {"inventory": []})
    assert_rows_equal(
        reports.films_not_in_inventory(spark, source), SHOP_TABLES["film"]
    )
    assert_rows_equal(reports.top_actors_by_rentals(spark, source), [])
    assert_rows_equal(reports.top_revenue_category(spark, source), [])
    assert_rows_equal(reports.top_category_by_rental_hours(spark, source), [])


def test_rental_hours_sum_avoids_int64_microsecond_overflow(spark, tmp_path):
    long_rentals = [
        (rental_id, 3, 1, "0001-01-01", "9001-01-01") for rental_id in range(100)
    ]
    source = write_tables(tmp_path, **SHOP_TABLES | {"rental": long_rentals})
    top_df = reports.top_category_by_rental_hours(spark, source)
    assert_rows_equal(top_df, [("A% condition", "Children", 100 * 3_287_182 * 24.0)])


@pytest.mark.parametrize(
    ("report", "parameters", "expected"),
    [
        (reports.top_actors_by_rentals, {"n": 2}, [("Ann Lee", 8), ("Bo Kim", 4)]),
        (
            reports.top_revenue_category,
            {"n": 2},
            [("Children", Decimal("11.96")), ("Drama", Decimal("10.97"))],
        ),
        (reports.top_actors_in_category, {"category": "children"}, [("Di", "Fox", 1)]),
        (
            reports.top_actors_in_category,
            {"max_rank": 1},
            [("Ann", "Lee", 4), ("Bo", "Kim", 4)],
        ),
        (
            reports.top_category_by_rental_hours,
            {"patterns": ["a_ton", "a_ton", "Z%"]},
            [("a_ton condition", "Drama", 100.0)],
        ),
        (reports.top_category_by_rental_hours, {"patterns": []}, []),
    ],
)
def test_report_applies_parameters(spark, shop, report, parameters, expected):
    assert_rows_equal(report(spark, shop, **parameters), expected)


def test_publish_validates_all_inputs_before_writing(spark, shop, tmp_path):
    tables_missing_city = Tables.in_folder(spark, shop, {"city": "town"})
    with pytest.raises(InputError, match="'city' is missing"):
        reports.publish_reports(spark, tables_missing_city, tmp_path)
    assert list(tmp_path.iterdir()) == []
