"""Check that each estimate is within its documented error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right

import pytest

from reelstats import Tables, estimates
from reelstats.sources.schemas import SCHEMAS
from tests.inputs import SHOP_TABLES
from tests.support import (
    assert_rows_equal,
    run_query,
    collect_rows,
    get_sample_dir,
    write_tables,
)

CATEGORIZED_RENTALS_SQL = """
    rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    JOIN (SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id))
        USING (film_id)
"""


@pytest.fixture(params=["messy", "large sample"])
def folder(request, messy):
    return messy if request.param == "messy" else get_sample_dir("sf0.1")


def assert_customer_counts_close(approx_df, exact_rows: list[tuple]) -> None:
    approx_counts = {row[:-1]: row[-1] for row in collect_rows(approx_df)}
    assert approx_counts.keys() == {row[:-1] for row in exact_rows}
    for *key, exact_count in exact_rows:
        assert abs(approx_counts[tuple(key)] - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_category_audience_is_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT name, date_trunc('month', rental_date)::DATE AS month,
               count(*), count(DISTINCT customer_id)
        FROM {CATEGORIZED_RENTALS_SQL}
        WHERE customer_id IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY GROUPING SETS ((name, month), (name))
    """
    assert_customer_counts_close(
        estimates.approx_category_audience(spark, folder), run_query(folder, exact_sql)
    )


def test_overall_audience_includes_previously_stored_months(spark, shop, tmp_path):
    output = tmp_path / "output"
    estimates.approx_category_audience(spark, shop, output)
    april_rentals = [(8, 5, 2, "2024-04-01"), (9, 5, 77, "2024-04-02")]
    source = write_tables(tmp_path / "input", **SHOP_TABLES | {"rental": april_rentals})
    result = estimates.approx_category_audience(
        spark, source, output, months=["2024-04"]
    )
    assert ("Drama", None, 5, 4) in collect_rows(result)


def test_actor_audience_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT actor_id, count(*), count(DISTINCT customer_id)
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        JOIN (SELECT DISTINCT * FROM film_actor) USING (film_id) JOIN actor USING (actor_id)
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    """
    assert_customer_counts_close(
        estimates.approx_actor_audience(spark, folder), run_query(folder, exact_sql)
    )


def test_city_percentiles_are_observed_values_within_rank_error(spark, folder):
    durations_sql = """
        SELECT city.city,
               list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) / 1e6 / 3600))
        FROM rental JOIN rental_customer USING (customer_id)
        JOIN address USING (address_id) JOIN city USING (city_id)
        WHERE return_date IS NOT NULL AND rental_date IS NOT NULL
        GROUP BY ALL
    """
    hours_by_city = dict(run_query(folder, durations_sql))
    for city, n, *values in collect_rows(
        estimates.approx_city_hours_percentiles(spark, folder)
    ):
        hours = hours_by_city.pop(city)
        assert n == len(hours) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(bisect_left(hours, value) + 1, bisect_right(hours, value) + 1)
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)
    assert not hours_by_city


def test_sampled_revenue_is_within_sampling_error(spark, folder):
    exact_sql = """
        SELECT name, count(*), sum(amount), sqrt(sum(amount ^ 2))
        FROM (
            SELECT name, sum(amount)::DOUBLE AS amount
            FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
            JOIN film USING (film_id) JOIN film_category USING (film_id)
            JOIN category USING (category_id)
            WHERE amount IS NOT NULL
            GROUP BY name, payment_id
        )
        GROUP BY name
    """
    rows = collect_rows(estimates.sampled_category_revenue(spark, folder))
    estimates_by_category = {name: metrics for name, *metrics in rows}
    for name, n, revenue, l2_norm in run_query(folder, exact_sql):
        num_sampled, estimate = estimates_by_category.pop(name, (0, 0))
        assert abs(num_sampled - n / 10) <= 2 * math.sqrt(n)
        assert abs(float(estimate) - revenue) <= 18 * l2_norm
    assert not estimates_by_category


def test_sampling_is_independent_of_input_partitioning(spark, messy):
    tables = Tables.in_folder(spark, messy)
    repartitioned = Tables.of_frames(
        spark, {name: tables.read(name).repartition(3) for name in SCHEMAS}
    )
    baseline_rows = collect_rows(estimates.sampled_category_revenue(spark, tables))
    assert_rows_equal(
        estimates.sampled_category_revenue(spark, repartitioned), baseline_rows
    )
    assert set(
        collect_rows(estimates.sampled_category_revenue(spark, tables, seed=1))
    ) != set(baseline_rows)
