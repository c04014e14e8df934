"""Check each model's holdout accuracy and verify that holdout data does not leak into training."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from reelstats import models
from reelstats.sources.schemas import SCHEMAS
from tests.inputs import SHOP_TABLES
from tests.support import (
    append_parquet_file,
    database,
    run_query,
    get_sample_dir,
    write_tables,
)

RENTAL_AGE_DAYS_SQL = "(epoch_us((SELECT max(rental_date) FROM rental)) - epoch_us(rental_date)) / 86400e6"
RENTED_FILMS_SQL = (
    "rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)"
)
FILM_CATEGORY_NAMES_SQL = "(SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id))"


@pytest.fixture(params=["sample", "messy"])
def folder(request):
    return request.getfixturevalue(request.param)


def copy_tables_with_overrides(source_dir, target_dir, **overrides: str):
    """Copy all tables, replacing each one named in ``overrides`` with its query's result."""
    with database(source_dir) as connection:
        for table in SCHEMAS:
            rows = connection.sql(
                overrides.get(table, f"FROM {table}")
            ).to_arrow_table()
            append_parquet_file(target_dir, table, rows)
    return target_dir


def days_before_latest(days: int) -> str:
    return f"(SELECT max(rental_date) - INTERVAL {days} DAY FROM rental)"


def assert_same_predictions(
    job, spark, left_dir, right_dir, key_cols: list[str], prediction_col: str
) -> None:
    left, right = (
        job(spark, s).toPandas().set_index(key_cols).sort_index()
        for s in (left_dir, right_dir)
    )
    pd.testing.assert_series_equal(
        left[prediction_col], right[prediction_col], rtol=1e-9
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * negatives)


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, folder, sample
):
    rentals_sql = f"""
        SELECT customer_id, film_id, {RENTAL_AGE_DAYS_SQL} > 60
        FROM {RENTED_FILMS_SQL} JOIN rental_customer USING (customer_id) WHERE rental_date IS NOT NULL
    """
    history, holdout = {}, set()
    for customer, film, is_history in run_query(folder, rentals_sql):
        if is_history:
            history.setdefault(customer, set()).add(film)
        else:
            holdout.add((customer, film))
    renter_counts = pd.Series(
        [film for films in history.values() for film in films]
    ).value_counts()
    popular_films = sorted(
        renter_counts.index, key=lambda film: (-renter_counts[film], film)
    )

    result = (
        models.film_recommendations(spark, folder)
        .toPandas()
        .sort_values("list_position")
    )
    assert set(result.customer_id) <= set(history) and np.isfinite(result.score).all()
    hits = baseline_hits = 0
    for customer, seen in history.items():
        recommended = result[result.customer_id == customer]
        unseen = [film for film in popular_films if film not in seen]
        assert list(recommended.list_position) == list(range(1, len(unseen[:10]) + 1))
        assert recommended.film_id.is_unique and set(recommended.film_id) <= set(unseen)
        assert recommended.score.is_monotonic_decreasing
        hits += sum((customer, film) in holdout for film in recommended.film_id)
        baseline_hits += sum((customer, film) in holdout for film in unseen[:10])
    if folder == sample:
        assert hits >= 1.8 * baseline_hits


def test_recommendations_ignore_holdout_rentals(spark, messy, tmp_path):
    masked_holdout_sql = f"SELECT * REPLACE (if({RENTAL_AGE_DAYS_SQL} > 60, inventory_id, 5) AS inventory_id) FROM rental"
    modified_dir = copy_tables_with_overrides(
        messy, tmp_path, rental=masked_holdout_sql
    )
    key_cols = ["customer_id", "list_position", "film_id"]
    assert_same_predictions(
        models.film_recommendations, spark, messy, modified_dir, key_cols, "score"
    )


def test_late_return_model_meets_auc_and_calibration_thresholds(spark, folder, sample):
    labels_sql = f"""
        SELECT rental_id, return_date > rental_date + to_days(rental_duration)
        FROM {RENTED_FILMS_SQL} WHERE {RENTAL_AGE_DAYS_SQL} <= 60 AND rental_duration IS NOT NULL ORDER BY rental_id
    """
    result = (
        models.late_return_prediction(spark, folder).toPandas().sort_values("rental_id")
    )
    assert list(zip(result.rental_id, result.was_late)) == run_query(folder, labels_sql)
    assert result.late_probability.between(0, 1).all()
    if folder == sample:
        labelled = result.dropna().astype({"was_late": bool})
        assert roc_auc(labelled.was_late, labelled.late_probability) >= 0.72
        assert abs(labelled.late_probability.mean() - labelled.was_late.mean()) <= 0.03


def test_late_return_model_ignores_returns_at_or_after_cutoff(spark, messy, tmp_path):
    before_cutoff = f"greatest(rental_date, return_date) < {days_before_latest(60)}"
    masked_returns_sql = f"SELECT * REPLACE (if({before_cutoff}, return_date, NULL) AS return_date) FROM rental"
    modified_dir = copy_tables_with_overrides(
        messy, tmp_path, rental=masked_returns_sql
    )
    job = models.late_return_prediction
    assert_same_predictions(
        job, spark, messy, modified_dir, ["rental_id"], "late_probability"
    )


def test_lapse_model_meets_auc_and_calibration_thresholds(spark, folder, sample):
    labels_sql = f"""
        SELECT customer_id, min({RENTAL_AGE_DAYS_SQL}) > 90 FROM rental JOIN rental_customer USING (customer_id)
        GROUP BY customer_id HAVING max({RENTAL_AGE_DAYS_SQL}) > 90 ORDER BY customer_id
    """
    result = (
        models.customer_lapse_prediction(spark, folder)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(zip(result.customer_id, result.lapsed)) == run_query(folder, labels_sql)
    assert result.lapse_probability.between(0, 1).all()
    if folder == sample:
        assert roc_auc(result.lapsed, result.lapse_probability) >= 0.86
        assert abs(result.lapse_probability.mean() - result.lapsed.mean()) <= 0.05


# Even a model fitted to the true labels reaches an AUC of only 0.75 on 175 days, and 0.83 on 275.
@pytest.mark.parametrize(("days", "area"), [(175, 0.71), (275, 0.8)])
def test_lapse_model_learns_from_short_history(spark, tmp_path, days, area):
    recent_dir = copy_tables_with_overrides(
        get_sample_dir("sf0.1"),
        tmp_path,
        rental=f"FROM rental WHERE {RENTAL_AGE_DAYS_SQL} <= {days}",
    )
    result = models.customer_lapse_prediction(spark, recent_dir).toPandas()
    assert roc_auc(result.lapsed, result.lapse_probability) >= area
    assert abs(result.lapse_probability.mean() - result.lapsed.mean()) <= 0.12


@pytest.mark.parametrize("days", [175, 1000])
def test_lapse_model_ignores_holdout_rentals_and_active_flag(
    spark, sample, tmp_path, days
):
    sample = copy_tables_with_overrides(
        sample,
        tmp_path / "all",
        rental=f"FROM rental WHERE {RENTAL_AGE_DAYS_SQL} <= {days}",
    )
    modified_dir = copy_tables_with_overrides(
        sample,
        tmp_path / "earlier",
        rental=f"FROM rental WHERE {RENTAL_AGE_DAYS_SQL} > 90 OR {RENTAL_AGE_DAYS_SQL} = 0",
        rental_customer="SELECT * REPLACE (0 AS active) FROM rental_customer",
    )
    job = models.customer_lapse_prediction
    assert_same_predictions(
        job, spark, sample, modified_dir, ["customer_id"], "lapse_probability"
    )


def test_segments_converge_with_low_within_cluster_variance(spark, folder, sample):
    rentals_sql = f"""
        SELECT customer_id, to_json([name])
        FROM {RENTED_FILMS_SQL} JOIN {FILM_CATEGORY_NAMES_SQL} USING (film_id)
        JOIN rental_customer USING (customer_id)
    """
    rentals = pd.DataFrame(
        run_query(folder, rentals_sql), columns=["customer_id", "name"]
    )
    profiles = pd.crosstab(rentals.customer_id, rentals.name, normalize="index")
    result = (
        models.customer_taste_segments(spark, folder)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(result.customer_id) == list(profiles.index)
    assert set(result.segment) == set(range(8))

    centroids = profiles.groupby(result.segment.values).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    if folder == sample:
        assert (assigned_distances**2).sum() <= 0.62 * (
            (profiles - profiles.mean()) ** 2
        ).values.sum()


def test_segmentation_logs_non_convergence(spark, sample, caplog):
    models.customer_taste_segments(spark, sample, num_starts=1, max_iterations=2)
    assert "had not settled" in caplog.text


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(
    spark, tmp_path
):
    rentals = [
        (customer, inventory_id, customer)
        for customer, inventory_id in enumerate([3, 3, 3, 5, 5], 1)
    ]
    source = write_tables(tmp_path, **SHOP_TABLES | {"rental": rentals})
    segments = (
        models.customer_taste_segments(spark, source)
        .toPandas()
        .sort_values("customer_id")
    )
    assert list(pd.factorize(segments.segment)[0]) == [0, 0, 0, 1, 1]
    assert (segments.distance == 0).all()


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.45), ("sf0.1", 0.74)])
def test_categories_are_predicted_from_descriptions(spark, scale, accuracy):
    labels_sql = f"""
        SELECT film_id, coalesce(list(name) FILTER (name IS NOT NULL), [])
        FROM film LEFT JOIN {FILM_CATEGORY_NAMES_SQL} USING (film_id)
        WHERE regexp_matches(description, '[A-Za-z]') GROUP BY film_id
    """
    labels = dict(run_query(get_sample_dir(scale), labels_sql))
    result = models.film_category_prediction(spark, get_sample_dir(scale)).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (film, bool(labels[film])) for film in labels
    )
    assert {row.predicted_category for row in result} <= set().union(*labels.values())
    is_correct = [
        row.predicted_category in labels[row.film_id]
        for row in result
        if row.is_labelled
    ]
    assert np.mean(is_correct) >= accuracy


@pytest.mark.parametrize(
    ("links", "expected"),
    [
        ([(1, 2)], [None, "Drama", "Drama"]),
        ([(1, 2), (2, 3)], ["Comedy", "Drama", "Comedy"]),
    ],
)
def test_film_label_does_not_leak_into_its_own_prediction(
    spark, tmp_path, links, expected
):
    descriptions = ["Tears.", "Jokes!", "filler " * 5000 + "JOKES", "1234", None]
    films = [(film_id, "", text) for film_id, text in enumerate(descriptions, 1)]
    source = write_tables(
        tmp_path, **SHOP_TABLES | {"film": films, "film_category": links}
    )
    result = sorted(models.film_category_prediction(spark, source).collect())
    assert [row.predicted_category for row in result] == expected


def test_forecast_beats_trailing_mean_baseline(spark):
    folder = get_sample_dir("sf0.1")
    counts_sql = f"""
        SELECT name, (SELECT max(rental_date)::DATE FROM rental) - rental_date::DATE AS age,
               count(*)
        FROM {RENTED_FILMS_SQL} JOIN {FILM_CATEGORY_NAMES_SQL} USING (film_id) WHERE age IS NOT NULL GROUP BY ALL
    """
    daily_counts = {
        (name, age): count for name, age, count in run_query(folder, counts_sql)
    }
    result = models.category_demand_forecast(spark, folder).collect()
    assert len(result) == 28 * len({name for name, age in daily_counts if age >= 28})

    last_day = max(row.forecast_day for row in result)
    forecast_error = baseline_error = 0
    for name, day, forecast, actual in result:
        assert (
            actual == daily_counts.get((name, (last_day - day).days), 0)
            and forecast >= 0
        )
        forecast_error += abs(forecast - actual)
        baseline_error += abs(
            np.mean([daily_counts.get((name, age), 0) for age in range(28, 56)])
            - actual
        )
    assert forecast_error <= 0.6 * baseline_error


def test_forecast_repeats_weekly_seasonality_and_ignores_holdout(spark, tmp_path):
    weekly_pattern = [0, 1, 1, 2, 3, 5, 2]
    monday = datetime(2024, 1, 1)
    day_offsets = [day for day in range(42) for _ in range(weekly_pattern[day % 7])] + [
        69
    ] * 50
    rentals = [
        (rental_id, 3, 1, monday + timedelta(day))
        for rental_id, day in enumerate(day_offsets)
    ]
    source = write_tables(tmp_path, **SHOP_TABLES | {"rental": rentals})
    result = sorted(models.category_demand_forecast(spark, source).collect())
    assert [row.forecast_rentals for row in result] == pytest.approx(weekly_pattern * 4)
