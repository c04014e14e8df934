"""Daily demand forecasting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_day
from reelstats.operators.joins import join_null_safe
from reelstats.plans.rentals import latest_rental_date, with_categories
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables

DAYS_PER_WEEK = 7


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    horizon_days: int = 28,
    half_life_days: float = 10
) -> DataFrame:
    """Forecast daily rentals per category and return the forecast alongside the actuals.

    The forecast covers the last ``horizon_days`` of the data and is fitted on the preceding days.
    It multiplies each category's exponentially weighted level, with half-life ``half_life_days``,
    by the weekly seasonality across all categories.
    """
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "inventory_id", "rental_date").dropna()
    forecast_start = F.date_sub(
        truncate_to_day(latest_rental_date(tables)), horizon_days - 1
    )
    rental_days = rentals.withColumn(
        "day", F.date_diff(truncate_to_day("rental_date"), forecast_start)
    )
    daily_counts = materialize(
        with_categories(tables, rental_days).groupBy("category_name", "day").count()
    )
    history = daily_counts.where("day < 0")

    weight = F.pow(F.lit(2.0), F.col("day") / half_life_days)
    levels = history.groupBy("category_name").agg(
        F.sum(weight * F.col("count")).alias("level")
    )
    future = levels.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    forecast = (
        F.col("level") * F.lit(_weekly_seasonality(history, weight))[_weekday_index()]
    )
    return join_null_safe(
        future, daily_counts, ["category_name", "day"], "left"
    ).select(
        "category_name",
        F.date_add(forecast_start, "day").alias("forecast_day"),
        forecast.alias("forecast_rentals"),
        F.coalesce("count", F.lit(0)).alias("actual_rentals"),
    )


def _weekday_index() -> Column:
    return F.pmod("day", F.lit(DAYS_PER_WEEK))


def _weekly_seasonality(history: DataFrame, weight: Column) -> list[float]:
    """Return per-weekday factors that scale a weighted sum of past daily counts to a forecast."""
    calendar = history.selectExpr("explode(sequence(min(day), -1)) AS day")
    weekday_stats = (
        calendar.join(
            history.groupBy("day").agg(F.sum("count").alias("count")), "day", "left"
        )
        .groupBy(_weekday_index().alias("phase"))
        .agg(
            F.avg(F.coalesce("count", F.lit(0))).alias("usual"),
            F.sum(weight).alias("weight"),
        )
        .collect()
    )
    if not weekday_stats:
        return [0.0] * DAYS_PER_WEEK
    weekday_means = {row.phase: row.usual for row in weekday_stats}
    fallback_mean = sum(weekday_means.values()) / len(weekday_means)
    expected_level = sum(row.usual * row.weight for row in weekday_stats)
    return [
        weekday_means.get(day, fallback_mean) / expected_level
        for day in range(DAYS_PER_WEEK)
    ]
