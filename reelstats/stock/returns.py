"""Rental duration and return metrics. The as-of time is the latest checkout in the rental table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.clock import (
    MICROS_PER_SECOND,
    truncate_to_day,
    elapsed_micros,
    elapsed_seconds,
    add_days,
    to_hours,
    elapsed_whole_days,
)
from reelstats.operators.days import fill_missing_days, cumulative_daily_sum
from reelstats.operators.percentiles import exact_percentiles
from reelstats.plans.catalogue import film_copies
from reelstats.plans.rentals import latest_rental_date, with_categories
from reelstats.sources.tables import Source, open_tables

_DATES_IN_ORDER = (
    "rental_date IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)"
)


def overdue_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """List open rentals that are past due.

    A rental is due ``rental_duration`` * 24 hours after checkout, using its film's duration.
    """
    tables = open_tables(spark, source)
    return (
        tables.read("rental")
        .where("return_date IS NULL")
        .join(film_copies(tables, "rental_duration"), "inventory_id")
        .withColumn("due_at", add_days("rental_date", F.col("rental_duration")))
        .withColumn("now", latest_rental_date(tables))
        .where("due_at < now")
        .withColumn("hours_overdue", to_hours(elapsed_seconds("due_at", "now")))
        .select("rental_id", "customer_id", "film_id", "due_at", "hours_overdue")
    )


def rentals_out_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily counts of rentals started, returned and still open at end of day.

    Rentals with a return date before their rental date are excluded.
    """
    rentals = open_tables(spark, source).read("rental", "rental_date", "return_date")
    days = F.posexplode(
        F.array(truncate_to_day("rental_date"), truncate_to_day("return_date"))
    )
    daily_counts = (
        rentals.where(_DATES_IN_ORDER)
        .select(days.alias("is_return", "calendar_day"))
        .groupBy("calendar_day")
        .agg(
            F.count_if(F.col("is_return") == 0).alias("num_started"),
            F.count_if(F.col("is_return") == 1).alias("num_returned"),
        )
    )
    num_out = cumulative_daily_sum(
        F.col("num_started") - F.col("num_returned"), "calendar_day"
    )
    series = fill_missing_days(
        daily_counts, "calendar_day", ends_with=F.col("num_started") > 0
    )
    return series.withColumn("num_out", num_out)


def rental_hours_percentiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the mean and exact percentiles of rental duration in hours for each category.

    A rental with both dates counts once per category name. Percentiles are observed durations,
    without interpolation.
    """
    tables = open_tables(spark, source)
    durations = (
        tables.read("rental", "inventory_id", "rental_date", "return_date")
        .where("rental_date IS NOT NULL AND return_date IS NOT NULL")
        .select(
            "inventory_id", elapsed_micros("rental_date", "return_date").alias("micros")
        )
    )
    category_stats = exact_percentiles(
        with_categories(tables, durations), ["category_name"], "micros", percents
    )

    def micros_to_hours(column: str) -> Column:
        return to_hours(F.col(column).cast("double") / MICROS_PER_SECOND)

    return category_stats.select(
        "category_name",
        F.col("num_values").alias("num_rentals"),
        (micros_to_hours("total") / F.col("num_values")).alias("mean_hours"),
        *(
            micros_to_hours(f"p{percent}").alias(f"p{percent}_hours")
            for percent in percents
        ),
    )


def return_curve_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of rentals still open by category and whole days since checkout.

    Uses the Kaplan-Meier estimator: open rentals are right-censored, so they count as at risk up
    to their current age instead of being dropped or treated as returned. The result has a row
    for each age with at least one return.
    """
    tables = open_tables(spark, source)
    observation_end = F.coalesce("return_date", latest_rental_date(tables))
    rental_ages = (
        tables.read("rental", "inventory_id", "rental_date", "return_date")
        .where(_DATES_IN_ORDER)
        .select(
            "inventory_id",
            elapsed_whole_days("rental_date", observation_end).alias("days_out"),
            F.isnotnull("return_date").alias("returned"),
        )
    )
    # Window partitions stay small: one row per age in days after aggregation.
    window = Window.partitionBy("category_name")
    survival_rate = 1 - F.col("num_returned") / F.col("num_at_risk")
    return (
        with_categories(tables, rental_ages)
        .groupBy("category_name", "days_out")
        .agg(
            F.count("*").alias("num_rentals"),
            F.count_if("returned").alias("num_returned"),
        )
        .withColumn(
            "num_at_risk", F.sum("num_rentals").over(window.orderBy(F.desc("days_out")))
        )
        .where("num_returned > 0")
        .withColumn(
            "share_still_out", F.product(survival_rate).over(window.orderBy("days_out"))
        )
        .select(
            "category_name",
            "days_out",
            "num_at_risk",
            "num_returned",
            "share_still_out",
        )
    )
