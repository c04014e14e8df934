"""Fast estimates of rental durations, top films and revenue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import rental_seconds, to_hours
from reelstats.functions.money import MONEY, sum_money
from reelstats.plans.customers import customer_cities
from reelstats.plans.rentals import (
    weight_by_link_count,
    rentals_per_film,
    with_categories,
)
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def approx_city_hours_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate rental duration percentiles, in hours, by customer city.

    Each percentile is an observed duration with a rank error of at most about n / ``accuracy``
    for a city with n rentals. A single pass builds a small quantile sketch per city.
    """
    tables = open_tables(spark, source)
    quantiles = F.percentile_approx(
        "hours", [percent / 100 for percent in percents], accuracy
    )
    cols = [
        F.col("quantiles")[i].alias(f"p{percent}_hours")
        for i, percent in enumerate(percents)
    ]
    return (
        tables.read("rental", "customer_id", "rental_date", "return_date")
        .dropna()
        .select("customer_id", to_hours(rental_seconds()).alias("hours"))
        .join(customer_cities(tables, "customer_id"), "customer_id")
        .groupBy("city")
        .agg(F.count("*").alias("num_rentals"), quantiles.alias("quantiles"))
        .select("city", "num_rentals", *cols)
    )


def approx_top_films(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find the films that account for at least 1 / ``one_in`` of all rentals.

    The exact total requires joining every rented copy to its film. After that join, counting per
    film costs no more than a frequent-items sketch would, so the counts are exact.
    """
    tables = open_tables(spark, source)
    films = materialize(
        rentals_per_film(tables).join(tables.read("film", "film_id"), "film_id")
    )
    return (
        films.withColumn("total_rentals", films.agg(F.sum("num_rentals")).scalar())
        .where(F.col("num_rentals") * one_in >= F.col("total_rentals"))
        .withColumnRenamed("num_rentals", "approx_rentals")
    )


def sampled_category_revenue(
    spark: SparkSession, source: Source, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate revenue per category from a reproducible random sample of the payments.

    Sampling hashes the payment id, so all rows of a payment are selected together regardless of
    file order or layout. The sample is drawn before any join, and its revenue is scaled up.
    """
    tables = open_tables(spark, source)
    sample = (
        tables.read("payment", "payment_id", "rental_id", "amount")
        .dropna()
        .where(F.pmod(F.xxhash64("payment_id", F.lit(seed)), F.lit(one_in)) == 0)
        .groupBy("payment_id", "rental_id")
        .agg(sum_money("amount").alias("amount"))
        .join(tables.read("rental", "rental_id", "inventory_id"), "rental_id")
    )
    revenue = (sum_money(weight_by_link_count("amount")) * one_in).cast(MONEY)
    return (
        with_categories(tables, sample)
        .groupBy("category_name")
        .agg(F.count("*").alias("num_sampled"), revenue.alias("approx_revenue"))
    )
