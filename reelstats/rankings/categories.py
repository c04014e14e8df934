"""Category metrics and rankings, overall and per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import rental_seconds, to_hours
from reelstats.functions.money import money_or_zero
from reelstats.operators.joins import join_null_safe
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.plans.catalogue import category_links, copies_per_film
from reelstats.plans.rentals import (
    rentals_with_payments,
    time_per_category_and_city,
    with_categories,
)
from reelstats.sources.tables import Source, Tables, open_tables


def rental_hours_by_category_city(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rental count and rental hours per category name and customer city.

    A rental counts once per category link. The hours are null where no rental has both dates.
    """
    return time_per_category_and_city(open_tables(spark, source)).select(
        "category_name",
        "city",
        "num_rentals",
        to_hours("seconds").alias("rental_hours"),
    )


def top_category_per_city(spark: SparkSession, source: Source) -> DataFrame:
    """Find the category with the most rental hours in each city.

    As in the standard reports, null totals rank first and ties are broken by name.
    """
    totals = time_per_category_and_city(open_tables(spark, source))
    top_categories = top_per_group(
        totals, ["city"], ranking_order("seconds", "category_name"), 1
    )
    return top_categories.select(
        "city", "category_name", to_hours("seconds").alias("total_rental_hours")
    )


def category_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize films, inventory, rentals, customers, hours and revenue per category name.

    Unlike in the standard reports, a film counts once per name regardless of its link count, and
    a rental once regardless of its payment count. A category name without films has a row of zeros.
    """
    tables = open_tables(spark, source)
    categories = (
        tables.read("category", "name")
        .select(F.col("name").alias("category_name"))
        .distinct()
    )
    scorecard = join_null_safe(
        categories, _aggregate_inventory_metrics(tables), ["category_name"], "left"
    )
    scorecard = join_null_safe(
        scorecard, _aggregate_rental_metrics(tables), ["category_name"], "left"
    )
    return scorecard.withColumn("revenue", money_or_zero("revenue")).fillna(0)


def _aggregate_inventory_metrics(tables: Tables) -> DataFrame:
    return (
        category_links(tables)
        .join(copies_per_film(tables), "film_id", "left")
        .groupBy("category_name")
        .agg(
            F.count("*").alias("num_films"),
            F.count_if(F.isnull("num_copies")).alias("num_unstocked"),
            F.sum("num_copies").alias("num_copies"),
        )
    )


def _aggregate_rental_metrics(tables: Tables) -> DataFrame:
    rentals = rentals_with_payments(
        tables, "inventory_id", "customer_id", "rental_date", "return_date"
    ).select("inventory_id", "customer_id", "paid", rental_seconds().alias("seconds"))
    return (
        with_categories(tables, rentals)
        .groupBy("category_name")
        .agg(
            F.count("*").alias("num_rentals"),
            F.count_distinct("customer_id").alias("num_customers"),
            to_hours(F.sum("seconds")).alias("rental_hours"),
            F.sum("paid").alias("revenue"),
        )
    )
