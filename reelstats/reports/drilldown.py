"""Drill-down views of the rows behind the standard reports, for manually verifying metrics.

Each view exposes one intermediate step of a report over the full tables, using the same rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import rental_seconds, to_hours
from reelstats.functions.text import full_name, pattern_labels
from reelstats.operators.joins import join_null_safe, union_all
from reelstats.operators.ranking import ranking_order, with_dense_rank
from reelstats.plans.catalogue import category_links, copies_per_film
from reelstats.plans.customers import CITY_PATTERNS, customer_cities
from reelstats.plans.rentals import (
    rentals_per_actor_name,
    rentals_per_film,
    revenue_per_category,
    time_per_category_and_city,
    with_categories,
)
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "rental"
) -> DataFrame:
    """Read an input table with its declared schema applied."""
    return open_tables(spark, source).read(table)


def film_titles(spark: SparkSession, source: Source) -> DataFrame:
    """List the title of every film."""
    films = open_tables(spark, source).read("film", "film_id", "title")
    return films.select("film_id", F.col("title").alias("film_title"))


def films_in_category(
    spark: SparkSession, source: Source, *, category: str = "Children"
) -> DataFrame:
    """List the films in a category (exact name match) with their category link counts."""
    links = category_links(open_tables(spark, source), "title")
    return links.where(F.col("category_name") == category).select(
        "film_id", "title", "num_links"
    )


def stock_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Count inventory copies per film id, including null and unknown ids."""
    return copies_per_film(open_tables(spark, source))


def copies_without_film(spark: SparkSession, source: Source) -> DataFrame:
    """List inventory copies with no matching film; the reports exclude their rentals."""
    tables = open_tables(spark, source)
    orphans = tables.read("inventory").join(
        tables.read("film", "film_id"), "film_id", "left_anti"
    )
    return orphans.select("inventory_id", "film_id")


def most_rented_films(spark: SparkSession, source: Source, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` films by rental count, breaking ties by film id."""
    tables = open_tables(spark, source)
    films = tables.read("film", "film_id", "title").join(
        rentals_per_film(tables), "film_id"
    )
    return films.orderBy(ranking_order("num_rentals", "film_id")).limit(n)


def actor_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each actor's full name as it appears in the reports."""
    actors = open_tables(spark, source).read("actor")
    return actors.select("actor_id", full_name().alias("actor_name"))


def actor_names_by_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """List every actor name with rentals, by rental count descending."""
    tables = open_tables(spark, source)
    return (
        rentals_per_actor_name(
            tables, tables.read("rental", "rental_id", "inventory_id")
        )
        .select(full_name().alias("actor_name"), "num_rentals")
        .orderBy(ranking_order("num_rentals", "actor_name"))
    )


def titled_films_per_actor(spark: SparkSession, source: Source) -> DataFrame:
    """Count each credited actor's credits in films with a non-null title."""
    tables = open_tables(spark, source)
    return (
        tables.read("film_actor")
        .join(tables.read("film", "film_id", "title"), "film_id")
        .groupBy("actor_id")
        .agg(F.count("title").alias("total_films"))
        .join(tables.read("actor", "actor_id"), "actor_id")
    )


def actors_ranked_by_films(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank credited actors by their number of films with a non-null title."""
    return with_dense_rank(
        titled_films_per_actor(spark, source), "total_films", "actor_rank"
    )


def leading_actors(
    spark: SparkSession, source: Source, *, max_rank: int = 3
) -> DataFrame:
    """List the actors with the highest film counts across all categories, including ties."""
    return actors_ranked_by_films(spark, source).where(F.col("actor_rank") <= max_rank)


def category_revenues(spark: SparkSession, source: Source) -> DataFrame:
    """Return the revenue of every category that has payments."""
    tables = open_tables(spark, source)
    return revenue_per_category(tables, tables.read("payment", "rental_id", "amount"))


def customer_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Label each customer as active or inactive; the status is null for any other flag value."""
    status = F.when(F.col("active") == 1, "active").when(
        F.col("active") == 0, "inactive"
    )
    customers = open_tables(spark, source).read(
        "rental_customer", "customer_id", "active"
    )
    return customers.withColumn("status", status)


def customer_activity_by_address(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and inactive customers per address id."""
    customers = open_tables(spark, source).read(
        "rental_customer", "address_id", "active"
    )
    return customers.groupBy("address_id").agg(
        F.count_if(F.col("active") == 1).alias("num_active_customers"),
        F.count_if(F.col("active") == 0).alias("num_inactive_customers"),
    )


def customers_by_city_prefix(
    spark: SparkSession, source: Source, *, prefix: str = "A"
) -> DataFrame:
    """List the customers whose city name starts with ``prefix`` (case-sensitive)."""
    customers = customer_cities(open_tables(spark, source), "customer_id")
    return customers.where(F.col("city").startswith(prefix))


def customers_by_city_substring(
    spark: SparkSession, source: Source, *, substring: str = "-"
) -> DataFrame:
    """List the customers whose city name contains ``substring`` (case-sensitive)."""
    customers = customer_cities(open_tables(spark, source), "customer_id")
    return customers.where(F.col("city").contains(substring))


def city_group_customers(
    spark: SparkSession, source: Source, *, pattern: str = "A%"
) -> DataFrame:
    """List the customers whose city matches a LIKE pattern, labelled as in the hours report."""
    return (
        customer_cities(open_tables(spark, source), "customer_id")
        .where(F.col("city").like(pattern))
        .select(F.lit(f"{pattern} condition").alias("condition"), "customer_id", "city")
    )


def all_city_group_customers(
    spark: SparkSession, source: Source, *, patterns: Sequence[str] = CITY_PATTERNS
) -> DataFrame:
    """List the customers in every city group, with one row per customer and matching pattern."""
    tables = open_tables(spark, source)
    return union_all(
        city_group_customers(spark, tables, pattern=pattern) for pattern in patterns
    )


def rental_details(spark: SparkSession, source: Source) -> DataFrame:
    """List each rental with its film, category and city, once per category name."""
    tables = open_tables(spark, source)
    return (
        with_categories(
            tables, tables.read("rental", "rental_id", "inventory_id", "customer_id")
        )
        .join(customer_cities(tables, "customer_id"), "customer_id")
        .select(
            "rental_id", "customer_id", "city", "film_id", "category_name", "num_links"
        )
    )


def rental_lengths_in_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental's exact wall-clock duration in seconds; null if a date is missing."""
    rentals = open_tables(spark, source).read(
        "rental", "rental_id", "rental_date", "return_date"
    )
    return rentals.select("rental_id", rental_seconds().alias("rental_seconds"))


def rental_lengths_in_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rental's wall-clock duration in fractional hours; null if a date is missing."""
    durations = rental_lengths_in_seconds(spark, source)
    return durations.select(
        "rental_id", to_hours("rental_seconds").alias("rental_hours")
    )


def category_hours_across_cities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the city count and total rental hours for each category."""
    return (
        time_per_category_and_city(open_tables(spark, source))
        .groupBy("category_name")
        .agg(
            F.count("*").alias("num_cities"),
            to_hours(F.sum("seconds")).alias("rental_hours"),
        )
    )


def city_group_hours(
    spark: SparkSession, source: Source, *, patterns: Sequence[str] = CITY_PATTERNS
) -> DataFrame:
    """Compare each category's rental hours per city group with its total across all cities."""
    city_totals = materialize(time_per_category_and_city(open_tables(spark, source)))
    hours = to_hours(F.sum("seconds"))
    group_totals = (
        city_totals.withColumn("condition", F.explode(pattern_labels("city", patterns)))
        .groupBy("condition", "category_name")
        .agg(hours.alias("group_hours"))
    )
    category_totals = city_totals.groupBy("category_name").agg(hours.alias("all_hours"))
    return join_null_safe(group_totals, category_totals, ["category_name"])
