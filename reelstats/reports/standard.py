"""The seven standard reports.

All reports follow the same rules. Names are grouped by exact match, with nulls in a single group.
Film credits, category links and payments are not deduplicated. A sum over only nulls is null, and
null totals rank first so that missing data is visible. Ties are broken by name to keep results
deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import to_hours
from reelstats.functions.text import full_name
from reelstats.operators.ranking import ranking_order, top_per_group, with_dense_rank
from reelstats.plans.catalogue import actor_films_per_category
from reelstats.plans.customers import (
    CITY_PATTERNS,
    customer_cities,
    customer_conditions,
)
from reelstats.plans.rentals import (
    rental_durations,
    rentals_per_actor_name,
    revenue_per_category,
    duration_per_category,
)
from reelstats.sources.tables import Source, open_tables


def films_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count films per category name, sorted by count descending.

    Every category link is counted, even if it has no matching row in ``film``.
    """
    tables = open_tables(spark, source)
    return (
        tables.read("film_category", "category_id")
        .groupBy("category_id")
        .count()
        .join(tables.read("category"), "category_id")
        .groupBy("name")
        .agg(F.sum("count").alias("num_films"))
        .orderBy(ranking_order("num_films", "name"))
    )


def top_actors_by_rentals(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the top ``n`` actors by rental count, grouping actors who share a name."""
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "rental_id", "inventory_id")
    return get_top_actor_names(rentals_per_actor_name(tables, rentals), n)


def get_top_actor_names(rental_counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ``actor_name, num_rentals`` rows from counts per first and last name."""
    return (
        rental_counts.select(full_name().alias("actor_name"), "num_rentals")
        .orderBy(ranking_order("num_rentals", "actor_name"))
        .limit(n)
    )


def top_revenue_category(
    spark: SparkSession, source: Source, *, n: int = 1
) -> DataFrame:
    """Return the top ``n`` categories by revenue.

    A film's full revenue is attributed to each of its categories.
    """
    tables = open_tables(spark, source)
    return (
        revenue_per_category(tables, tables.read("payment", "rental_id", "amount"))
        .select(F.col("category_name").alias("name"), "revenue")
        .orderBy(ranking_order("revenue", "name"))
        .limit(n)
    )


def films_not_in_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List the films with no copies in inventory."""
    tables = open_tables(spark, source)
    stocked_film_ids = tables.read("inventory", "film_id").distinct()
    return tables.read("film", "film_id", "title").join(
        stocked_film_ids, "film_id", "left_anti"
    )


def top_actors_in_category(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Children",
    max_rank: int = 3
) -> DataFrame:
    """List the actors with the highest film counts in a category, including ties.

    ``max_rank`` is a dense rank cutoff, so counts of 4, 4, 3, 2 are all in the top three. Films
    with a null title are not counted. Actors who share a name are ranked separately, so the result
    may contain identical rows.
    """
    counts = actor_films_per_category(open_tables(spark, source))
    category_counts = counts.where(F.col("category_name") == category)
    top_actors = with_dense_rank(
        category_counts, "total_films", "actor_rank", max_rank=max_rank
    )
    return top_actors.select("first_name", "last_name", "total_films")


def customer_activity_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Count active and inactive customers per city name, sorted by inactive count descending.

    A flag of 1 means active and 0 means inactive; any other value is excluded from both counts.
    """
    return (
        customer_cities(open_tables(spark, source), "active")
        .groupBy("city")
        .agg(
            F.count_if(F.col("active") == 1).alias("num_active_customers"),
            F.count_if(F.col("active") == 0).alias("num_inactive_customers"),
        )
        .orderBy(ranking_order("num_inactive_customers", "city"))
    )


def top_category_by_rental_hours(
    spark: SparkSession, source: Source, *, patterns: Sequence[str] = CITY_PATTERNS
) -> DataFrame:
    """Return the category with the most rental hours for the customers in each city group.

    Each LIKE pattern defines a group, and a city may match several. Groups without rentals are
    omitted. Rentals are scanned once regardless of the number of patterns.
    """
    tables = open_tables(spark, source)
    rentals = tables.read(
        "rental", "inventory_id", "customer_id", "rental_date", "return_date"
    )
    labelled = rental_durations(rentals).join(
        customer_conditions(tables, patterns), "customer_id"
    )
    totals = duration_per_category(tables, labelled, ["condition"])
    top_ranked = top_per_group(
        totals, ["condition"], ranking_order("seconds", "category_name"), 1
    )
    return top_ranked.select(
        "condition", "category_name", to_hours("seconds").alias("total_rental_hours")
    )
