"""Actor and film rankings by dense rank: ties share a rank, and no rank is skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_month
from reelstats.functions.money import money_or_zero
from reelstats.operators.joins import join_aggregated
from reelstats.operators.ranking import with_dense_rank
from reelstats.plans.catalogue import (
    actor_films_per_category,
    actor_film_pairs,
    category_links,
)
from reelstats.plans.rentals import rentals_with_payments, totals_per_film
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def top_actors_per_category(
    spark: SparkSession, source: Source, *, max_rank: int = 3
) -> DataFrame:
    """List the top actors by film count for each category name, including ties.

    Films are counted as in the standard report for a single category.
    """
    film_counts = actor_films_per_category(open_tables(spark, source))
    top_actors = with_dense_rank(
        film_counts, "total_films", "actor_rank", ["category_name"], max_rank
    )
    return top_actors.select(
        "category_name",
        "actor_id",
        "first_name",
        "last_name",
        "total_films",
        "actor_rank",
    )


def top_films_per_category_month(
    spark: SparkSession, source: Source, *, max_rank: int = 3
) -> DataFrame:
    """List the most-rented films per category name and month, including ties."""
    tables = open_tables(spark, source)
    rental_counts = materialize(
        tables.read("rental", "inventory_id", "rental_date")
        .where("rental_date IS NOT NULL")
        .select("inventory_id", truncate_to_month("rental_date").alias("rental_month"))
        .join(tables.read("inventory"), "inventory_id")
        .groupBy("film_id", "rental_month")
        .agg(F.count("*").alias("num_rentals"))
        .join(category_links(tables).drop("num_links"), "film_id")
    )
    group_columns = ["category_name", "rental_month"]
    return (
        with_dense_rank(
            rental_counts, "num_rentals", "film_rank", group_columns, max_rank
        )
        .join(tables.read("film", "film_id", "title"), "film_id")
        .select(*group_columns, "film_id", "title", "num_rentals", "film_rank")
    )


def actor_rental_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all actors by the rentals of their films, keeping actors with the same name separate.

    A film's full rentals and revenue are attributed once to each cast member, even with duplicate
    ``film_actor`` rows. Actors without films have zero totals.
    """
    tables = open_tables(spark, source)
    rentals = rentals_with_payments(tables, "inventory_id")
    film_totals = totals_per_film(tables, rentals, num_rentals=F.lit(1), paid="paid")
    actor_totals = (
        join_aggregated(actor_film_pairs(tables), film_totals, ["film_id"], "left")
        .groupBy("actor_id")
        .agg(
            F.count("*").alias("num_films"),
            F.sum("num_rentals").alias("num_rentals"),
            F.sum("paid").alias("revenue"),
        )
    )
    actors = materialize(
        tables.read("actor", "actor_id")
        .join(actor_totals, "actor_id", "left")
        .fillna(0, ["num_films", "num_rentals"])
        .withColumn("revenue", money_or_zero("revenue"))
    )
    return with_dense_rank(actors, "num_rentals", "rental_rank")
