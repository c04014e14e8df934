"""Customer preferences and film co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cooccurrence import top_cooccurring_items
from reelstats.operators.itemsets import find_frequent_itemsets
from reelstats.operators.joins import with_suffix
from reelstats.operators.pairs import Memberships, mark_hubs
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.plans.catalogue import actor_film_pairs, film_copies
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def also_rented_films(
    spark: SparkSession, source: Source, *, n: int = 5, min_shared: int = 3
) -> DataFrame:
    """List for each film the other films that share the most renters with it.

    Counts are exact and include every customer, even one who rented the whole catalogue.
    """
    tables = open_tables(spark, source)
    renters = (
        tables.read("rental", "inventory_id", "customer_id")
        .where("customer_id IS NOT NULL")
        .join(film_copies(tables), "inventory_id")
        .select("customer_id", "film_id")
        .distinct()
    )
    return top_cooccurring_items(
        renters, "customer_id", "film_id", min_shared, n
    ).withColumnsRenamed({"position": "list_position", "partner": "other_film_id"})


def frequent_film_sets(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Find sets of films that are frequently rented together, to offer as bundles.

    A basket is the set of distinct films that one customer rented at the same timestamp.
    """
    tables = open_tables(spark, source)
    basket_keys = ["customer_id", "rental_date"]
    basket_items = (
        tables.read("rental", "inventory_id", *basket_keys)
        .dropna()
        .join(film_copies(tables), "inventory_id")
        .select(*basket_keys, "film_id")
        .distinct()
    )
    return find_frequent_itemsets(
        basket_items, basket_keys, "film_id", min_baskets
    ).selectExpr(
        "items AS film_ids", "size(items) AS set_size", "num_shared AS num_baskets"
    )


def customer_favorite_actor(spark: SparkSession, source: Source) -> DataFrame:
    """Find the actor whose films each customer rented most, breaking ties by smallest id.

    ``num_rentals`` includes repeat rentals; ``num_films`` counts distinct films.
    """
    tables = open_tables(spark, source)
    rental_counts = (
        tables.read("rental", "inventory_id", "customer_id")
        .where("customer_id IS NOT NULL")
        .join(tables.read("inventory"), "inventory_id")
        .groupBy("customer_id", "film_id")
        .count()
    )
    casts = mark_hubs(actor_film_pairs(tables), ["film_id"], "actor_id")
    if casts.hubs:
        totals = _count_actor_rentals_with_large_casts(
            materialize(rental_counts), casts
        )
    else:
        totals = _count_actor_rentals(rental_counts, casts.rows)
    favorites = top_per_group(
        totals, ["customer_id"], ranking_order("num_rentals", "actor_id"), 1
    )
    return favorites.select("customer_id", "actor_id", "num_rentals", "num_films").join(
        tables.read("rental_customer", "customer_id"), "customer_id"
    )


def _count_actor_rentals(rental_counts: DataFrame, cast_rows: DataFrame) -> DataFrame:
    return (
        rental_counts.join(cast_rows, "film_id")
        .groupBy("customer_id", "hub_mask", "actor_id")
        .agg(F.sum("count").alias("num_rentals"), F.count("*").alias("num_films"))
    )


def _count_actor_rentals_with_large_casts(
    rental_counts: DataFrame, casts: Memberships
) -> DataFrame:
    """Count rentals for candidate favorite actors, avoiding join fan-out on large casts (hubs).

    Actors with the same ``hub_mask`` get identical counts from hub films. These counts are computed
    only for the actor with the smallest id, who also wins ties, and are then added to the counts
    of matching actors from non-hub films.
    """
    representatives = casts.rows.where("hub_bit != 0").join(
        casts.first_alike(1), "actor_id", "left_semi"
    )
    hub_counts = materialize(_count_actor_rentals(rental_counts, representatives))
    join_keys = ["customer_id", "hub_mask"]
    combined_counts = (
        _count_actor_rentals(rental_counts, casts.rows.where("hub_bit = 0"))
        .join(with_suffix(hub_counts, "_giant", join_keys), join_keys, "left")
        .selectExpr(
            *join_keys,
            "actor_id",
            "num_rentals + coalesce(num_rentals_giant, 0) AS num_rentals",
            "num_films + coalesce(num_films_giant, 0) AS num_films",
        )
    )
    return combined_counts.unionByName(hub_counts)
