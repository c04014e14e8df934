"""Joins from films to their inventory, categories and actors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import join_aggregated
from reelstats.sources.tables import Tables


def film_copies(tables: Tables, *film_columns: str) -> DataFrame:
    """Return ``film_id, inventory_id`` and ``film_columns`` for each copy of an existing film."""
    return tables.read("inventory").join(
        tables.read("film", "film_id", *film_columns), "film_id"
    )


def copies_per_film(tables: Tables) -> DataFrame:
    """Return ``film_id, num_copies`` for each film id in the inventory."""
    inventory = tables.read("inventory", "film_id")
    return inventory.groupBy("film_id").agg(F.count("*").alias("num_copies"))


def category_links(tables: Tables, *film_columns: str) -> DataFrame:
    """Return one row of ``film_id, category_name, num_links`` per existing film and category name.

    A film can map to a name more than once through duplicate links or categories that share a name.
    Jobs that count every link multiply by ``num_links`` instead of joining the duplicates.
    """
    return (
        tables.read("film_category")
        .join(tables.read("category"), "category_id")
        .groupBy("film_id", F.col("name").alias("category_name"))
        .agg(F.count("*").alias("num_links"))
        .join(tables.read("film", "film_id", *film_columns), "film_id")
    )


def copy_categories(tables: Tables) -> DataFrame:
    """Return :func:`category_links` for each copy, with its ``inventory_id``."""
    return join_aggregated(
        tables.read("inventory"), category_links(tables), ["film_id"]
    )


def actor_film_pairs(tables: Tables) -> DataFrame:
    """Return the distinct ``actor_id, film_id`` pairs where both the actor and the film exist."""
    return (
        tables.read("film_actor")
        .distinct()
        .join(tables.read("film", "film_id"), "film_id")
        .join(tables.read("actor", "actor_id"), "actor_id")
    )


def actor_films_per_category(tables: Tables) -> DataFrame:
    """Count films per category name and actor.

    Returns ``category_name, actor_id, total_films, first_name, last_name``. Each ``film_actor``
    row counts once per category link of its film; a film with a null title counts as 0.
    """
    titled_link_count = F.when(
        F.col("title").isNotNull(), F.col("num_links")
    ).otherwise(0)
    films = category_links(tables, "title").select(
        "film_id", "category_name", titled_link_count.alias("num_titled")
    )
    return (
        join_aggregated(tables.read("film_actor"), films, ["film_id"])
        .groupBy("category_name", "actor_id")
        .agg(F.sum("num_titled").alias("total_films"))
        .join(tables.read("actor"), "actor_id")
    )
