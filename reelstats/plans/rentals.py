"""Rental and payment aggregations by film, category and actor.

Each step pre-aggregates on the next join key. The aggregation and the join then share one shuffle,
a hot key (rental, copy or film) is reduced to a single row before the join, and actor and category
joins fan out film totals instead of individual rentals. A sum over only nulls stays null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.clock import rental_seconds
from reelstats.functions.money import sum_money
from reelstats.operators.joins import join_aggregated
from reelstats.plans.catalogue import category_links, copy_categories
from reelstats.plans.customers import customer_cities
from reelstats.sources.tables import Tables


def latest_rental_date(tables: Tables) -> Column:
    """Return the latest rental date, used as the as-of time so results depend only on the data."""
    return tables.read("rental", "rental_date").agg(F.max("rental_date")).scalar()


def payments_per_rental(payments: DataFrame) -> DataFrame:
    """Aggregate all payment rows, including duplicates, to ``rental_id, num_payments, paid``."""
    return payments.groupBy("rental_id").agg(
        F.count("*").alias("num_payments"), sum_money("amount").alias("paid")
    )


def rentals_with_payments(tables: Tables, *rental_columns: str) -> DataFrame:
    """Return one row per rental, with ``num_payments`` (0 if none) and ``paid`` (null if none)."""
    payment_totals = payments_per_rental(tables.read("payment", "rental_id", "amount"))
    rentals = tables.read("rental", "rental_id", *rental_columns)
    return rentals.join(payment_totals, "rental_id", "left").fillna({"num_payments": 0})


def totals_per_film(
    tables: Tables, rentals: DataFrame, **measures: Column | str
) -> DataFrame:
    """Sum each measure per ``film_id`` over the ``rentals`` of the film's copies."""
    return (
        rentals.groupBy("inventory_id")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .join(tables.read("inventory"), "inventory_id")
        .groupBy("film_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def rentals_per_film(tables: Tables) -> DataFrame:
    """Return ``film_id, num_rentals`` for each film id with at least one rental."""
    return totals_per_film(
        tables, tables.read("rental", "inventory_id"), num_rentals=F.lit(1)
    )


def with_categories(tables: Tables, rentals: DataFrame) -> DataFrame:
    """Return one row per rental and category name, adding ``film_id`` and ``num_links``."""
    return rentals.join(copy_categories(tables), "inventory_id")


def rentals_per_actor_name(tables: Tables, rentals: DataFrame) -> DataFrame:
    """Return ``first_name, last_name, num_rentals``; rentals count once per ``film_actor`` row."""
    has_rental_id = F.col("rental_id").isNotNull().cast("long")
    film_totals = totals_per_film(tables, rentals, num_rentals=has_rental_id).join(
        tables.read("film", "film_id"), "film_id"
    )
    return (
        join_aggregated(tables.read("film_actor"), film_totals, ["film_id"])
        .groupBy("actor_id")
        .agg(F.sum("num_rentals").alias("num_rentals"))
        .join(tables.read("actor"), "actor_id")
        .groupBy("first_name", "last_name")
        .agg(F.sum("num_rentals").alias("num_rentals"))
    )


def revenue_per_category(tables: Tables, payments: DataFrame) -> DataFrame:
    """Return ``category_name, num_payments, revenue``; payments count once per category link."""
    paid_rentals = payments_per_rental(payments).join(
        tables.read("rental", "rental_id", "inventory_id"), "rental_id"
    )
    return (
        totals_per_film(tables, paid_rentals, num_payments="num_payments", paid="paid")
        .join(category_links(tables), "film_id")
        .groupBy("category_name")
        .agg(
            F.sum(weight_by_link_count("num_payments")).alias("num_payments"),
            sum_money(weight_by_link_count("paid")).alias("revenue"),
        )
    )


def rental_durations(rentals: DataFrame, weight: int = 1) -> DataFrame:
    """Project rentals to ``inventory_id, customer_id, seconds, weight`` to reduce shuffle size."""
    seconds = rental_seconds().alias("seconds")
    return rentals.select(
        "inventory_id", "customer_id", seconds, F.lit(weight).alias("weight")
    )


def duration_per_category(
    tables: Tables, durations: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``num_rentals``, ``num_timed`` and total ``seconds`` per category name and ``by``.

    Each row from :func:`rental_durations` counts ``weight`` times per category link of its film.
    """
    row_weight = weight_by_link_count("weight")
    return (
        with_categories(tables, durations)
        .groupBy("category_name", *by)
        .agg(
            F.sum(row_weight).alias("num_rentals"),
            F.sum(F.when(F.col("seconds").isNotNull(), row_weight).otherwise(0)).alias(
                "num_timed"
            ),
            F.sum(F.col("seconds") * row_weight).alias("seconds"),
        )
    )


def time_per_category_and_city(tables: Tables) -> DataFrame:
    """Compute :func:`duration_per_category` over all rentals, by the customer's ``city`` name."""
    rentals = tables.read(
        "rental", "inventory_id", "customer_id", "rental_date", "return_date"
    )
    durations_with_city = rental_durations(rentals).join(
        customer_cities(tables, "customer_id"), "customer_id"
    )
    return duration_per_category(tables, durations_with_city, ["city"])


def weight_by_link_count(measure: str) -> Column:
    """Multiply a film's ``measure`` by its number of links to a category name."""
    return F.col(measure) * F.col("num_links")
