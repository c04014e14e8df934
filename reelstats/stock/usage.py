"""Inventory usage metrics: unrented films, copy utilization, peak demand and double bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import elapsed_seconds, to_hours
from reelstats.operators.intervals import covered_time, overlapping_pairs, peak_overlap
from reelstats.plans.catalogue import copies_per_film, film_copies
from reelstats.plans.rentals import latest_rental_date
from reelstats.sources.tables import Source, Tables, open_tables


def films_never_rented(spark: SparkSession, source: Source) -> DataFrame:
    """List films that have copies in inventory but have never been rented."""
    tables = open_tables(spark, source)
    rental_counts = (
        tables.read("rental", "inventory_id").groupBy("inventory_id").count()
    )
    return (
        tables.read("inventory")
        .join(rental_counts, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("num_copies"),
            F.count("count").alias("num_rented_copies"),
        )
        .where("num_rented_copies = 0")
        .join(tables.read("film", "film_id", "title"), "film_id")
        .select("film_id", "title", "num_copies")
    )


def copy_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of the observation period that each copy was rented out.

    The period runs from the first checkout to the last across all copies. Open rentals extend to
    the end of it, and overlapping time counts once. Utilization is null for a zero-length period.
    """
    tables = open_tables(spark, source)
    rentals = _build_rental_intervals(tables)
    period_seconds = rentals.agg(
        elapsed_seconds(F.min("start"), F.max("start"))
    ).scalar()
    clamped_end = F.greatest("start", F.least("end", latest_rental_date(tables)))
    intervals = rentals.where("inventory_id IS NOT NULL").withColumn("end", clamped_end)
    return (
        tables.read("inventory", "inventory_id")
        .join(
            covered_time(intervals, "inventory_id", "rental_id"), "inventory_id", "left"
        )
        .select(
            "inventory_id",
            F.coalesce("num_intervals", F.lit(0)).alias("num_rentals"),
            F.coalesce(to_hours("seconds"), F.lit(0.0)).alias("hours_out"),
        )
        .withColumn("utilization", F.try_divide("hours_out", to_hours(period_seconds)))
    )


def film_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each film's peak concurrent rentals with its number of copies.

    Open rentals are unbounded. Intervals are half-open, so a return does not overlap a checkout
    at the same instant. A film is ``sold_out`` if its peak is at least its number of copies.
    """
    tables = open_tables(spark, source)
    rentals = _build_rental_intervals(tables).where("end IS NULL OR end > start")
    return (
        peak_overlap(
            rentals.join(film_copies(tables), "inventory_id"), "film_id", "rental_id"
        )
        .join(copies_per_film(tables), "film_id")
        .selectExpr(
            "film_id",
            "num_copies",
            "peak AS peak_rentals",
            "peak_at",
            "peak >= num_copies AS sold_out",
        )
    )


def overlapping_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Find double bookings: pairs of completed rentals of the same copy whose intervals overlap.

    Intervals that only share an endpoint do not overlap.
    """
    rentals = _build_rental_intervals(open_tables(spark, source)).where(
        "inventory_id IS NOT NULL AND end > start"
    )
    return overlapping_pairs(rentals, "inventory_id", "rental_id").select(
        F.least("rental_id_a", "rental_id_b").alias("rental_id_a"),
        F.greatest("rental_id_a", "rental_id_b").alias("rental_id_b"),
        "inventory_id",
        to_hours("seconds").alias("overlap_hours"),
    )


def _build_rental_intervals(tables: Tables) -> DataFrame:
    """Return rentals with a non-null rental date as ``rental_id, inventory_id, start, end``."""
    return (
        tables.read("rental", "rental_id", "inventory_id", "rental_date", "return_date")
        .withColumnsRenamed({"rental_date": "start", "return_date": "end"})
        .where("start IS NOT NULL")
    )
