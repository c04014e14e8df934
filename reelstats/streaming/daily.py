"""Daily aggregates that handle late data. Each batch reads only the affected month partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_day
from reelstats.operators.joins import (
    merge_totals,
    repartition_for_fanout,
    anti_join_existing,
)
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.plans.catalogue import film_copies
from reelstats.plans.customers import customer_cities
from reelstats.sources.scratch import materialize
from reelstats.sources.store import Output, StoredTable
from reelstats.sources.tables import Source, Tables, open_tables
from reelstats.streaming.runner import (
    CATCH_UP,
    Pace,
    run_micro_batches,
    open_stream_output,
)

_MONTH_PARTITION_EXPR = "trunc(rental_day, 'month')"

CUSTOMER_DAYS = StoredTable(
    "customer_days", "rental_day date, customer_id bigint", _MONTH_PARTITION_EXPR
)
CITY_DAYS = StoredTable(
    "city_days",
    "city string, rental_day date, num_rentals bigint, num_customers bigint",
    _MONTH_PARTITION_EXPR,
)
# Partial counts: one row per film and day for each batch that contained matching rentals.
FILM_DAYS = StoredTable(
    "film_days",
    "rental_day date, film_id bigint, num_rentals bigint",
    _MONTH_PARTITION_EXPR,
)
CHARTS = StoredTable(
    "charts",
    "window_start date, chart_position int, film_id bigint, num_rentals bigint",
)


def stream_daily_city_rentals(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally count rentals and distinct customers per city and day, including late data.

    The customers seen on each day are stored, so the distinct counts stay exact.
    """
    tables = open_tables(spark, source)
    cities = customer_cities(tables, "customer_id")
    store = open_stream_output(spark, output, stream_daily_city_rentals)

    def process_batch(rentals: DataFrame) -> None:
        visit_keys = ["customer_id", "rental_day"]
        visits = materialize(
            rentals.groupBy(visit_keys).count().join(cities, "customer_id")
        )
        months = CITY_DAYS.partitions_of(visits)
        new_visits = anti_join_existing(
            visits, store.read(CUSTOMER_DAYS, months), visit_keys
        )
        totals = [
            store.read(CITY_DAYS, months),
            visits.selectExpr(
                "city", "rental_day", "count AS num_rentals", "0 AS num_customers"
            ),
            new_visits.selectExpr(
                "city", "rental_day", "0 AS num_rentals", "1 AS num_customers"
            ),
        ]
        store.replace(CITY_DAYS, merge_totals(totals, ["city", "rental_day"]), months)
        store.append(CUSTOMER_DAYS, new_visits)

    run_micro_batches(
        _read_rental_day_stream(tables, "customer_id", pace), store, process_batch, pace
    )
    return store.read(CITY_DAYS)


def stream_trending_films(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    n: int = 10,
    window_days: int = 7,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the top ``n`` films by rental count over a sliding window of ``window_days`` days.

    The window slides by one day, and ties are broken by film id. Daily counts are stored per
    film, and each batch recomputes the rankings of the windows that contain its rentals.
    """
    tables = open_tables(spark, source)
    copies = film_copies(tables)
    store = open_stream_output(
        spark, output, stream_trending_films, n=n, window_days=window_days
    )
    window_start = _explode_day_offsets(range(1 - window_days, 1)).alias("window_start")
    days_in_windows = _explode_day_offsets(range(1 - window_days, window_days)).alias(
        "rental_day"
    )

    def process_batch(rentals: DataFrame) -> None:
        batch_counts = materialize(
            rentals.join(copies, "inventory_id")
            .groupBy("rental_day", "film_id")
            .agg(F.count("*").alias("num_rentals"))
        )
        store.append(FILM_DAYS, batch_counts)
        days = materialize(batch_counts.select("rental_day").distinct())
        # Small enough to broadcast: at most ``window_days`` rows per calendar day.
        affected_windows = F.broadcast(days.select(window_start))
        daily_counts = store.read(
            FILM_DAYS, FILM_DAYS.partitions_of(days.select(days_in_windows))
        )
        # Repartition by film before exploding to avoid shuffling each row once per window.
        totals = (
            repartition_for_fanout(daily_counts, ["film_id"])
            .select("film_id", "num_rentals", window_start)
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("window_start", "film_id")
            .agg(F.sum("num_rentals").alias("num_rentals"))
        )
        order = ranking_order("num_rentals", "film_id")
        recomputed = top_per_group(totals, ["window_start"], order, n, "chart_position")
        unchanged = store.read(CHARTS).join(
            affected_windows, "window_start", "left_anti"
        )
        store.replace(CHARTS, unchanged.unionByName(recomputed))

    run_micro_batches(
        _read_rental_day_stream(tables, "inventory_id", pace),
        store,
        process_batch,
        pace,
    )
    return store.read(CHARTS)


def _read_rental_day_stream(tables: Tables, column: str, pace: Pace) -> DataFrame:
    """Stream ``column`` and ``rental_day`` from rentals, dropping rows where either is null."""
    rentals = tables.read_stream("rental", pace.max_files_per_batch)
    return rentals.select(
        column, truncate_to_day("rental_date").alias("rental_day")
    ).dropna()


def _explode_day_offsets(offsets: range) -> Column:
    """Explode ``rental_day`` into one date for each day offset in ``offsets``."""
    return F.explode(F.array([F.date_add("rental_day", offset) for offset in offsets]))
