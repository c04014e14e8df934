"""The rental fact table."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import (
    truncate_to_month,
    rental_seconds,
    to_hours,
    timestamp_ntz_literal,
)
from reelstats.operators.pruning import key_range_predicate
from reelstats.plans.catalogue import film_copies
from reelstats.plans.customers import customer_cities
from reelstats.plans.rentals import rentals_with_payments
from reelstats.sources.store import NULL_PARTITION, Output, StoredTable, TableStore
from reelstats.sources.tables import Source, Tables, open_tables

RENTAL_FACTS = StoredTable(
    "rental_facts",
    "rental_id bigint, rental_month date, customer_id bigint, film_id bigint, city string, "
    "rental_hours double, num_payments bigint, paid decimal(22,2)",
    partition_by="rental_month",
)


def build_rental_facts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    months: Sequence[str | None] | None = None,
) -> DataFrame:
    """Write one row per rental with its film, city, hours and payments, partitioned by month.

    The joins never drop or duplicate a rental: an unmatched film or city is null. ``months``
    limits the rebuild to the given months, formatted like ``"2024-03"`` or None for undated
    rentals, and leaves the files of other partitions untouched. Returns the full stored table.
    """
    tables = open_tables(spark, source)
    if months is not None:
        tables = _filter_payments_to_rentals(filter_rentals_by_month(tables, months))
    facts = (
        rentals_with_payments(
            tables, "inventory_id", "customer_id", "rental_date", "return_date"
        )
        .withColumn("rental_month", truncate_to_month("rental_date"))
        .withColumn("rental_hours", to_hours(rental_seconds()))
        .join(film_copies(tables), "inventory_id", "left")
        .join(customer_cities(tables, "customer_id"), "customer_id", "left")
    )
    store = TableStore(spark, output)
    with store.transaction():
        overwrite_month_partitions(store, RENTAL_FACTS, facts, months)
    return store.read(RENTAL_FACTS)


def filter_rentals_by_month(tables: Tables, months: Sequence[str | None]) -> Tables:
    """Filter rentals to the given months, using range predicates that push down to the scan."""
    month_predicate = reduce(operator.or_, map(_in_month, months), F.lit(False))
    return tables.narrowed(rental=lambda rentals: rentals.where(month_predicate))


def overwrite_month_partitions(
    store: TableStore,
    table: StoredTable,
    df: DataFrame,
    months: Sequence[str | None] | None,
) -> None:
    """Overwrite the given month partitions with ``df``, or all of them if ``months`` is None."""
    partitions = months and [
        NULL_PARTITION if month is None else str(_parse_month_start(month).date())
        for month in months
    ]
    store.replace(table, df, partitions)


def _filter_payments_to_rentals(tables: Tables) -> Tables:
    """Filter payments to those that match a rental in ``tables``."""
    rentals = tables.read("rental", "rental_id")
    in_key_range = key_range_predicate(rentals, "rental_id")
    return tables.narrowed(
        payment=lambda payments: payments.where(in_key_range).join(
            rentals, "rental_id", "left_semi"
        )
    )


def _in_month(month: str | None) -> Column:
    rental_date = F.col("rental_date")
    if month is None:
        return rental_date.isNull()
    start = _parse_month_start(month)
    end = (start + timedelta(days=31)).replace(day=1)
    return (rental_date >= timestamp_ntz_literal(start)) & (
        rental_date < timestamp_ntz_literal(end)
    )


def _parse_month_start(month: str) -> datetime:
    return datetime.fromisoformat(f"{month}-01")
