"""Approximate distinct customer counts from mergeable HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_month
from reelstats.operators.joins import salted_join
from reelstats.plans.catalogue import actor_film_pairs
from reelstats.plans.rentals import with_categories
from reelstats.sources.scratch import materialize
from reelstats.sources.store import Output, StoredTable, TableStore
from reelstats.sources.tables import Source, open_tables
from reelstats.warehouse.facts import (
    filter_rentals_by_month,
    overwrite_month_partitions,
)

# A sketch has 2 ** 14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_BITS = 14

MONTHLY_AUDIENCES = StoredTable(
    "monthly_audiences",
    "category_name string, rental_month date, num_rentals bigint, customers binary",
    partition_by="rental_month",
)


def approx_category_audience(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate distinct customers for each category, per month and overall (null month).

    One sketch is stored per category name and month, and all results come from the stored
    sketches. Pass ``months``, such as ``["2024-03"]``, to overwrite only those partitions.
    """
    tables = open_tables(spark, source)
    if months is not None:
        tables = filter_rentals_by_month(tables, months)
    rentals = tables.read(
        "rental", "inventory_id", "customer_id", "rental_date"
    ).dropna()
    sketches = (
        with_categories(
            tables, rentals.withColumn("rental_month", truncate_to_month("rental_date"))
        )
        .groupBy("category_name", "rental_month")
        .agg(*_build_sketch_aggs())
    )
    store = TableStore(spark, output)
    with store.transaction():
        overwrite_month_partitions(store, MONTHLY_AUDIENCES, sketches, months)
    group_keys = ["category_name", "rental_month"]
    grouped = store.read(MONTHLY_AUDIENCES).groupingSets(
        [group_keys, group_keys[:1]], *group_keys
    )
    return grouped.agg(*_merge_sketch_aggs())


def approx_actor_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many distinct customers rented any of each actor's films.

    Builds one sketch per film and merges the sketches per actor, which avoids the fan-out of
    joining rentals to casts.
    """
    tables = open_tables(spark, source)
    film_sketches = materialize(
        tables.read("rental", "inventory_id", "customer_id")
        .dropna()
        .join(tables.read("inventory"), "inventory_id")
        .groupBy("film_id")
        .agg(*_build_sketch_aggs())
    )
    actor_sketches = salted_join(
        materialize(actor_film_pairs(tables)), film_sketches, ["film_id"]
    )
    return actor_sketches.groupBy("actor_id").agg(*_merge_sketch_aggs())


def _build_sketch_aggs() -> list[Column]:
    customer_sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return [F.count("*").alias("num_rentals"), customer_sketch.alias("customers")]


def _merge_sketch_aggs() -> list[Column]:
    approx_customers = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return [
        F.sum("num_rentals").alias("num_rentals"),
        approx_customers.alias("approx_customers"),
    ]
