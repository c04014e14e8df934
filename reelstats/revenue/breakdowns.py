"""Revenue by film, category, city and month. Payment rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_month
from reelstats.functions.money import MONEY, money_or_zero, sum_money
from reelstats.operators.joins import join_aggregated
from reelstats.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from reelstats.plans.catalogue import category_links
from reelstats.plans.customers import customer_cities
from reelstats.plans.rentals import (
    payments_per_rental,
    weight_by_link_count,
    totals_per_film,
    with_categories,
)
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables

# Aggregation levels of a cube over (category_name, city), indexed by Spark's grouping id.
GRAINS = ["category_city", "category", "city", "all"]


def film_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all films by revenue and compute their cumulative share of total revenue.

    Ties are broken by film id. The share is null if total revenue is zero.
    """
    tables = open_tables(spark, source)
    paid_rentals = payments_per_rental(
        tables.read("payment", "rental_id", "amount")
    ).join(tables.read("rental", "rental_id", "inventory_id"), "rental_id")
    films = materialize(
        tables.read("film", "film_id")
        .join(totals_per_film(tables, paid_rentals, paid="paid"), "film_id", "left")
        .select("film_id", money_or_zero("paid").alias("revenue"))
    )
    total_revenue = films.agg(F.sum("revenue").cast("double")).scalar()
    ranked_films = with_running_aggregates(
        films,
        by=[],
        order=[F.desc("revenue"), "film_id"],
        revenue_position=running_count(),
        running_revenue=running_sum("revenue"),
    )
    return ranked_films.withColumns(
        {
            "running_revenue": F.col("running_revenue").cast(MONEY),
            "running_share": F.try_divide(
                F.col("running_revenue").cast("double"), total_revenue
            ),
        }
    )


def revenue_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by category and customer city, with subtotals for each and a grand total.

    ``grain`` identifies each row's grouping columns. When grouped by category, a payment is
    counted once per category link. The city and grand totals count it only once, so they reflect
    the amount actually received.
    """
    tables = open_tables(spark, source)
    # Flag one category per film so a single pass yields both link-weighted and deduplicated totals.
    is_first = (
        F.row_number().over(Window.partitionBy("film_id").orderBy("category_name")) == 1
    )
    links = category_links(tables).withColumn("credited", is_first)
    base_totals = (
        payments_per_rental(tables.read("payment", "rental_id", "amount"))
        .join(
            tables.read("rental", "rental_id", "inventory_id", "customer_id"),
            "rental_id",
        )
        .join(customer_cities(tables, "customer_id"), "customer_id")
        .join(
            join_aggregated(tables.read("inventory"), links, ["film_id"]),
            "inventory_id",
        )
        .groupBy("category_name", "city", "num_links", "credited")
        .agg(
            F.sum("num_payments").alias("num_payments"), sum_money("paid").alias("paid")
        )
    )

    def sum_for_grain(measure: str) -> Column:
        deduplicated = F.sum(F.when(F.col("credited"), F.col(measure)))
        return F.when(F.grouping("category_name") == 1, deduplicated).otherwise(
            F.sum(weight_by_link_count(measure))
        )

    return (
        base_totals.cube("category_name", "city")
        .agg(
            F.lit(GRAINS)[F.grouping_id().cast("int")].alias("grain"),
            sum_for_grain("num_payments").alias("num_payments"),
            sum_for_grain("paid").cast(MONEY).alias("revenue"),
        )
        .select("grain", "category_name", "city", "num_payments", "revenue")
    )


def monthly_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month change and a running total.

    Months are based on the payment date. The change is null unless the category had payments in
    the previous calendar month.
    """
    tables = open_tables(spark, source)
    payments = (
        tables.read("payment", "rental_id", "amount", "payment_date")
        .where("amount IS NOT NULL AND payment_date IS NOT NULL")
        .select(
            "rental_id",
            "amount",
            truncate_to_month("payment_date").alias("payment_month"),
        )
        .join(tables.read("rental", "rental_id", "inventory_id"), "rental_id")
    )
    window = Window.partitionBy("category_name").orderBy("payment_month")
    is_consecutive_month = F.lag("payment_month").over(window) == F.add_months(
        "payment_month", -1
    )
    change = F.col("revenue") - F.lag("revenue").over(window)
    return (
        with_categories(tables, payments)
        .groupBy("category_name", "payment_month")
        .agg(sum_money(weight_by_link_count("amount")).alias("revenue"))
        .withColumn("revenue_change", F.when(is_consecutive_month, change).cast(MONEY))
        .withColumn("running_revenue", F.sum("revenue").over(window).cast(MONEY))
    )
