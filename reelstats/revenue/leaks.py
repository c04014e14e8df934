"""Revenue leakage checks: unpaid rentals, duplicate payments and revenue reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.money import MONEY, money_or_zero, sum_money
from reelstats.plans.catalogue import category_links
from reelstats.plans.rentals import (
    payments_per_rental,
    weight_by_link_count,
    rentals_with_payments,
)
from reelstats.sources.tables import Source, open_tables


def unpaid_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """List returned rentals with a net payment of zero or less (never paid, or refunded)."""
    return (
        rentals_with_payments(open_tables(spark, source), "customer_id", "return_date")
        .where("return_date IS NOT NULL")
        .select(
            "rental_id",
            "customer_id",
            "num_payments",
            money_or_zero("paid").alias("net_paid"),
        )
        .where("net_paid <= 0")
    )


def repeated_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find rentals that were charged the same amount more than once, which inflates revenue.

    A ``num_payment_ids`` of 1 indicates duplicate rows for one payment; a higher value means the
    customer was charged again. ``surplus`` is the total amount beyond the first payment.
    """
    payments = open_tables(spark, source).read(
        "payment", "payment_id", "rental_id", "amount"
    )
    return (
        payments.where("rental_id IS NOT NULL AND amount > 0")
        .groupBy("rental_id", "amount")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("payment_id").alias("num_payment_ids"),
        )
        .where("num_rows > 1")
        .withColumn("surplus", (F.col("amount") * (F.col("num_rows") - 1)).cast(MONEY))
    )


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile payments received against reported category revenue.

    Each payment is joined through rental, inventory and film to its categories. Its outcome is
    the first failed lookup or, if all succeed, whether it is counted once or repeatedly.
    ``amount_paid`` sums to total payments and ``amount_reported`` to total category revenue.
    """
    tables = open_tables(spark, source)
    rentals = tables.read("rental", "rental_id", "inventory_id")
    links = (
        category_links(tables)
        .groupBy("film_id")
        .agg(F.sum("num_links").alias("num_links"))
    )
    films = tables.read("film", "film_id").join(links, "film_id", "left")

    totals = payments_per_rental(tables.read("payment", "rental_id", "amount"))
    totals = totals.withColumn("failure", F.lit(None).cast("string"))
    totals = _roll_up_to_parent(
        totals, rentals, "rental_id", "inventory_id", "no_rental"
    )
    totals = _roll_up_to_parent(
        totals, tables.read("inventory"), "inventory_id", "film_id", "no_copy"
    )
    totals = _roll_up_to_parent(totals, films, "film_id", "num_links", "no_film")

    link_outcome = (
        F.when(F.col("num_links") > 1, "counted_repeatedly")
        .when(F.col("num_links") == 1, "counted_once")
        .otherwise("no_category")
    )
    return totals.groupBy(F.coalesce("failure", link_outcome).alias("outcome")).agg(
        F.sum("num_payments").alias("num_payments"),
        money_or_zero(F.sum("paid")).alias("amount_paid"),
        money_or_zero(F.sum(weight_by_link_count("paid"))).alias("amount_reported"),
    )


def _roll_up_to_parent(
    totals: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    group_key: str,
    failure_reason: str,
) -> DataFrame:
    """Left-join totals on ``join_key`` and reaggregate by ``group_key``, flagging orphaned rows."""
    join_failure = F.when(F.isnull("found"), failure_reason)
    return (
        totals.join(parent_df.withColumn("found", F.lit(True)), join_key, "left")
        .groupBy(group_key, F.coalesce("failure", join_failure).alias("failure"))
        .agg(
            F.sum("num_payments").alias("num_payments"), sum_money("paid").alias("paid")
        )
    )
