"""Customer payment statements and RFM (recency, frequency, monetary) scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import epoch_micros
from reelstats.functions.money import money_or_zero
from reelstats.operators.percentiles import exact_percentiles
from reelstats.operators.running import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from reelstats.plans.rentals import rentals_with_payments
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables

QUINTILES = (20, 40, 60, 80)


def customer_statements(spark: SparkSession, source: Source) -> DataFrame:
    """List every customer's dated payments in time order with a running total.

    Identical payment rows are deduplicated. Even a skewed key such as the walk-in account is
    processed across multiple tasks.
    """
    tables = open_tables(spark, source)
    payments = (
        tables.read("payment")
        .where("payment_date IS NOT NULL")
        .distinct()
        .join(tables.read("rental", "rental_id", "customer_id"), "rental_id")
        .where("customer_id IS NOT NULL")
        .drop("rental_id")
    )
    statement_lines = with_running_aggregates(
        payments,
        by=["customer_id"],
        order=["payment_date", "payment_id"],
        line_number=running_count(),
        running_total=running_sum("amount"),
    )
    running_total = money_or_zero("running_total").alias("running_total")
    return statement_lines.select(
        "payment_id",
        "customer_id",
        "line_number",
        "payment_date",
        "amount",
        running_total,
    )


def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each renting customer from 1 to 5 on recency, frequency and spending.

    A score is 1 plus the number of quintile boundaries that the value exceeds, so ties get the
    same score. Rentals with a null rental date are excluded. Comparing against the four exact
    boundaries avoids a global sort of the customers.
    """
    tables = open_tables(spark, source)
    customers = materialize(
        rentals_with_payments(tables, "customer_id", "rental_date")
        .where("rental_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("rental_date").alias("last_rental_at"),
            F.count("*").alias("num_rentals"),
            money_or_zero(F.sum("paid")).alias("spent"),
        )
        .join(tables.read("rental_customer", "customer_id"), "customer_id")
    )
    metrics = {
        "recency_score": epoch_micros("last_rental_at"),
        "frequency_score": F.col("num_rentals"),
        "spending_score": (F.col("spent") * 100).cast("long"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    boundaries = {
        row.score: [row[f"p{percent}"] for percent in QUINTILES]
        for row in exact_percentiles(unpivoted, ["score"], "value", QUINTILES).collect()
    }

    def quintile_score(name: str) -> Column:
        exceeded = [
            (metrics[name] > boundary).cast("int")
            for boundary in boundaries.get(name, [])
        ]
        return sum(exceeded, F.lit(1))

    return customers.withColumns({name: quintile_score(name) for name in metrics})
