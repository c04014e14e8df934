"""Customer activity, retention and dormancy metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_day, truncate_to_month, add_days
from reelstats.operators.days import fill_missing_days, cumulative_daily_sum
from reelstats.plans.customers import customer_cities
from reelstats.plans.rentals import latest_rental_date
from reelstats.sources.tables import Source, open_tables


def dormant_customers_by_city(
    spark: SparkSession, source: Source, *, recent_days: int = 90
) -> DataFrame:
    """Check the active flag against behaviour in each city.

    Counts active customers without a recent rental, and inactive ones with one. Recent means at
    most ``recent_days`` before the latest rental date in the table.
    """
    tables = open_tables(spark, source)
    recent_renters = (
        tables.read("rental", "customer_id", "rental_date")
        .where(
            F.col("rental_date") >= add_days(latest_rental_date(tables), -recent_days)
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("num_recent"))
    )
    return (
        customer_cities(tables, "customer_id", "active")
        .join(recent_renters, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("num_customers"),
            F.expr("count_if(active = 1 AND num_recent IS NULL) AS num_active_dormant"),
            F.expr("count_if(active = 0 AND num_recent > 0) AS num_inactive_renting"),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention by cohort.

    A cohort is the set of customers whose first rental falls in the same calendar month.
    """
    rentals = (
        open_tables(spark, source).read("rental", "customer_id", "rental_date").dropna()
    )
    # In both windows, each partition has only one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    return (
        rentals.select("customer_id", truncate_to_month("rental_date").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", F.expr(months_since).alias("months_since"))
        .agg(F.count("*").alias("num_customers"))
        .withColumn(
            "retention", F.col("num_customers") / F.first("num_customers").over(window)
        )
    )


def rolling_renting_customers(
    spark: SparkSession, source: Source, *, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact daily counts of distinct customers who rented in the last ``span`` days.

    Each rental day opens an interval that ends after ``span`` days or on the customer's next
    rental day, whichever comes first. Each count is a running total of interval starts minus ends,
    so the cost does not depend on the length of the spans.
    """
    rentals = (
        open_tables(spark, source).read("rental", "customer_id", "rental_date").dropna()
    )
    # Each window partition has only one row per day.
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    end_days = [F.least("next_day", F.date_add("day", span)) for span in spans]
    num_starts = F.count_if(F.col("event") == 0)
    daily_deltas = (
        rentals.select("customer_id", truncate_to_day("rental_date").alias("day"))
        .distinct()
        .withColumn("next_day", next_day)
        .select(F.posexplode(F.array("day", *end_days)).alias("event", "calendar_day"))
        .groupBy("calendar_day")
        .agg(
            num_starts.alias("num_arrivals"),
            *(
                (num_starts - F.count_if(F.col("event") == event)).alias(
                    f"change_{span}"
                )
                for event, span in enumerate(spans, start=1)
            ),
        )
    )
    counts = [
        cumulative_daily_sum(f"change_{span}", "calendar_day").alias(
            f"customers_{span}d"
        )
        for span in spans
    ]
    series = fill_missing_days(
        daily_deltas, "calendar_day", ends_with=F.col("num_arrivals") > 0
    )
    return series.select("calendar_day", *counts)
