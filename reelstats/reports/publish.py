"""Publish the standard reports to a table store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelstats.operators.joins import union_all
from reelstats.reports import standard
from reelstats.sources.store import Output, StoredTable, TableStore
from reelstats.sources.tables import Source, open_tables

STANDARD_REPORTS = (
    standard.films_per_category,
    standard.top_actors_by_rentals,
    standard.top_revenue_category,
    standard.films_not_in_inventory,
    standard.top_actors_in_category,
    standard.customer_activity_by_city,
    standard.top_category_by_rental_hours,
)


def publish_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write all seven standard reports, each to its own directory, in one atomic commit.

    All inputs are validated before anything is written, and readers see the previous version until
    the last report is complete. Returns ``report, num_rows, total`` for each stored report, where
    ``total`` is the sum of the report's last column if it is numeric.
    """
    tables = open_tables(spark, source)
    reports = {report.__name__: report(spark, tables) for report in STANDARD_REPORTS}
    store = TableStore(spark, output)
    with store.transaction():
        for name, df in reports.items():
            store.replace(StoredTable.like(name, df), df)
    return union_all(_summarize_report(name, store.read(name)) for name in reports)


def _summarize_report(name: str, df: DataFrame) -> DataFrame:
    last_field = df.schema[-1]
    total = (
        F.sum(last_field.name)
        if isinstance(last_field.dataType, NumericType)
        else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("num_rows"),
        total.cast("double").alias("total"),
    )
