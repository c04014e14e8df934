"""Bucketed layout of the input tables for repeated analysis."""

from pyspark.sql import SparkSession

from reelstats.sources.schemas import SNAPSHOT_TABLES
from reelstats.sources.tables import Source, Tables, open_tables

BUCKETED_BY_RENTAL = ("rental", "payment")


def save_bucketed(
    spark: SparkSession, source: Source, database: str, num_buckets: int
) -> Tables:
    """Copy the snapshot to new tables in a catalog database and return them as a source.

    Rentals and payments are bucketed by ``rental_id``, so the only join between two large tables
    needs no shuffle. Each bucket is read by a single task, so keep the unbucketed layout if
    payments are heavily skewed towards a few rentals.
    """
    tables = open_tables(spark, source)
    for table, df in {table: tables.read(table) for table in SNAPSHOT_TABLES}.items():
        writer = df.write
        if table in BUCKETED_BY_RENTAL:
            repartitioned = df.repartition(
                num_buckets, "rental_id"
            )  # Write one file per bucket.
            writer = repartitioned.write.bucketBy(num_buckets, "rental_id").sortBy(
                "rental_id"
            )
        writer.saveAsTable(f"{database}.{table}", format="parquet")
    return Tables.in_catalog(spark, database)
