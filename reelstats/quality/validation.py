"""Rental validation that quarantines invalid records before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.schemas import get_table_ddl
from reelstats.sources.store import Output, StoredTable, TableStore
from reelstats.sources.tables import Source, open_tables

# Maps each quarantine reason to the SQL predicate that triggers it.
VALIDATION_RULES = {
    "unknown_copy": "known_copy IS NULL",
    "unknown_customer": "known_customer IS NULL",
    "no_rental_date": "rental_date IS NULL",
    "returned_before_rented": "return_date < rental_date",
}

VALID_RENTALS = StoredTable("valid_rentals", get_table_ddl("rental"))
QUARANTINED_RENTALS = StoredTable(
    "quarantined_rentals", f"{get_table_ddl('rental')}, reasons array<string>"
)


def validate_rentals(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Split the rentals into a valid table and a quarantine table with failure reasons.

    Each rental is written once, unchanged, and a rerun overwrites both tables in one transaction.
    Returns ``rental_id, reason`` for each rule violation.
    """
    tables = open_tables(spark, source)
    rentals = tables.read("rental")
    inventory = tables.read("inventory", "inventory_id")
    customers = tables.read("rental_customer", "customer_id")
    reasons = [
        F.when(F.expr(condition), reason)
        for reason, condition in VALIDATION_RULES.items()
    ]
    invalid_rentals = (
        rentals.join(
            inventory.withColumn("known_copy", F.lit(True)), "inventory_id", "left"
        )
        .join(
            customers.withColumn("known_customer", F.lit(True)), "customer_id", "left"
        )
        .where(" OR ".join(VALIDATION_RULES.values()))
        .withColumn("reasons", F.array_compact(F.array(reasons)))
    )
    store = TableStore(spark, output)
    with store.transaction():
        store.replace(QUARANTINED_RENTALS, invalid_rentals)
        quarantined = store.read(QUARANTINED_RENTALS)
        store.replace(
            VALID_RENTALS, rentals.join(quarantined, "rental_id", "left_anti")
        )
    return quarantined.select("rental_id", F.explode("reasons").alias("reason"))
