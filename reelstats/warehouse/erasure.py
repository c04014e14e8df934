"""Anonymized copies of the tables, with former customers' personal data erased."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import add_days
from reelstats.operators.joins import union_all
from reelstats.plans.rentals import latest_rental_date
from reelstats.sources.schemas import get_table_ddl
from reelstats.sources.scratch import materialize
from reelstats.sources.store import Output, StoredTable, TableStore
from reelstats.sources.tables import Source, Tables, open_tables


def erase_former_customers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    retention_days: int = 365
) -> DataFrame:
    """Write copies of the customer, address and rental tables with former customers erased.

    A customer is erased if they are inactive, are not in the change log, and have no rental that
    is open or began within ``retention_days`` of the latest rental date. Their rentals are kept
    with a null ``customer_id``, so revenue and actor metrics do not change. An address is deleted
    when all of its customers are erased. The three copies are overwritten in one transaction.

    Returns an audit log of ``table_name, row_id, action`` for each deleted or updated row. The log
    could be used to reverse part of the erasure, so it is not stored with the copies.
    """
    tables = open_tables(spark, source)
    customers, addresses, rentals = map(
        tables.read, ("rental_customer", "address", "rental")
    )
    erased_customers = materialize(
        customers.where("active = 0")
        .join(
            _get_customers_to_retain(tables, retention_days), "customer_id", "left_anti"
        )
        .select("customer_id", F.lit(True).alias("is_erased"))
    )
    orphaned_addresses = materialize(
        customers.join(erased_customers, "customer_id", "left")
        .groupBy("address_id")
        .agg(F.every(F.col("is_erased").isNotNull()).alias("is_vacated"))
        .where("is_vacated")
        .join(addresses, "address_id", "left_semi")
    )
    flagged_rentals = rentals.join(erased_customers, "customer_id", "left")
    anonymized_tables = {
        "rental_customer": customers.join(erased_customers, "customer_id", "left_anti"),
        "address": addresses.join(orphaned_addresses, "address_id", "left_anti"),
        "rental": flagged_rentals.withColumn(
            "customer_id", F.expr("if(is_erased, NULL, customer_id)")
        ),
    }
    store = TableStore(spark, output)
    with store.transaction():
        for table_name, df in anonymized_tables.items():
            store.replace(StoredTable(table_name, get_table_ddl(table_name)), df)

    audit_specs = [
        ("rental_customer", erased_customers, "customer_id", "removed"),
        ("address", orphaned_addresses, "address_id", "removed"),
        ("rental", flagged_rentals.where("is_erased"), "rental_id", "unlinked"),
    ]
    return union_all(
        df.select(F.lit(table_name), key_col, F.lit(action)).toDF(
            "table_name", "row_id", "action"
        )
        for table_name, df, key_col, action in audit_specs
    )


def _get_customers_to_retain(tables: Tables, retention_days: int) -> DataFrame:
    """Return the ids of customers with an open or recent rental, or a change log entry."""
    is_recent = F.col("rental_date") >= add_days(
        latest_rental_date(tables), -retention_days
    )
    open_or_recent_rentals = tables.read("rental").where(
        F.col("return_date").isNull() | is_recent
    )
    change_log_customers = tables.read("rental_change", "customer_id")
    return (
        open_or_recent_rentals.select("customer_id")
        .union(change_log_customers)
        .distinct()
    )
