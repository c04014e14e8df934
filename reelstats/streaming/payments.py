"""Ingest and match payments, which may be duplicated, arrive late, or precede their rental."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import SECONDS_PER_HOUR, elapsed_seconds
from reelstats.operators.joins import union_all, anti_join_existing
from reelstats.sources.schemas import get_table_ddl
from reelstats.sources.scratch import materialize
from reelstats.sources.store import Output, StoredTable, id_range_partition_expr
from reelstats.sources.tables import Source, open_tables
from reelstats.streaming.runner import (
    CATCH_UP,
    Pace,
    run_micro_batches,
    open_stream_output,
)

# Order matters: the first null column determines a payment's quarantine reason.
REQUIRED_COLUMNS = ("rental_id", "amount", "payment_date")

_PAYMENT_WITH_STATUS_SCHEMA = f"{get_table_ddl('payment')}, status string"
ACCEPTED_PAYMENTS = StoredTable(
    "accepted_payments",
    _PAYMENT_WITH_STATUS_SCHEMA,
    id_range_partition_expr("payment_id"),
)
QUARANTINED_PAYMENTS = StoredTable(
    "quarantined_payments",
    _PAYMENT_WITH_STATUS_SCHEMA,
    id_range_partition_expr("payment_id"),
)

_RENTAL_ID_PARTITION_EXPR = id_range_partition_expr("rental_id")
CHECKOUTS = StoredTable(
    "checkouts",
    "rental_id bigint, rental_date timestamp_ntz",
    _RENTAL_ID_PARTITION_EXPR,
)
PENDING_PAYMENTS = StoredTable(
    "waiting_payments", get_table_ddl("payment"), _RENTAL_ID_PARTITION_EXPR
)
UNMATCHED_RENTALS = StoredTable(
    "unmatched_rentals", "rental_id bigint", _RENTAL_ID_PARTITION_EXPR
)
MATCHED_PAYMENTS = StoredTable(
    "matched_payments",
    "rental_id bigint, payment_id bigint, amount decimal(12,2), delay_seconds double",
    _RENTAL_ID_PARTITION_EXPR,
)


def stream_payment_ingest(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Ingest each payment exactly once, quarantining those with a null required column.

    Deduplication has no time limit. Returns both accepted and quarantined payments, with their
    ``status``.
    """
    store = open_stream_output(spark, output, stream_payment_ingest)
    quarantine_reasons = [
        F.when(F.isnull(column), f"no_{column}") for column in REQUIRED_COLUMNS
    ]
    status = F.coalesce(*quarantine_reasons, F.lit("accepted"))

    def read_ingested_payments(partitions: list[str] | None = None) -> DataFrame:
        tables = (ACCEPTED_PAYMENTS, QUARANTINED_PAYMENTS)
        return union_all(store.read(table, partitions) for table in tables)

    def process_batch(payments: DataFrame) -> None:
        existing = read_ingested_payments(ACCEPTED_PAYMENTS.partitions_of(payments))
        new_payments = materialize(
            anti_join_existing(payments, existing, ["payment_id"])
            .distinct()
            .withColumn("status", status)
        )
        store.append(ACCEPTED_PAYMENTS, new_payments.where("status = 'accepted'"))
        store.append(QUARANTINED_PAYMENTS, new_payments.where("status != 'accepted'"))

    payments = open_tables(spark, source).read_stream(
        "payment", pace.max_files_per_batch
    )
    run_micro_batches(payments, store, process_batch, pace)
    return read_ingested_payments()


def stream_rental_payment_match(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    within_hours: int = 24,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Join streaming rentals to payments made up to ``within_hours`` hours after checkout.

    Payments are buffered until their rental arrives. A rental is listed as unmatched, with null
    payment columns, until a matching payment arrives. Payments are deduplicated.
    """
    tables = open_tables(spark, source)
    store = open_stream_output(
        spark, output, stream_rental_payment_match, within_hours=within_hours
    )

    def process_batch(batch: DataFrame) -> None:
        partitions = CHECKOUTS.partitions_of(batch)
        rentals = batch.where("rental_date IS NOT NULL")
        store.append(CHECKOUTS, rentals)

        payments = materialize(
            batch.where("payment_date IS NOT NULL")
            .drop("rental_date")
            .unionByName(store.read(PENDING_PAYMENTS, partitions))
            .distinct()
        )
        joined = materialize(
            payments.join(store.read(CHECKOUTS, partitions), "rental_id").withColumn(
                "delay_seconds", elapsed_seconds("rental_date", "payment_date")
            )
        )
        store.replace(
            PENDING_PAYMENTS,
            payments.join(joined, "payment_id", "left_anti"),
            partitions,
        )

        matches = joined.where(
            F.col("delay_seconds").between(0, within_hours * SECONDS_PER_HOUR)
        )
        existing = store.read(MATCHED_PAYMENTS, partitions)
        store.append(
            MATCHED_PAYMENTS, anti_join_existing(matches, existing, ["payment_id"])
        )
        unmatched = store.read(UNMATCHED_RENTALS, partitions).unionByName(
            rentals.select("rental_id")
        )
        matched_ids = matches.select("rental_id").distinct()
        store.replace(
            UNMATCHED_RENTALS,
            unmatched.join(matched_ids, "rental_id", "left_anti"),
            partitions,
        )

    rentals = tables.read_stream("rental", pace.max_files_per_batch)
    payments = tables.read_stream("payment", pace.max_files_per_batch)
    events = payments.where("rental_id IS NOT NULL").unionByName(
        rentals.select("rental_id", "rental_date"), allowMissingColumns=True
    )
    run_micro_batches(events, store, process_batch, pace)
    unmatched = store.read(UNMATCHED_RENTALS)
    return store.read(MATCHED_PAYMENTS).unionByName(unmatched, allowMissingColumns=True)
