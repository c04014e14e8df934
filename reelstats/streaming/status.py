"""Track copy status and customer sessions from rentals that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.clock import truncate_to_day, truncate_to_month, add_days
from reelstats.operators.joins import union_all
from reelstats.sources.scratch import materialize, materialize_and_aggregate
from reelstats.sources.store import Output, StoredTable, id_range_partition_expr
from reelstats.sources.tables import Source, open_tables
from reelstats.streaming.runner import (
    CATCH_UP,
    Pace,
    run_micro_batches,
    open_stream_output,
)

COPY_STATUS = StoredTable(
    "copy_status",
    "inventory_id bigint, num_rentals bigint, last_rental_id bigint, last_customer_id bigint, "
    "last_rental_at timestamp_ntz, is_out boolean",
    partition_by=id_range_partition_expr("inventory_id"),
    fold="""
        SELECT inventory_id, num_rentals, latest.*
        FROM (
            SELECT inventory_id, sum(num_rentals) AS num_rentals,
                max_by(
                    struct(last_rental_id, last_customer_id, last_rental_at, is_out),
                    struct(last_rental_at, last_rental_id)
                ) AS latest
            FROM {rows}
            GROUP BY inventory_id
        )
    """,
)
SESSIONS = StoredTable(
    "sessions",
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "num_rentals bigint",
    partition_by="trunc(date(session_end), 'month')",
)


def stream_copy_status(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Track whether each copy is checked out and who rented it last, as rentals arrive.

    The last rental is the one with the latest checkout, with ties broken by highest id. An older
    rental that arrives late is counted but does not replace it. Each batch appends one row per
    copy in the batch, without reading the stored state.
    """
    store = open_stream_output(spark, output, stream_copy_status)

    def process_batch(statuses: DataFrame) -> None:
        store.append(
            COPY_STATUS, statuses.sparkSession.sql(COPY_STATUS.fold, rows=statuses)
        )

    statuses = (
        open_tables(spark, source)
        .read_stream("rental", pace.max_files_per_batch)
        .where("inventory_id IS NOT NULL AND rental_date IS NOT NULL")
        .selectExpr(
            "inventory_id",
            "1L AS num_rentals",
            "rental_id AS last_rental_id",
            "customer_id AS last_customer_id",
            "rental_date AS last_rental_at",
            "return_date IS NULL AS is_out",
        )
    )
    run_micro_batches(statuses, store, process_batch, pace)
    return store.read(COPY_STATUS)


def stream_customer_sessions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    quiet_days: int = 3,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each customer's rentals as they arrive.

    A session ends after a gap of more than ``quiet_days`` * 24 hours without a checkout. A late
    rental may extend a stored session or merge two, in which case they are replaced.
    """
    if quiet_days < 1:
        raise ValueError("quiet_days must be at least 1")
    store = open_stream_output(
        spark, output, stream_customer_sessions, quiet_days=quiet_days
    )
    lookback_start = add_days(F.min("session_start"), -quiet_days)

    def process_batch(rentals: DataFrame) -> None:
        daily_intervals, stats = materialize_and_aggregate(
            _build_daily_intervals(rentals),
            first_month=truncate_to_month(lookback_start).cast("string"),
        )
        if stats["first_month"] is None:
            return
        months = [
            month
            for month in store.partitions(SESSIONS)
            if month >= stats["first_month"]
        ]
        affected_sessions = materialize(
            store.read(SESSIONS, months)
            .join(
                daily_intervals.groupBy("customer_id").agg(
                    lookback_start.alias("reach")
                ),
                "customer_id",
            )
            .where("session_end >= reach")
            .drop("reach")
        )
        intervals = union_all([affected_sessions, daily_intervals])
        partitions = SESSIONS.partitions_of(intervals)
        join_keys = ["customer_id", "session_start"]
        unchanged = store.read(SESSIONS, partitions).join(
            affected_sessions, join_keys, "left_anti"
        )
        store.replace(
            SESSIONS,
            unchanged.unionByName(_merge_intervals(intervals, quiet_days)),
            partitions,
        )

    rentals = open_tables(spark, source).read_stream("rental", pace.max_files_per_batch)
    run_micro_batches(
        rentals.select("customer_id", "rental_date").dropna(),
        store,
        process_batch,
        pace,
    )
    return store.read(SESSIONS)


def _build_daily_intervals(rentals: DataFrame) -> DataFrame:
    """Pre-aggregate rentals to one interval per customer and day to bound the rows per customer."""
    return (
        rentals.groupBy("customer_id", truncate_to_day("rental_date").alias("day"))
        .agg(
            F.min("rental_date").alias("session_start"),
            F.max("rental_date").alias("session_end"),
            F.count("*").alias("num_rentals"),
        )
        .drop("day")
    )


def _merge_intervals(intervals: DataFrame, quiet_days: int) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most ``quiet_days`` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("session_start") > add_days(prev_max_end, quiet_days)
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("num_rentals").alias("num_rentals"),
        )
        .drop("session")
    )
