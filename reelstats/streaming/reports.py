"""Incremental versions of the standard reports. Each batch is merged into the stored totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.clock import to_hours
from reelstats.functions.text import full_name
from reelstats.operators.joins import merge_totals, join_null_safe
from reelstats.operators.pruning import key_range_predicate
from reelstats.operators.ranking import ranking_order
from reelstats.plans.changes import (
    VERSION_SCHEMA,
    resolve_changes,
    drop_deleted_rentals,
    latest_changelog_versions,
    snapshot_versions,
)
from reelstats.plans.customers import CITY_PATTERNS, customer_conditions
from reelstats.plans.rentals import (
    rental_durations,
    rentals_per_actor_name,
    revenue_per_category,
    duration_per_category,
)
from reelstats.reports.standard import get_top_actor_names
from reelstats.sources.scratch import materialize
from reelstats.sources.store import Output, StoredTable, id_range_partition_expr
from reelstats.sources.tables import Source, Tables, open_tables
from reelstats.streaming.runner import (
    CATCH_UP,
    Pace,
    run_micro_batches,
    open_stream_output,
)

CATEGORY_REVENUE = StoredTable(
    "category_revenue",
    "category_name string, num_payments bigint, revenue decimal(22,2), revenue_position bigint",
)
NUM_NAME_PARTITIONS = 16
NAME_TOTALS = StoredTable(
    "name_totals",
    "first_name string, last_name string, num_rentals bigint",
    partition_by=f"pmod(hash(first_name, last_name), {NUM_NAME_PARTITIONS})",
    fold="SELECT first_name, last_name, sum(num_rentals) AS num_rentals FROM {rows} GROUP BY ALL",
)
LEADING_NAMES = StoredTable("leading_names", NAME_TOTALS.columns)
TOP_ACTORS = StoredTable("top_actors", "actor_name string, num_rentals bigint")
APPLIED_CHANGES = StoredTable(
    "applied_changes", VERSION_SCHEMA, id_range_partition_expr("rental_id")
)
CITY_GROUP_TIME = StoredTable(
    "city_group_time",
    "condition string, category_name string, num_rentals bigint, num_timed bigint, "
    "seconds decimal(32,6)",
)


def stream_category_revenue(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally rank categories by revenue as payments arrive.

    Position 1 matches the standard revenue report over the payments processed so far.
    """
    tables = open_tables(spark, source)
    store = open_stream_output(spark, output, stream_category_revenue)
    # An unpartitioned window is safe here: there is only one row per category name.
    position = F.row_number().over(
        Window.orderBy(ranking_order("revenue", "category_name"))
    )

    def process_batch(payments: DataFrame) -> None:
        stored = store.read(CATEGORY_REVENUE).drop("revenue_position")
        pruned_tables = _filter_to_batch_key_ranges(
            tables, payments, "rental_id", "rental"
        )
        totals = merge_totals(
            [stored, revenue_per_category(pruned_tables, payments)], ["category_name"]
        )
        store.replace(CATEGORY_REVENUE, totals.withColumn("revenue_position", position))

    payments = tables.read_stream("payment", pace.max_files_per_batch)
    run_micro_batches(
        payments.select("rental_id", "amount"), store, process_batch, pace
    )
    return store.read(CATEGORY_REVENUE)


def stream_top_actors(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    n: int = 10,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the top ``n`` actor names by rental count as rentals arrive.

    Counts are stored for all names, so any name can enter the top ``n`` later. Counts only
    increase, so each batch appends its counts and ranks only the updated names against the
    current top ``n``.
    """
    tables = open_tables(spark, source)
    store = open_stream_output(
        spark, output, stream_top_actors, n=n, partitions=NUM_NAME_PARTITIONS
    )
    name_keys = ["first_name", "last_name"]

    def process_batch(rentals: DataFrame) -> None:
        pruned_tables = _filter_to_batch_key_ranges(
            tables, rentals, "inventory_id", "inventory"
        )
        copies = rentals.select("inventory_id").distinct()
        copies = pruned_tables.read("inventory").join(copies, "inventory_id")
        pruned_tables = _filter_to_batch_key_ranges(
            pruned_tables, copies, "film_id", "film", "film_actor"
        )
        batch_counts = materialize(rentals_per_actor_name(pruned_tables, rentals))
        store.append(NAME_TOTALS, batch_counts)
        stored = store.read(NAME_TOTALS, NAME_TOTALS.partitions_of(batch_counts))
        updated = join_null_safe(
            stored, batch_counts.select(name_keys), name_keys, "left_semi"
        )
        candidates = updated.union(store.read(LEADING_NAMES)).groupBy(name_keys)
        totals = candidates.agg(F.max("num_rentals").alias("num_rentals"))
        store.replace(
            LEADING_NAMES, totals.orderBy(F.desc("num_rentals"), full_name()).limit(n)
        )
        store.replace(TOP_ACTORS, get_top_actor_names(store.read(LEADING_NAMES), n))

    rentals = tables.read_stream("rental", pace.max_files_per_batch)
    run_micro_batches(
        rentals.select("rental_id", "inventory_id"), store, process_batch, pace
    )
    return store.read(TOP_ACTORS).orderBy(ranking_order("num_rentals", "actor_name"))


def stream_rental_hours_from_changes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    patterns: Sequence[str] = CITY_PATTERNS,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain rental hours per city group and category from the rental change log.

    Totals are initialized from the rental table. Each batch retracts the superseded rental
    versions and adds the new ones. Seconds are exact decimals to avoid floating-point drift.
    Only the changes and totals are stored, so the other input tables must not change while the
    same output is in use.
    """
    tables = open_tables(spark, source)
    changes = tables.read_stream("rental_change", pace.max_files_per_batch)
    store = open_stream_output(
        spark, output, stream_rental_hours_from_changes, patterns=patterns
    )

    def update_totals(durations: DataFrame) -> None:
        labelled = durations.join(customer_conditions(tables, patterns), "customer_id")
        deltas = duration_per_category(tables, labelled, ["condition"])
        totals = merge_totals(
            [store.read(CITY_GROUP_TIME), deltas], ["condition", "category_name"]
        )
        store.replace(CITY_GROUP_TIME, totals.where("num_rentals > 0"))

    def process_batch(batch: DataFrame) -> None:
        incoming = latest_changelog_versions(batch)
        applied = store.read(APPLIED_CHANGES, APPLIED_CHANGES.partitions_of(incoming))
        snapshot = _filter_to_batch_key_ranges(
            tables, incoming, "rental_id", "rental"
        ).read("rental")
        existing = snapshot_versions(snapshot).unionByName(applied)
        superseded, new_versions = resolve_changes(existing, incoming)
        store.append(APPLIED_CHANGES, new_versions)
        retractions = rental_durations(drop_deleted_rentals(superseded), weight=-1)
        update_totals(
            retractions.unionByName(
                rental_durations(drop_deleted_rentals(new_versions))
            )
        )

    if CITY_GROUP_TIME.name not in store.table_names:
        with store.transaction():
            update_totals(rental_durations(tables.read("rental")))
    run_micro_batches(changes, store, process_batch, pace)
    hours = F.when(F.col("num_timed") > 0, to_hours("seconds")).alias(
        "total_rental_hours"
    )
    return store.read(CITY_GROUP_TIME).select(
        "condition", "category_name", "num_rentals", hours
    )


def _filter_to_batch_key_ranges(
    tables: Tables, batch: DataFrame, key: str, *table_names: str
) -> Tables:
    """Return ``tables`` with the named tables filtered to the batch's ``key`` ranges."""
    predicate = key_range_predicate(batch, key)
    return tables.narrowed(**dict.fromkeys(table_names, lambda df: df.where(predicate)))
