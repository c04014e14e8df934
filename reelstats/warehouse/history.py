"""The rental history table (SCD Type 2): every version of a rental, with its validity interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.joins import anti_join_existing
from reelstats.operators.running import (
    preceding_max,
    running_count,
    with_running_aggregates,
)
from reelstats.plans.changes import snapshot_versions
from reelstats.sources.scratch import materialize
from reelstats.sources.store import (
    Output,
    StoredTable,
    TableStore,
    id_range_partition_expr,
)
from reelstats.sources.tables import Source, open_tables

RENTAL_HISTORY = StoredTable(
    "rental_history",
    "rental_id bigint, version_number bigint, change_id bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_deleted boolean, inventory_id bigint, customer_id bigint, "
    "rental_date timestamp_ntz, return_date timestamp_ntz",
    partition_by=id_range_partition_expr("rental_id"),
)

_TRACKED_COLUMNS = ("inventory_id", "customer_id", "rental_date", "return_date")


def build_rental_history(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Store every version of each rental to support point-in-time reports.

    A rental's first version is its row in the rental table, followed by its changes in
    ``change_id`` order. A version is valid from the latest timestamp among its change and the
    preceding ones until the next version starts; a null bound is open-ended. The first run
    snapshots the rental table. Later runs incrementally merge in changes that are not yet stored,
    and rewrite only the affected id-range partitions.
    """
    tables = open_tables(spark, source)
    incoming = _changes_to_versions(tables.read("rental_change"))
    store = TableStore(spark, output)
    if RENTAL_HISTORY.name not in store.table_names:
        initial_versions = snapshot_versions(tables.read("rental")).selectExpr(
            "*", "1 AS version_number", "NULL AS valid_from", "NULL AS valid_to"
        )
        with store.transaction():
            store.replace(RENTAL_HISTORY, initial_versions)

    existing = store.read(RENTAL_HISTORY, RENTAL_HISTORY.partitions_of(incoming))
    new_versions = materialize(
        anti_join_existing(incoming, existing, ["change_id"]).distinct()
    )
    if affected_partitions := RENTAL_HISTORY.partitions_of(new_versions):
        stored = store.read(RENTAL_HISTORY, affected_partitions)
        changed_ids = materialize(new_versions.select("rental_id").distinct())
        old_versions = stored.join(changed_ids, "rental_id", "left_semi").select(
            new_versions.columns
        )
        unchanged = stored.join(changed_ids, "rental_id", "left_anti")
        merged = unchanged.unionByName(
            _build_validity_intervals(old_versions.union(new_versions))
        )
        with store.transaction():
            store.replace(RENTAL_HISTORY, merged, affected_partitions)
    return store.read(RENTAL_HISTORY)


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    is_deleted = F.col("op") == "delete"
    return changes.select(
        "rental_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in _TRACKED_COLUMNS),
    )


def _build_validity_intervals(versions: DataFrame) -> DataFrame:
    """Number each rental's versions and set ``valid_to`` to the next version's ``valid_from``.

    A stored version's ``valid_from`` is already a running maximum, which a late-arriving change
    can only increase.
    """
    numbered = materialize(
        with_running_aggregates(
            versions,
            ["rental_id"],
            [F.asc_nulls_first("change_id")],
            version_number=running_count(),
            latest_before=preceding_max("valid_from"),
        )
        .withColumn("valid_from", F.greatest("valid_from", "latest_before"))
        .drop("latest_before")
    )
    interval_ends = numbered.selectExpr(
        "rental_id", "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return numbered.join(interval_ends, ["rental_id", "version_number"], "left")
