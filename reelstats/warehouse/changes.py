"""Maintain a replica of the rental table from its change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans.changes import (
    VERSION_SCHEMA,
    resolve_changes,
    drop_deleted_rentals,
    latest_changelog_versions,
    snapshot_versions,
)
from reelstats.sources.store import (
    Output,
    StoredTable,
    TableStore,
    id_range_partition_expr,
)
from reelstats.sources.tables import Source, open_tables

RENTAL_COPY = StoredTable(
    "rental_copy", VERSION_SCHEMA, partition_by=id_range_partition_expr("rental_id")
)


def merge_rental_changes(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge the change log into a stored replica of the rental table and return the result.

    The first run loads a full snapshot. For each rental, the change with the highest id is
    applied: a delete removes the row, and any other operation upserts the whole row. Changes may
    be duplicated, out of order, or spread over any number of runs. Only id range partitions with
    new changes are rewritten.
    """
    tables = open_tables(spark, source)
    incoming = latest_changelog_versions(tables.read("rental_change"))
    store = TableStore(spark, output)
    if RENTAL_COPY.name not in store.table_names:
        with store.transaction():
            store.replace(RENTAL_COPY, snapshot_versions(tables.read("rental")))

    existing = store.read(RENTAL_COPY, RENTAL_COPY.partitions_of(incoming))
    _, new_versions = resolve_changes(existing, incoming)
    partitions = RENTAL_COPY.partitions_of(new_versions)
    unchanged = store.read(RENTAL_COPY, partitions).join(
        new_versions, "rental_id", "left_anti"
    )
    with store.transaction():
        store.replace(RENTAL_COPY, unchanged.unionByName(new_versions), partitions)
    return drop_deleted_rentals(store.read(RENTAL_COPY))
