"""Change data capture (CDC) helpers for applying change log batches to versioned rentals.

A version is a rental row with the ``change_id`` that produced it (null for snapshot rows) and an
``is_deleted`` flag. The version with the highest change id is current. Deleted rentals are kept as
tombstones, so a late-arriving older change cannot restore them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_per_group
from reelstats.sources.schemas import SCHEMAS, get_table_ddl
from reelstats.sources.scratch import materialize

VERSION_SCHEMA = f"{get_table_ddl('rental')}, change_id bigint, is_deleted boolean"


def snapshot_versions(rentals: DataFrame) -> DataFrame:
    return rentals.selectExpr("*", "bigint(NULL) AS change_id", "false AS is_deleted")


def latest_changelog_versions(changes: DataFrame) -> DataFrame:
    """Materialize the latest version of each rental in a change log batch."""
    versions = changes.withColumn("is_deleted", F.col("op") == "delete").drop(
        "op", "changed_at"
    )
    return materialize(_get_latest_versions(versions))


def resolve_changes(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the superseded ``existing`` versions and the ``incoming`` versions to apply."""
    current = materialize(
        _get_latest_versions(existing.join(incoming, "rental_id", "left_semi"))
    )
    applied_ids = current.selectExpr("rental_id", "change_id AS applied_id")
    new_versions = materialize(
        incoming.join(applied_ids, "rental_id", "left")
        .where("applied_id IS NULL OR change_id > applied_id")
        .drop("applied_id")
    )
    return current.join(new_versions, "rental_id", "left_semi"), new_versions


def drop_deleted_rentals(versions: DataFrame) -> DataFrame:
    """Drop tombstones from the current ``versions`` and select the rental columns."""
    return versions.where("NOT is_deleted").select(SCHEMAS["rental"].names)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_first = [F.desc_nulls_last("change_id")]
    return top_per_group(versions, ["rental_id"], latest_first, 1).drop("position")
