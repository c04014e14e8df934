"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.scratch import materialize_and_count

TILE_SIZE = 512
SPREAD_BYTES_PER_TASK = 256 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def merge_totals(totals: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge partial totals with the same columns into one row per key, summing non-key columns."""
    rows = union_all(totals)
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was aggregated by the join ``keys``.

    By default, Spark runs the final aggregation in the join's stage, so adaptive execution can
    neither split a skewed key in ``rows`` nor detect that ``aggregated`` is small enough to
    broadcast. The rebalance hint adds a stage boundary, which enables both.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint the next join on ``rows`` to use a sort-merge join, regardless of input sizes.

    Broadcast tables are collected on the driver. A table of ids compresses well enough to qualify
    for broadcast even with millions of rows, and a loop would collect it on every iteration.
    """
    return rows.hint("merge")


def anti_join_existing(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in the much larger ``existing`` table.

    A direct anti-join must shuffle ``existing``. Filtering it to the batch's keys first lets a
    small batch be broadcast, so that ``existing`` is only scanned.
    """
    keys = list(keys)
    matched_keys = existing.select(keys).join(
        batch.select(keys).distinct(), keys, "left_semi"
    )
    return batch.join(matched_keys, keys, "left_anti")


def with_suffix(rows: DataFrame, suffix: str, keys: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every non-key column name to disambiguate one side of a self-join."""
    return rows.toDF(
        *(name if name in keys else name + suffix for name in rows.columns)
    )


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into small partitions before a fan-out step.

    Adaptive execution sizes partitions by their input, and would give such a step too few tasks.
    """
    return rows.repartition(fanout_partition_count(rows), *keys)


def fanout_partition_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, reduced for small inputs to as few as one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return min(
        max(num_cores, estimated_bytes // SPREAD_BYTES_PER_TASK),
        get_shuffle_partitions(rows),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with salting to handle output skew, which adaptive execution does not balance.

    Skewed keys are salted into tiles of about :data:`TILE_SIZE` rows from each side. Both sides
    are read twice, and should be materialized or cheap to recompute.
    """
    keys = list(keys)
    key_counts = merge_totals(
        [
            left.selectExpr(*keys, "1 AS _left_rows", "0 AS _right_rows"),
            right.selectExpr(*keys, "0 AS _left_rows", "1 AS _right_rows"),
        ],
        keys,
    )
    skewed_keys, num_skewed = materialize_and_count(
        key_counts.where(F.greatest("_left_rows", "_right_rows") > TILE_SIZE)
    )
    if num_skewed:
        left = _add_salt_columns(left, skewed_keys, keys, "_left", "_right")
        right = _add_salt_columns(right, skewed_keys, keys, "_right", "_left")
        keys += ["_left_tile", "_right_tile"]
    num_partitions = max(fanout_partition_count(left), fanout_partition_count(right))
    left = left.repartition(num_partitions, *keys)
    right = right.repartition(num_partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_left_tile", "_right_tile")


def tiled_pairs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each unordered row pair per key, as the keys plus non-key structs ``a <= b``.

    Each key's rows are hashed into tiles of about :data:`TILE_SIZE`. Each tile is paired with
    itself and with later tiles in separate tasks, so no redundant pairs are generated.
    ``rows`` is read twice, and should be materialized or cheap to recompute.
    """
    keys = list(keys)
    payload = F.struct(*rows.drop(*keys).columns)
    skewed_keys, num_skewed = materialize_and_count(
        rows.groupBy(keys).count().where(F.col("count") > TILE_SIZE)
    )
    rows_with_counts = (
        rows.join(skewed_keys, keys, "left")
        if num_skewed
        else rows.withColumn("count", F.lit(1))
    )
    num_tiles = F.greatest(F.ceil(F.col("count") / TILE_SIZE), F.lit(1))
    salted_rows = rows_with_counts.select(
        *keys,
        payload.alias("_member"),
        F.pmod(F.xxhash64(payload), num_tiles).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("_other"),
    ).selectExpr(
        "*", "least(_own, _other) AS _first", "greatest(_own, _other) AS _second"
    )
    tile_pair_keys = [*keys, "_first", "_second"]
    partners_expr = (
        "if(_first = _second, slice(_firsts, _place + 2, size(_firsts)), _seconds)"
    )
    return (
        salted_rows.repartition(fanout_partition_count(rows), *tile_pair_keys)
        .groupBy(tile_pair_keys)
        .agg(
            F.expr("collect_list(_member) FILTER (WHERE _own = _first) AS _firsts"),
            F.expr("collect_list(_member) FILTER (WHERE _own != _first) AS _seconds"),
        )
        .selectExpr("*", "posexplode(_firsts) AS (_place, _one)")
        .selectExpr(*keys, "_one", f"explode({partners_expr}) AS _partner")
        .selectExpr(
            *keys, "least(_one, _partner) AS a", "greatest(_one, _partner) AS b"
        )
    )


def _add_salt_columns(
    rows: DataFrame, key_counts: DataFrame, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Hash each row to one tile on its own side and replicate it across the other side's tiles."""

    def num_tiles(side_prefix: str) -> Column:
        return F.greatest(F.ceil(F.col(f"{side_prefix}_rows") / TILE_SIZE), F.lit(1))

    return (
        rows.join(key_counts, keys, "left")
        .withColumn(f"{side}_tile", F.pmod(F.xxhash64(*rows.columns), num_tiles(side)))
        .withColumn(
            f"{other_side}_tile",
            F.explode(F.sequence(F.lit(0), num_tiles(other_side) - 1)),
        )
        .drop("_left_rows", "_right_rows")
    )
