"""Data-skipping predicates that prune a large table scan to the key ranges of a small batch."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources.store import id_range_partition_expr

# Every scanned row is tested against each interval, so nearby intervals are merged.
MAX_INTERVALS = 16


def key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate covering the batch's non-null values of the integer column ``key``.

    It uses only simple comparisons, which Parquet checks against row group statistics. A
    late-arriving row gets its own interval instead of widening the interval of recent rows.
    """
    key_ranges = sorted(
        batch.where(F.col(key).isNotNull())
        .groupBy(F.expr(id_range_partition_expr(key)).alias("range"))
        .agg(F.min(key), F.max(key))
        .drop("range")
        .collect()
    )
    if not key_ranges:
        return F.lit(False)
    indices_by_gap = sorted(
        range(1, len(key_ranges)), key=lambda i: key_ranges[i - 1][1] - key_ranges[i][0]
    )
    split_points = sorted(indices_by_gap[: MAX_INTERVALS - 1])
    predicates = (
        F.col(key).between(key_ranges[start][0], key_ranges[end - 1][1])
        for start, end in zip([0, *split_points], [*split_points, len(key_ranges)])
    )
    return reduce(operator.or_, predicates)
