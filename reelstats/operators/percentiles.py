"""Exact percentiles by histogram-based selection, sorting only the values near each percentile."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import join_null_safe
from reelstats.operators.running import running_sum, with_running_aggregates
from reelstats.sources.scratch import materialize


def exact_percentiles(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    bucket_bits: int = 30,
) -> DataFrame:
    """Compute ``num_values``, the exact ``total`` and each percentile ``p<percent>`` per group.

    A percentile is the value at position ceil(percent * n / 100) in ascending order; ``value_col``
    must be a non-null integer column. The first pass builds a histogram with a bucket width of
    ``2 ** bucket_bits`` and finds the bucket containing each position. The second computes
    cumulative counts over the distinct values in those buckets only. The number of buckets depends
    on the value range, not the row count: about 30,000 per year for values in microseconds.
    """
    bucketed = rows.select(
        *by, value_col, F.shiftright(value_col, bucket_bits).alias("bucket")
    )
    target_buckets = materialize(
        _find_percentile_buckets(bucketed, by, value_col, percents)
    )
    target_columns = [*by, "num_values", "total", "percent", "position_in_bucket"]
    # A filter on the few target buckets can be pushed down to the scan, past any joins in ``rows``.
    candidates = bucketed.where(
        F.array_contains(
            target_buckets.agg(F.collect_set("bucket")).scalar(), F.col("bucket")
        )
    )
    counts = (
        join_null_safe(candidates, target_buckets, [*by, "bucket"])
        .groupBy(*target_columns, value_col)
        .count()
    )
    percentile_exprs = [
        F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
        for p in percents
    ]
    return (
        with_running_aggregates(
            counts, [*by, "percent"], [value_col], reached=running_sum("count")
        )
        .where("reached >= position_in_bucket")
        .groupBy(*by, "num_values", "total")
        .agg(*percentile_exprs)
    )


def _find_percentile_buckets(
    bucketed: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Find the bucket containing each group's percentiles, and their positions within it."""
    if (
        not percents
        or len(set(percents)) < len(percents)
        or not set(percents) <= {*range(1, 101)}
    ):
        raise ValueError("percents must be different whole numbers from 1 to 100")
    histogram = bucketed.groupBy(*by, "bucket").agg(
        F.count("*").alias("size"),
        F.sum(F.col(value_col).cast("decimal(20,0)")).alias("subtotal"),
    )
    group_window = Window.partitionBy(*by)
    return (
        histogram.withColumns(
            {
                "num_values": F.sum("size").over(group_window),
                "total": F.sum("subtotal").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("bucket"))
                - F.col("size"),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "position_in_bucket", F.expr("(percent * num_values + 99) div 100 - below")
        )
        .where("position_in_bucket BETWEEN 1 AND size")
        .select(*by, "bucket", "num_values", "total", "percent", "position_in_bucket")
    )
