"""Daily time series helpers. Windows run over one row per day, regardless of source row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    daily_counts: DataFrame, day_col: str, ends_with: Column
) -> DataFrame:
    """Return daily counts from the first day through the last day matching ``ends_with``.

    Days missing from ``daily_counts`` are filled with zeros.
    """
    last_day = F.max(F.when(ends_with, F.col(day_col))).over(Window.partitionBy())
    days_to_next = F.date_diff(F.lead(day_col).over(Window.orderBy(day_col)), day_col)
    count_cols = [
        F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
        for name in daily_counts.columns
        if name != day_col
    ]
    return (
        daily_counts.withColumn("_last_day", last_day)
        .where(F.col(day_col) <= F.col("_last_day"))
        .withColumn("_num_days", F.coalesce(days_to_next, F.lit(1)))
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_num_days") - 1)))
        .select(F.date_add(day_col, "_offset").alias(day_col), *count_cols)
    )


def cumulative_daily_sum(delta_col: Column | str, day_col: str) -> Column:
    """Return the cumulative sum of ``delta_col`` up to and including each day."""
    return F.sum(delta_col).over(Window.orderBy(day_col))
