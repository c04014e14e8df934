"""Ranking operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import join_null_safe


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return the sort order for all rankings: ``measure`` descending, with nulls first.

    The ``tiebreakers`` follow in ascending order (by code point for strings), with nulls last.
    """
    return [
        F.desc_nulls_first(measure),
        *(F.asc_nulls_last(column) for column in tiebreakers),
    ]


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``position_col``.

    Spark also applies the limit before the shuffle (for ``n`` up to 1,000 by default), so each
    input partition shuffles at most ``n`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumn(position_col, F.row_number().over(window)).where(
        F.col(position_col) <= n
    )


def with_dense_rank(
    rows: DataFrame,
    count_col: str,
    rank_col: str,
    by: Sequence[str] = (),
    max_rank: int | None = None,
) -> DataFrame:
    """Add ``rank_col``, the dense rank by descending ``count_col`` within each group.

    If ``max_rank`` is set, keep the rows up to that rank, including ties. The window runs over the
    distinct counts only, and counts that sum to N have at most sqrt(2N) distinct values. Ranks are
    then joined back to the rows, so this scales to any number of ties.
    """
    window = Window.partitionBy(*by).orderBy(*ranking_order(count_col))
    ranks = (
        rows.select(*by, count_col)
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(window))
    )
    if max_rank is not None:
        ranks = ranks.where(F.col(rank_col) <= max_rank)
    return join_null_safe(
        rows, ranks.withColumn(rank_col, F.col(rank_col).cast("long")), [*by, count_col]
    )
