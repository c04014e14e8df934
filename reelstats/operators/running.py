"""Running aggregates over groups of any size.

A window function processes each group in a single task. To avoid skew, rows are range-partitioned
into blocks of roughly equal size, so a hot key spans many blocks. The window is evaluated per
block, and the partial result is merged with the group's total from the preceding blocks.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import join_null_safe, get_shuffle_partitions
from reelstats.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a frame ending at ``last_row``, and a function to merge partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow


def running_sum(column: Column | str) -> RunningAggregate:
    """Define a cumulative sum through the current row; null until the first non-null value."""
    return RunningAggregate(column, F.sum, operator.add)


def running_count() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def preceding_max(column: Column | str) -> RunningAggregate:
    """Define a maximum over the preceding rows; null for the first row."""
    return RunningAggregate(column, F.max, F.greatest, last_row=-1)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned on ``by`` and sorted on ``order``.

    ``order`` must be unique within each group. If ``by`` is empty, the whole table is one group.
    """
    # Range bounds are sampled, so materialize once to give both branches the same blocks.
    blocks = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    repartitioned = blocks.repartitionById(get_shuffle_partitions(rows), "_block")
    block_window = Window.partitionBy("_block", *by).orderBy(*order)
    partial_results = repartitioned.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                block_window.rowsBetween(Window.unboundedPreceding, spec.last_row)
            )
            for name, spec in aggregates.items()
        }
    )
    # Safe to broadcast: only one group can span a block boundary, so at most one row per block.
    preceding_totals = F.broadcast(_preceding_block_totals(blocks, by, aggregates))
    return join_null_safe(
        partial_results, preceding_totals, ["_block", *by], "left"
    ).select(
        *rows.columns,
        *(
            _merge_partial_aggregates(spec, name).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def _preceding_block_totals(
    blocks: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the totals over all preceding blocks for each group that continues into a block."""
    block_totals = blocks.groupBy("_block", *by).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = [
        spec.aggregate(name).over(window).alias(f"_carried_{name}")
        for name, spec in aggregates.items()
    ]
    has_preceding = (F.count("*").over(window) > 0).alias("_continues")
    return block_totals.select("_block", *by, *preceding_totals, has_preceding).where(
        "_continues"
    )


def _merge_partial_aggregates(spec: RunningAggregate, name: str) -> Column:
    current = F.col(name)
    preceding = F.col(f"_carried_{name}")
    return F.coalesce(spec.combine(preceding, current), current, preceding)
