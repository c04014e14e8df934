"""Operators on half-open time intervals with a group key, an id, and ``start`` and ``end`` columns.

Each operator is a sweep-line algorithm built on :func:`with_running_aggregates`, so it tolerates
arbitrary key skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.clock import elapsed_seconds
from reelstats.operators.joins import repartition_for_fanout, with_suffix
from reelstats.operators.running import (
    preceding_max,
    running_sum,
    with_running_aggregates,
)
from reelstats.sources.scratch import materialize

POSITIONS_PER_CELL = 128


def covered_time(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return ``num_intervals`` and the ``seconds`` covered by their union, per key."""
    with_prior_end = with_running_aggregates(
        intervals, [key], ["start", id_col], covered=preceding_max("end")
    )
    added_seconds = elapsed_seconds(
        F.greatest("start", "covered"), F.greatest("end", "covered")
    )
    return with_prior_end.groupBy(key).agg(
        F.count("*").alias("num_intervals"), F.sum(added_seconds).alias("seconds")
    )


def peak_overlap(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the ``peak`` number of concurrent non-empty intervals per key.

    ``peak_at`` is when the peak is first reached. An interval with a null end is unbounded.
    """
    running_counts = with_running_aggregates(
        _sweep_line_events(intervals, key, id_col),
        [key],
        ["at", "step", id_col],
        num_open=running_sum("step"),
    )
    first_peak = F.min(F.struct(F.negative("num_open").alias("negated"), "at")).alias(
        "highest"
    )
    return (
        running_counts.where("step > 0")
        .groupBy(key)
        .agg(first_peak)
        .selectExpr(key, "-highest.negated AS peak", "highest.at AS peak_at")
    )


def overlapping_pairs(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return overlapping pairs of non-empty intervals per key, with the overlap in ``seconds``.

    The ids are suffixed ``_a`` for the earlier start and ``_b`` for the later. In start order, an
    interval's later matches occupy the consecutive positions after it, up to the last start before
    its end. A binned range join on those positions keeps the cost proportional to the output.
    """
    overlapping = materialize(_with_overlap_positions(intervals, key, id_col))
    cell_range = F.expr(
        f"sequence((position + 1) div {POSITIONS_PER_CELL}, last_partner div {POSITIONS_PER_CELL})"
    )
    earlier = overlapping.where("last_partner > position").withColumn(
        "cell", F.explode(cell_range)
    )
    later = overlapping.withColumn("cell", F.expr(f"position div {POSITIONS_PER_CELL}"))
    join_keys = [key, "cell"]
    overlap_seconds = elapsed_seconds("start_b", F.least("end_a", "end_b"))
    return (
        with_suffix(repartition_for_fanout(earlier, join_keys), "_a", join_keys)
        .join(with_suffix(later, "_b", join_keys), join_keys)
        .where("position_b > position_a AND position_b <= last_partner_a")
        .select(key, f"{id_col}_a", f"{id_col}_b", overlap_seconds.alias("seconds"))
    )


def _with_overlap_positions(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the intervals that overlap another, with their ``position`` and ``last_partner``."""
    running_counts = with_running_aggregates(
        _sweep_line_events(intervals, key, id_col),
        [key],
        ["at", "step", id_col],
        num_open=running_sum("step"),
        num_started=running_sum(F.greatest("step", F.lit(0))),
    )
    return (
        running_counts.groupBy(key, id_col)
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.min("num_started").alias("position"),
            F.max("num_started").alias("last_partner"),
            F.max("num_open").alias("most_open"),
        )
        .where("last_partner > position OR most_open > 1")
        .drop("most_open")
    )


def _sweep_line_events(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Emit a ``step`` of 1 at each start and -1 at each end, so ends sort before starts on ties."""
    events = intervals.selectExpr(
        key, id_col, "stack(2, start, 1, end, -1) AS (at, step)"
    )
    return events.where("at IS NOT NULL")
