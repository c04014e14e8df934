"""Pair generation within groups, with skew handling for very large groups.

One walk-in account has rented nearly every film, and one film may credit thousands of actors.
Enumerating the pairs of such a *hub* would dominate the runtime. Instead, each hub is assigned a
bit, and each item a bitmask of the hubs it belongs to. The number of bits set in both masks is
the exact number of hubs that two items share, so no enumeration is needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import (
    join_aggregated,
    salted_join,
    tiled_pairs,
    with_suffix,
)
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.sources.scratch import materialize, materialize_and_count

MIN_HUB_SIZE = 256
MAX_HUBS = 63


@dataclass(frozen=True)
class Memberships:
    """Group memberships, with each group's ``hub_bit`` (0 if none) and each item's ``hub_mask``.

    ``hubs`` holds the group columns and ``hub_bit`` of each hub; larger hubs have lower bits.
    """

    rows: DataFrame
    item: str
    hubs: list[Row]

    def candidates(self, min_shared: int) -> DataFrame:
        """Return the rows needed to find every pair of items that share ``min_shared`` groups.

        Each item is dropped from its ``min_shared - 1`` largest hubs. Items that share only hubs
        still match in the smallest one. With fewer than ``min_shared`` hubs, no hub rows remain.
        """
        num_larger_hubs = F.expr("bit_count(hub_mask & (hub_bit - 1))")
        return self.rows.where(
            (F.col("hub_bit") == 0) | (num_larger_hubs >= min_shared - 1)
        )

    def first_alike(self, n: int) -> DataFrame:
        """Return the ``n`` smallest items per non-zero ``hub_mask`` (identical hub membership)."""
        hub_items = (
            self.rows.where("hub_bit != 0").select("hub_mask", self.item).distinct()
        )
        return top_per_group(hub_items, ["hub_mask"], [F.asc(self.item)], n).drop(
            "position"
        )


def mark_hubs(members: DataFrame, by: Sequence[str], item_col: str) -> Memberships:
    """Group ``members`` on ``by`` and tag the hubs. Rows must be distinct and contain no nulls.

    A hub is a group with more pairs than the table has rows. Any beyond the largest
    :data:`MAX_HUBS` are treated as ordinary groups, which is slower but still exact.
    """
    by = list(by)
    members, num_rows = materialize_and_count(members)
    order = ranking_order("count", *by)
    hubs, num_hubs = materialize_and_count(
        members.groupBy(by)
        .count()
        .where(F.col("count") > max(MIN_HUB_SIZE, math.isqrt(num_rows)))
        .orderBy(order)
        .limit(MAX_HUBS)
        .withColumn("number", F.row_number().over(Window.orderBy(order)))
        .select(*by, F.expr("shiftleft(1L, number - 1)").alias("hub_bit"))
    )
    if not num_hubs:
        empty_mask = F.lit(0).cast("long")
        return Memberships(
            members.withColumns({"hub_bit": empty_mask, "hub_mask": empty_mask}),
            item_col,
            [],
        )
    tagged = members.join(F.broadcast(hubs), by, "left")
    masks = (
        tagged.where("hub_bit != 0")
        .groupBy(item_col)
        .agg(F.bit_or("hub_bit").alias("hub_mask"))
    )
    with_masks = join_aggregated(tagged, masks, [item_col], "left").fillna(
        0, ["hub_bit", "hub_mask"]
    )
    return Memberships(materialize(with_masks), item_col, hubs.collect())


def filter_by_min_support(
    members: DataFrame, item_col: str, min_support: int
) -> DataFrame:
    """Filter ``members`` to the items that appear in at least ``min_support`` groups."""
    if min_support <= 1:
        return members
    members = materialize(members)
    frequent_items = (
        members.groupBy(item_col)
        .count()
        .where(F.col("count") >= min_support)
        .select(item_col)
    )
    return join_aggregated(members, frequent_items, [item_col], "left_semi")


def pairs_within_groups(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each unordered pair of rows per group; ``_a`` has the smaller first column."""
    value_columns = rows.drop(*by).columns
    pair_columns = [
        F.col(side)[name].alias(f"{name}_{side}")
        for side in "ab"
        for name in value_columns
    ]
    return tiled_pairs(rows, by).select(*by, *pair_columns)


def self_join_within_groups(
    rows: DataFrame, by: Sequence[str], left: str = "true", right: str = "true"
) -> DataFrame:
    """Self-join ``rows`` on ``by``, filtering the sides by the predicates ``left`` and ``right``.

    Columns other than ``by`` are suffixed ``_a`` and ``_b``. Callers should filter ``rows`` to
    likely matches first; groups that are still large are salted across tasks.
    """
    return salted_join(
        with_suffix(rows.where(left), "_a", by),
        with_suffix(rows.where(right), "_b", by),
        by,
    )
