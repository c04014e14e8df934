"""Exact co-occurrence counts: the number of groups that two items share.

``members`` must contain distinct rows with no nulls. Very large groups (hubs) are counted using the
bitmasks from :mod:`reelstats.operators.pairs`, without capping or sampling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.pairs import (
    pairs_within_groups,
    mark_hubs,
    self_join_within_groups,
    filter_by_min_support,
)
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.sources.scratch import materialize


def find_cooccurring_pairs(
    members: DataFrame, group_col: str, item_col: str, weight_col: str, min_shared: int
) -> DataFrame:
    """Return the pairs ``<item_col>_a < <item_col>_b`` that share at least ``min_shared`` groups.

    ``num_shared`` counts the shared groups, and ``weight_col``, an integer per group, is summed
    over them.
    """
    memberships = mark_hubs(
        filter_by_min_support(members, item_col, min_shared),
        [group_col, weight_col],
        item_col,
    )
    group_keys = [group_col, weight_col, "hub_bit"]
    pairs = pairs_within_groups(
        memberships.candidates(min_shared).select(*group_keys, item_col, "hub_mask"),
        group_keys,
    )
    non_hub_weight = F.sum(
        F.when(F.col("hub_bit") == 0, F.col(weight_col)).otherwise(0)
    )
    hub_weights = [
        F.when(
            F.max(_shared_hub_mask()).bitwiseAND(hub.hub_bit) != 0, hub[weight_col]
        ).otherwise(0)
        for hub in memberships.hubs
    ]
    return (
        pairs.groupBy(f"{item_col}_a", f"{item_col}_b")
        .agg(_num_shared(), sum(hub_weights, non_hub_weight).alias(weight_col))
        .where(F.col("num_shared") >= min_shared)
    )


def top_cooccurring_items(
    members: DataFrame, group_col: str, item_col: str, min_shared: int, n: int
) -> DataFrame:
    """Find each item's top ``n`` co-occurring items, sharing at least ``min_shared`` groups.

    Returns the item, ``position``, ``partner`` and ``num_shared``, with ties broken by smallest
    partner. Items with the same hub mask have equal hub counts, so only the first ``n + 1`` of them
    can reach a top ``n`` through hubs alone. Within hubs, only pairs involving those are generated.
    """
    memberships = mark_hubs(
        filter_by_min_support(members, item_col, min_shared), [group_col], item_col
    )
    group_keys = [group_col, "hub_bit"]
    item_a = f"{item_col}_a"
    item_b = f"{item_col}_b"
    candidates = memberships.candidates(min_shared).select(
        *group_keys, item_col, "hub_mask"
    )
    if len(memberships.hubs) < min_shared:
        pairs = pairs_within_groups(candidates, group_keys)
    else:
        first_per_mask = memberships.first_alike(n + 1).select(
            item_col, F.lit(True).alias("is_first")
        )
        is_eligible = F.expr("hub_bit = 0 OR is_first IS NOT NULL").alias("contends")
        candidates = materialize(
            candidates.join(first_per_mask, item_col, "left").select(
                *candidates.columns, is_eligible
            )
        )
        pairs = pairs_within_groups(
            candidates.where("contends"), group_keys
        ).unionByName(
            self_join_within_groups(
                candidates, group_keys, left="contends", right="NOT contends"
            )
        )
    symmetric_pairs = (
        pairs.groupBy(
            F.least(item_a, item_b).alias("low"),
            F.greatest(item_a, item_b).alias("high"),
        )
        .agg(_num_shared())
        .where(F.col("num_shared") >= min_shared)
        .selectExpr(
            f"stack(2, low, high, high, low) AS ({item_col}, partner)", "num_shared"
        )
    )
    top_pairs = top_per_group(
        symmetric_pairs, [item_col], ranking_order("num_shared", "partner"), n
    )
    return top_pairs.select(item_col, "position", "partner", "num_shared")


def _shared_hub_mask() -> Column:
    return F.expr("hub_mask_a & hub_mask_b")


def _num_shared() -> Column:
    """Count shared non-hub groups by row and shared hubs by bitmask.

    Hub rows only generate candidate pairs and are not counted themselves.
    """
    non_hub_count = F.count_if(F.col("hub_bit") == 0)
    return (non_hub_count + F.max(F.bit_count(_shared_hub_mask()))).alias("num_shared")
