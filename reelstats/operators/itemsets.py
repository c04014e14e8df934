"""Exact frequent itemset mining over groups of any size.

Each row represents an occurrence of the itemset ``prefix + [item]`` in a group. Rows with the same
group and prefix form a *branch*. Subsets of small branches are enumerated directly. Large branches
are extended one item at a time and pruned of infrequent itemsets, as in Zaki's Eclat, until only
small branches remain. Very large groups are counted using the hub masks from
:mod:`reelstats.operators.pairs`.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelstats.operators.joins import (
    merge_totals,
    join_aggregated,
    repartition_for_fanout,
    union_all,
)
from reelstats.operators.pairs import (
    pairs_within_groups,
    mark_hubs,
    filter_by_min_support,
)
from reelstats.sources.scratch import materialize, materialize_and_count

# At most 247 subsets of two or more items, so enumeration is cheaper than searching.
MAX_ENUMERATED_BRANCH_SIZE = 8


def find_frequent_itemsets(
    members: DataFrame, group_cols: Sequence[str], item_col: str, min_support: int
) -> DataFrame:
    """Return all sets of two or more ``items`` (ascending) in at least ``min_support`` groups.

    ``members`` must have distinct rows without nulls. ``num_shared`` is the support count.
    """
    empty_prefix = F.array().cast(ArrayType(members.schema[item_col].dataType))
    frequent_members = filter_by_min_support(
        members, item_col, min_support
    ).withColumnRenamed(item_col, "item")
    memberships = mark_hubs(frequent_members, group_cols, "item")
    rows = memberships.candidates(min_support).withColumn("prefix", empty_prefix)
    branch_keys = [*group_cols, "hub_bit", "prefix"]
    support_counts = []
    for itemset_size in count(2):
        large_branches, num_large = materialize_and_count(
            rows.groupBy(branch_keys)
            .count()
            .where(F.col("count") > MAX_ENUMERATED_BRANCH_SIZE)
        )
        if not num_large:
            break
        subsets = _enumerate_subsets(
            rows.join(large_branches, branch_keys, "left_anti"), branch_keys
        )
        candidates = materialize(
            _extend_prefixes(
                materialize(rows.join(large_branches, branch_keys, "left_semi")),
                branch_keys,
            )
        )
        support_counts.append(materialize(_count_support(subsets, candidates)))
        level_counts = union_all(support_counts).where(F.size("items") == itemset_size)
        candidate_counts = level_counts.join(
            candidates.select("items").distinct(), "items", "left_semi"
        )
        frequent_itemsets = _filter_frequent(candidate_counts, min_support)
        rows = materialize(
            join_aggregated(candidates, frequent_itemsets, ["items"], "left_semi").drop(
                "items"
            )
        )
    return _filter_frequent(
        union_all(
            [*support_counts, _count_support(_enumerate_subsets(rows, branch_keys))]
        ),
        min_support,
    )


def _extend_prefixes(rows: DataFrame, branch_keys: Sequence[str]) -> DataFrame:
    """Extend itemsets by appending each item to the prefix of every larger item in its branch."""
    return (
        pairs_within_groups(rows.select(*branch_keys, "item", "hub_mask"), branch_keys)
        .withColumn("prefix", F.array_append("prefix", F.col("item_a")))
        .selectExpr(
            *branch_keys,
            "item_b AS item",
            "hub_mask_a & hub_mask_b AS hub_mask",
            "array_append(prefix, item_b) AS items",
        )
    )


def _enumerate_subsets(rows: DataFrame, branch_keys: Sequence[str]) -> DataFrame:
    """Extend each small branch's prefix with every subset of two or more of its items."""
    return (
        repartition_for_fanout(rows, branch_keys)
        .groupBy(*branch_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("item", "hub_mask"))).alias("options")
        )
        .where("size(options) > 1")
        .withColumn(
            "choice", F.expr("explode(sequence(3, shiftleft(1, size(options)) - 1))")
        )
        .where("bit_count(choice) > 1")
        .withColumn(
            "chosen", F.expr("filter(options, (option, i) -> getbit(choice, i) = 1)")
        )
        .selectExpr(
            "hub_bit",
            "concat(prefix, chosen.item) AS items",
            "aggregate(chosen.hub_mask, -1L, (shared, mask) -> shared & mask) AS hub_mask",
        )
    )


def _count_support(*occurrences: DataFrame) -> DataFrame:
    """Return each itemset's hub mask and its occurrence count in non-hub groups."""
    columns = ["items", "hub_mask", "int(hub_bit = 0) AS num_ordinary"]
    return merge_totals(
        (df.selectExpr(*columns) for df in occurrences), ["items", "hub_mask"]
    )


def _filter_frequent(support_counts: DataFrame, min_support: int) -> DataFrame:
    return (
        merge_totals([support_counts], ["items", "hub_mask"])
        .selectExpr("items", "num_ordinary + bit_count(hub_mask) AS num_shared")
        .where(F.col("num_shared") >= min_support)
    )
