"""Multi-source hop distances with no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import join_aggregated, union_all
from reelstats.operators.pairs import self_join_within_groups
from reelstats.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)

# Row count at which a step's processing cost roughly equals its startup overhead.
SMALL_STEP_ROWS = 1_000_000


def hop_distances(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, hops`` for every node reachable from ``sources``.

    Breadth-first search covers the dense core in a few levels. The remainder is typically long
    chains, where one job per level would be mostly overhead, so path doubling is used there
    instead. ``members`` is read many times and should be materialized.
    """
    num_members = members.count()
    frontier, frontier_size = materialize_and_count(
        sources.select("node", F.lit(0).alias("hops"))
    )
    levels = [frontier]
    while frontier_size:
        previous_size = frontier_size
        frontier, frontier_size = materialize_and_count(
            _expand_frontier(members, levels)
        )
        if 0 < frontier_size <= previous_size:
            unexplored = members.join(union_all(levels), "node", "left_anti")
            if _count_hyperedge_pairs(unexplored) <= max(num_members, SMALL_STEP_ROWS):
                frontier_distances = _distances_by_path_doubling(
                    materialize(unexplored), frontier, num_members
                )
                source_distances = frontier_distances.withColumn(
                    "hops", F.col("hops") + len(levels)
                )
                return union_all([*levels, frontier, source_distances])
        levels.append(frontier)
    return union_all(levels)


def _expand_frontier(members: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS level. Visited neighbours can only be in the last two levels."""
    frontier_teams = (
        members.join(levels[-1], "node", "left_semi").select("team").distinct()
    )
    return (
        join_aggregated(members, frontier_teams, ["team"], "left_semi")
        .select("node", F.lit(len(levels)).alias("hops"))
        .distinct()
        .join(union_all(levels[-2:]), "node", "left_anti")
    )


def _count_hyperedge_pairs(members: DataFrame) -> float:
    return members.groupBy("team").count().agg(F.sum(F.pow("count", 2))).first()[0]


def _distances_by_path_doubling(
    members: DataFrame, frontier: DataFrame, row_budget: int
) -> DataFrame:
    """Return ``node, hops`` for the nodes beyond the frontier, measured from the frontier.

    ``paths`` holds all shortest paths of up to ``stride`` hops, plus those from the frontier (null
    origin) of up to ``radius`` hops. Extending the longest paths by all others increases both
    limits by ``stride``. The stride stops doubling once that would exceed the row budget.
    """
    origins = members.join(frontier, "node", "left").selectExpr(
        "team", "if(hops IS NULL, node, NULL) AS node"
    )
    edges = self_join_within_groups(origins, ["team"], right="node IS NOT NULL")
    paths = edges.selectExpr("node_a AS origin", "node_b AS node", "1 AS hops")
    radius = stride = 1
    can_double = True
    while True:
        grouped_paths = paths.where("origin IS DISTINCT FROM node").groupBy(
            "origin", "node"
        )
        paths, metrics = materialize_and_aggregate(
            grouped_paths.agg(F.min("hops").alias("hops")),
            at_rim=F.count_if(F.isnull("origin") & (F.col("hops") == radius)),
        )
        if not metrics["at_rim"]:
            return paths.where("origin IS NULL").drop("origin")
        can_double = can_double and _estimate_doubling_rows(paths, stride) <= max(
            row_budget, SMALL_STEP_ROWS
        )
        longest_paths = paths.where(
            f"if(origin IS NULL, hops = {radius}, {can_double} AND hops = {stride})"
        )
        extensions = paths.toDF("node", "next_node", "more_hops")
        paths = paths.union(
            longest_paths.join(extensions, "node").selectExpr(
                "origin", "next_node", "hops + more_hops"
            )
        )
        radius += stride
        if can_double:
            stride *= 2


def _estimate_doubling_rows(paths: DataFrame, stride: int) -> float:
    """Estimate the rows produced by extending every path of ``stride`` hops by every other path."""
    endpoints = paths.selectExpr(
        f"stack(2, node, double(hops = {stride}), 0D, origin, 0D, 1D) AS (node, arriving, leaving)"
    )
    rows_per_node = endpoints.groupBy("node").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("num_rows")
    )
    return rows_per_node.agg(F.sum("num_rows")).first()[0]
