"""Community detection using a parallel Louvain local-moving phase (Blondel et al., 2008).

Each team gives each member one unit of edge weight, split evenly among the other members. A node's
strength is therefore its team count, and a community's size is the total strength of its nodes.
Hub edges are aggregated per community instead of being enumerated, which gives the same sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.graph.adjacency import Adjacency, adjacency
from reelstats.operators.joins import (
    merge_totals,
    join_aggregated,
    force_shuffle_join,
    salted_join,
)
from reelstats.operators.pairs import pairs_within_groups, mark_hubs
from reelstats.operators.ranking import top_per_group
from reelstats.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_aggregate,
)

# One unit of edge weight in fixed point. Integer sums do not depend on summation order.
HYPEREDGE_WEIGHT = 1_000_000_000
MAX_SWEEPS = 200

_CANDIDATE_COLUMNS = ["node", "label", "size"]


def detect_communities(members: DataFrame) -> DataFrame:
    """Return ``node, label, inside_share`` for each node with a neighbour.

    In each sweep, every node selects the neighbouring community with the highest modularity gain,
    until no node can improve. The Louvain aggregation phase is skipped because it would merge
    distinct small communities in a large graph. ``inside_share`` is the fraction of the node's
    edge weight that lies within its community.
    """
    members = materialize(members)
    teams = (
        members.groupBy("team")
        .agg((F.count("*") - 1).alias("mates"))
        .where("mates > 0")
    )
    team_members = join_aggregated(force_shuffle_join(members), teams, ["team"])
    memberships = mark_hubs(team_members, ["team", "mates"], "node")
    rows = memberships.rows.withColumn("tie", F.expr(f"{HYPEREDGE_WEIGHT} div mates"))
    pairs = pairs_within_groups(
        rows.where("hub_bit = 0").select("team", "tie", "node"), ["team", "tie"]
    )
    weighted_edges = pairs.groupBy("node_a", "node_b").agg(F.sum("tie").alias("weight"))
    with adjacency(weighted_edges) as graph:
        labels = _propagate_labels(
            rows, graph, _HubEdges(rows) if memberships.hubs else None
        )

    labelled_members = rows.join(force_shuffle_join(labels), "node")
    intra_community_counts = labelled_members.groupBy("team", "label").agg(
        (F.count("*") - 1).alias("inside")
    )
    return (
        join_aggregated(
            force_shuffle_join(labelled_members),
            intra_community_counts,
            ["team", "label"],
        )
        .groupBy("node", "label")
        .agg(F.expr("avg(inside / mates) AS inside_share"))
    )


class _HubEdges:
    """Implicit edges through hubs, which are identical for all nodes with the same ``hub_mask``."""

    def __init__(self, rows: DataFrame):
        hub_members = rows.where("hub_bit != 0")
        self._bits = materialize(
            hub_members.select("hub_mask", "hub_bit", "tie").distinct()
        )
        self._totals = IterationCheckpoint()
        self._pulls = IterationCheckpoint()

    def add_to(
        self,
        candidates: DataFrame,
        state: DataFrame,
        community_sizes: DataFrame,
        total: int,
    ) -> DataFrame:
        """Add hub edge weights, and labels reachable only through hubs, to ``candidates``.

        Nodes with the same mask and strength rank these labels identically, so only the top two
        are needed: the best, and the second best for nodes already in the best community.
        """
        hub_members = state.where("hub_mask != 0")
        hub_weights = force_shuffle_join(self._pulls_per_mask(hub_members))
        group_cols = ["hub_mask", "strength"]
        group_candidates = salted_join(
            hub_members.select(group_cols).distinct(),
            join_aggregated(hub_weights, community_sizes, ["label"]),
            ["hub_mask"],
        )
        top_candidates = top_per_group(
            group_candidates,
            group_cols,
            [_modularity_gain("size", total).desc(), F.asc("label")],
            2,
        )
        hub_candidates = join_aggregated(
            hub_members.select("node", *group_cols), top_candidates, group_cols
        )
        self_loop_offsets = _with_community_size(
            hub_members, community_sizes
        ).selectExpr(*_CANDIDATE_COLUMNS, "-ties_to_self AS weight")
        return (
            merge_totals(
                [
                    candidates,
                    self_loop_offsets,
                    hub_candidates.selectExpr(*_CANDIDATE_COLUMNS, "0L AS weight"),
                ],
                _CANDIDATE_COLUMNS,
            )
            .join(force_shuffle_join(state.select("node", "hub_mask")), "node")
            .join(
                hub_weights.withColumnRenamed("weight", "pull"),
                ["hub_mask", "label"],
                "left",
            )
            .selectExpr(*_CANDIDATE_COLUMNS, "weight + coalesce(pull, 0) AS weight")
        )

    def _pulls_per_mask(self, hub_members: DataFrame) -> DataFrame:
        """Return the total hub edge ``weight`` per ``hub_mask, label``, including self-loops."""
        hub_totals, _ = self._totals.advance(
            hub_members.join(self._bits, "hub_mask")
            .groupBy("hub_bit", "label")
            .agg(F.sum("tie").alias("weight"))
        )
        mask_weights = salted_join(
            self._bits.drop("tie"), hub_totals, ["hub_bit"]
        ).drop("hub_bit")
        return self._pulls.advance(merge_totals([mask_weights], ["hub_mask", "label"]))[
            0
        ]


def _propagate_labels(
    rows: DataFrame, graph: Adjacency, hub_edges: _HubEdges | None
) -> DataFrame:
    nodes = rows.groupBy("node", "hub_mask").agg(
        F.count("*").alias("strength"),
        F.expr("sum(if(hub_bit = 0, 0, tie)) AS ties_to_self"),
    )
    state, totals = materialize_and_aggregate(
        nodes.join(force_shuffle_join(graph.sizes), "node", "left").withColumn(
            "label", F.col("node")
        ),
        strength=F.coalesce(F.sum("strength"), F.lit(1)),
    )
    checkpoint = IterationCheckpoint()
    min_pending_moves = None
    for sweep in range(MAX_SWEEPS):
        proposed_moves, metrics = checkpoint.advance(
            _with_best_community(state, graph, hub_edges, totals["strength"]),
            restless=F.count_if(F.col("best_label") != F.col("label")),
        )
        if not metrics["restless"]:
            return proposed_moves.select("node", "label")
        stalled = (
            min_pending_moves is not None and metrics["restless"] >= min_pending_moves
        )
        min_pending_moves = min_pending_moves if stalled else metrics["restless"]
        next_label = F.when(
            _is_move_allowed(sweep, stalled), F.col("best_label")
        ).otherwise(F.col("label"))
        state = proposed_moves.withColumn("label", next_label).select(state.columns)
    raise ArithmeticError(f"the communities did not settle in {MAX_SWEEPS} sweeps")


def _is_move_allowed(sweep: int, stalled: bool) -> Column:
    """Return a predicate that limits simultaneous moves, which can cancel out and oscillate.

    Every third sweep allows only moves to a larger community. While the number of pending moves
    is not decreasing, a pseudo-random half of the nodes is skipped instead.
    """
    if stalled:
        return F.xxhash64("node", F.lit(sweep)) > 0
    return F.expr("true" if sweep % 3 else "(best_size, ~best_label) > (size, ~label)")


def _with_best_community(
    state: DataFrame, graph: Adjacency, hub_edges: _HubEdges | None, total: int
) -> DataFrame:
    """Add each node's current community ``size``, and the label and size of its best candidate.

    Messages include both label and size, so one shuffle is enough to score a node's candidates.
    """
    community_sizes = state.groupBy("label").agg(F.sum("strength").alias("size"))
    labels = _with_community_size(
        state.select("node", "num_lists", "label"), community_sizes
    )
    messages = graph.send(labels).unionByName(
        labels.selectExpr(*_CANDIDATE_COLUMNS, "0L AS weight")
    )
    candidates = merge_totals([messages.repartition("node")], _CANDIDATE_COLUMNS)
    if hub_edges:
        candidates = hub_edges.add_to(candidates, state, community_sizes, total)
    gain = _modularity_gain("size - if(option = label, strength, 0)", total)
    ranking_key = F.struct(
        gain, F.expr("option = label"), F.expr("~option"), "option", "size"
    )
    return (
        candidates.withColumnRenamed("label", "option")
        .join(force_shuffle_join(state), "node")
        .groupBy(state.columns)
        .agg(
            F.max(ranking_key).alias("best"),
            F.expr("max(size) FILTER (WHERE option = label) AS size"),
        )
        .selectExpr(
            *state.columns,
            "size",
            "best.option AS best_label",
            "best.size AS best_size",
        )
    )


def _with_community_size(nodes: DataFrame, community_sizes: DataFrame) -> DataFrame:
    return join_aggregated(force_shuffle_join(nodes), community_sizes, ["label"])


def _modularity_gain(size_without_node: str, total: int) -> Column:
    """Return a node's edge weight to a community minus the weight expected under the null model."""
    return F.expr(
        f"weight - ({size_without_node}) * double(strength) * {HYPEREDGE_WEIGHT / total}D"
    )
