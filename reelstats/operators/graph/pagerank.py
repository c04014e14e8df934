"""PageRank on an undirected graph, with a guaranteed relative error bound."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.graph.adjacency import Adjacency, adjacency
from reelstats.operators.joins import join_aggregated, union_all
from reelstats.operators.pairs import (
    Memberships,
    pairs_within_groups,
    mark_hubs,
    self_join_within_groups,
)
from reelstats.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_and_aggregate,
)

MAX_ITERATIONS = 500


def pagerank(
    nodes: DataFrame, members: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return ``node, degree, rank`` for all ``nodes``; dangling nodes distribute rank uniformly.

    Ranks are proportional to the solution of x = 1 + G x, where G is the damped transition matrix.
    If no residual exceeds ``tolerance``, the relative error of each value is also within
    ``tolerance``. G has real eigenvalues, so Chebyshev acceleration applies and needs about a
    third as many iterations as the unaccelerated method.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance above 0")
    memberships = mark_hubs(members, ["team"], "node")
    non_hub_rows = memberships.rows.where("hub_bit = 0").select(
        "team", "node", "hub_mask"
    )
    pairs = pairs_within_groups(non_hub_rows, ["team"]).where(
        "(hub_mask_a & hub_mask_b) = 0"
    )
    with adjacency(pairs.select("node_a", "node_b").distinct()) as edges:
        graph = _Neighbours.of(memberships, edges)
        connected_nodes, totals = materialize_and_aggregate(
            graph.degrees(memberships.rows), nodes=F.count("*"), degree=F.sum("degree")
        )
        propagated_mass = totals["nodes"] * damping / (1 - damping)
        initial_guess = 1 + F.col("degree") * propagated_mass / F.lit(
            totals["degree"] or 1
        )
        solution = _solve(
            graph, connected_nodes.withColumn("x", initial_guess), damping, tolerance
        )

    total_mass = nodes.agg(F.count("*")).scalar() + propagated_mass
    return nodes.join(solution, "node", "left").select(
        "node",
        F.coalesce("degree", F.lit(0)).alias("degree"),
        (F.coalesce("improved", F.lit(1.0)) / total_mass).alias("rank"),
    )


def _solve(
    graph: "_Neighbours", state: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate on ``x`` until every residual ``abs(improved - x)`` is within ``tolerance``."""
    state, checkpoint = state.withColumn("previous", F.col("x")), IterationCheckpoint()
    passthrough_aggs = [F.max(name).alias(name) for name in state.drop("node").columns]
    for weight in _chebyshev_weights(damping):
        contributions = state.selectExpr(
            "node", "num_lists", f"{damping}D * x / degree AS value"
        )
        state, metrics = checkpoint.advance(
            state.unionByName(graph.send(contributions), allowMissingColumns=True)
            .groupBy("node")
            .agg(*passthrough_aggs, (1 + F.sum("value")).alias("improved")),
            error=F.expr("coalesce(max(abs(improved - x)), 0)"),
        )
        if metrics["error"] <= tolerance:
            return state
        accelerated_x = F.expr(f"previous + {weight}D * (improved - previous)")
        state = state.withColumns({"x": accelerated_x, "previous": F.col("x")})
    raise ArithmeticError(
        f"PageRank did not come within {tolerance} in {MAX_ITERATIONS} passes"
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    for _ in range(MAX_ITERATIONS - 1):
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


@dataclass(frozen=True)
class _Neighbours:
    """Graph adjacency, combining explicit edges with implicit edges through hubs.

    ``edges`` connects neighbours that share no hub. The remaining neighbours are derived from
    ``masks`` and ``overlaps``, which pairs the hub masks that have a hub in common.
    """

    edges: Adjacency
    masks: DataFrame | None = None
    overlaps: DataFrame | None = None

    @staticmethod
    def of(memberships: Memberships, edges: Adjacency) -> "_Neighbours":
        if not memberships.hubs:
            return _Neighbours(edges)
        hub_members = memberships.rows.where("hub_bit != 0")
        mask_bits = materialize(hub_members.select("hub_bit", "hub_mask").distinct())
        overlaps = (
            self_join_within_groups(mask_bits, ["hub_bit"]).drop("hub_bit").distinct()
        )
        masks = hub_members.select("node", "hub_mask").distinct()
        return _Neighbours(edges, materialize(masks), materialize(overlaps))

    def degrees(self, members: DataFrame) -> DataFrame:
        """Return ``node, degree, num_lists`` for each node in ``members`` that has a neighbour."""
        nodes = members.select("node").distinct().join(self.edges.sizes, "node", "left")
        messages = self.send(nodes.withColumn("value", F.lit(1)))
        degrees = messages.groupBy("node").agg(F.sum("value").alias("degree"))
        return degrees.where("degree > 0").join(self.edges.sizes, "node", "left")

    def send(self, values: DataFrame) -> DataFrame:
        """Return ``node, value`` messages that sum to the total of each node's neighbour values."""
        direct_messages = self.edges.send(values)
        if self.masks is None:
            return direct_messages
        hub_members = values.join(self.masks, "node")
        mask_totals = (
            hub_members.groupBy(F.col("hub_mask").alias("hub_mask_a"))
            .agg(F.sum("value").alias("value"))
            .join(self.overlaps, "hub_mask_a")
            .groupBy(F.col("hub_mask_b").alias("hub_mask"))
            .agg(F.sum("value").alias("value"))
        )
        hub_messages = join_aggregated(self.masks, mask_totals, ["hub_mask"]).select(
            "node", "value"
        )
        return union_all(
            [
                direct_messages,
                hub_messages,
                hub_members.selectExpr("node", "-value AS value"),
            ]
        )
