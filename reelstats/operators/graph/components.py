"""Connected components by randomized contraction (Boegeholz et al., ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import join_aggregated
from reelstats.sources.scratch import IterationCheckpoint, materialize


def connected_components(members: DataFrame) -> DataFrame:
    """Return ``node, label`` for each non-isolated node, labelled by some node in its component.

    Each iteration contracts every node into the minimum node within two hops, under a new
    pseudo-random ordering. A star contracts in one iteration. Other graphs shrink by a constant
    factor, so even a long chain takes O(log n) iterations, each cheaper than the last.
    """
    members = materialize(members)
    representatives = members.groupBy("team").agg(F.min("node").alias("captain"))
    star_edges = join_aggregated(members, representatives, ["team"])
    checkpoint = IterationCheckpoint()
    mappings = []
    edges, num_edges = _deduplicate_edges(checkpoint, star_edges, "node", "captain")
    while num_edges:
        mapping = materialize(_min_two_hop_neighbour(edges, seed=len(mappings)))
        mappings.append(mapping)
        labelled_edges = edges.join(mapping.toDF("a", "label_a"), "a").join(
            mapping.toDF("b", "label_b"), "b"
        )
        edges, num_edges = _deduplicate_edges(
            checkpoint, labelled_edges, "label_a", "label_b"
        )

    labels = members.selectExpr("node", "node AS label").limit(0)
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("label", "final_label"), "label", "left"
        ).select("node", F.coalesce("final_label", "label").alias("label"))
    return labels


def _deduplicate_edges(
    checkpoint: IterationCheckpoint, edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    """Checkpoint the distinct edges ``a < b`` and return them with their count."""
    canonical_edges = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    distinct_edges, metrics = checkpoint.advance(
        canonical_edges.where("a < b").distinct(), edges=F.count("*")
    )
    return distinct_edges, metrics["edges"]


def _min_two_hop_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    one_hop_labels = (
        edges.selectExpr(
            "explode(array(a, b)) AS neighbour", f"{min_hash_endpoint} AS label"
        )
        .groupBy("neighbour")
        .agg(min_hash_label)
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return (
        join_aggregated(directed_edges, one_hop_labels, ["neighbour"])
        .groupBy("node")
        .agg(min_hash_label)
    )
