"""Cached, pre-partitioned adjacency lists for iterative message passing."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import force_shuffle_join, repartition_for_fanout
from reelstats.sources.scratch import materialize

NEIGHBOURS_PER_ROW = 1024


@dataclass(frozen=True)
class Adjacency:
    """Adjacency ``lists`` of bounded length; ``sizes`` holds each node's ``num_lists``."""

    lists: DataFrame
    sizes: DataFrame

    def send(self, values: DataFrame) -> DataFrame:
        """Return each edge's attributes and its source's ``values``; ``node`` is the destination.

        ``values`` has one row per ``node``, including ``num_lists``, and is the only side shuffled.
        """
        list_index = F.expr("explode(sequence(0, num_lists - 1))")
        values_per_list = force_shuffle_join(
            values.where("num_lists > 0").withColumn("list", list_index)
        )
        value_cols = values.drop("node", "num_lists").columns
        messages = self.lists.join(values_per_list, ["node", "list"]).select(
            F.inline("edges"), *value_cols
        )
        return messages.withColumnRenamed("neighbour", "node")


@contextmanager
def adjacency(pairs: DataFrame) -> Iterator[Adjacency]:
    """Yield bidirectional adjacency lists for the edges ``node_a, node_b``, partitioned once.

    The lists are cached on top of a materialized copy, from which Spark recovers partitions after
    an executor failure. A high-degree node's lists are spread across partitions.
    """
    attribute_cols = pairs.drop("node_a", "node_b").columns
    bidirectional_expr = "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)"
    edges = materialize(pairs).selectExpr(bidirectional_expr, *attribute_cols)
    num_lists = F.ceil(F.count("*") / NEIGHBOURS_PER_ROW).alias("num_lists")
    list_counts = materialize(edges.groupBy("node").agg(num_lists))
    edges_with_counts = edges.join(force_shuffle_join(list_counts), "node")
    salted_edges = materialize(
        edges_with_counts.withColumn("list", F.expr("pmod(hash(neighbour), num_lists)"))
    )
    adjacency_lists = (
        repartition_for_fanout(salted_edges, ["node", "list"])
        .groupBy("node", "list")
        .agg(F.collect_list(F.struct("neighbour", *attribute_cols)).alias("edges"))
        .sortWithinPartitions("node", "list")
        .persist()
    )
    try:
        yield Adjacency(adjacency_lists, list_counts)
    finally:
        adjacency_lists.unpersist()
