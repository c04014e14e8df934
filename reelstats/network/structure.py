"""Analysis of the co-star graph, in which two actors are adjacent if they share a film.

Each job returns one row per actor, including actors with no films or co-stars.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.graph.communities import detect_communities
from reelstats.operators.graph.components import connected_components
from reelstats.operators.graph.distances import hop_distances
from reelstats.operators.graph.pagerank import pagerank
from reelstats.operators.joins import join_aggregated, force_shuffle_join
from reelstats.operators.ranking import ranking_order
from reelstats.plans.catalogue import actor_film_pairs
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def costar_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of the co-star graph.

    Each component is identified by its smallest actor id.
    """
    actors, casts = _load_actor_graph(spark, source)
    return _assign_group_ids(actors, connected_components(casts), "component")


def actor_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Detect communities of actors who work with each other far more than with other actors.

    Each community is identified by its smallest actor id. Edges from small casts have more weight
    than those from large casts. ``inside_share`` is the fraction of an actor's edge weight within
    their community; it is null for actors with no co-stars, who form singleton communities.
    """
    actors, casts = _load_actor_graph(spark, source)
    return _assign_group_ids(
        actors, detect_communities(casts), "community", "inside_share"
    )


def actor_influence(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph.

    Edges are unweighted, regardless of the number of shared films. Each score has a relative error
    of at most ``tolerance``, and the exact scores sum to 1.
    """
    actors, casts = _load_actor_graph(spark, source)
    return pagerank(actors, casts, damping, tolerance).toDF(
        "actor_id", "num_costars", "influence"
    )


def actor_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films.

    Ties for most films are broken by smallest id. ``degrees`` is null for unreachable actors.
    """
    actors, casts = _load_actor_graph(spark, source)
    casts = materialize(casts)
    start_node = (
        casts.groupBy("node").count().orderBy(ranking_order("count", "node")).limit(1)
    )
    return actors.join(hop_distances(casts, start_node), "node", "left").toDF(
        "actor_id", "degrees"
    )


def _load_actor_graph(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Load actors as nodes and actor-film pairs as ``node, team`` memberships."""
    tables = open_tables(spark, source)
    return tables.read("actor", "actor_id").toDF("node"), actor_film_pairs(tables).toDF(
        "node", "team"
    )


def _assign_group_ids(
    actors: DataFrame, labels: DataFrame, prefix: str, *extra_cols: str
) -> DataFrame:
    """Return ``actor_id, <prefix>_id, <prefix>_size``; unlabelled actors form singleton groups."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    assignments = join_aggregated(force_shuffle_join(labels), groups, ["label"])
    return actors.join(force_shuffle_join(assignments), "node", "left").selectExpr(
        "node AS actor_id",
        f"coalesce(first, node) AS {prefix}_id",
        f"coalesce(size, 1) AS {prefix}_size",
        *extra_cols,
    )
