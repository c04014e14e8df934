"""Customer segmentation using k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.joins import join_null_safe
from reelstats.plans.catalogue import copy_categories
from reelstats.sources.scratch import materialize_and_count
from reelstats.sources.tables import Source, Tables, open_tables

_log = logging.getLogger(__name__)


def customer_taste_segments(
    spark: SparkSession,
    source: Source,
    *,
    num_segments: int = 8,
    num_starts: int = 3,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster customers into segments by the mix of categories they rent.

    A customer's profile holds the share of their rentals for each category name. K-means can
    converge to a poor local optimum, so the lowest-cost model of ``num_starts`` seeded runs is
    used, with a warning if it reached ``max_iterations``. ``distance`` is the Euclidean distance
    from the profile to its segment's centroid.
    """
    tables = open_tables(spark, source)
    # The unpartitioned window only processes one row per category name.
    categories, num_categories = materialize_and_count(
        tables.read("category", "name")
        .select(F.col("name").alias("category_name"))
        .distinct()
        .withColumn("axis", F.row_number().over(Window.orderBy("category_name")) - 1)
    )
    profiles, num_profiles = materialize_and_count(
        _build_customer_profiles(tables, categories, num_categories)
    )
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    if num_profiles:
        kmeans = KMeans(k=num_segments, initSteps=3, maxIter=max_iterations, tol=1e-3)
        models = [
            kmeans.fit(vectors, {kmeans.seed: seed}) for seed in range(num_starts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= max_iterations:
            _log.warning(
                "the segments had not settled before iteration %d", max_iterations
            )
        assignments = best_model.setPredictionCol("segment").transform(vectors)
    else:
        assignments = vectors.withColumn("segment", F.lit(0))

    centroid = F.array([F.avg(F.col("profile")[i]) for i in range(num_categories)])
    centroids = assignments.groupBy("segment").agg(
        centroid.cast("array<double>").alias("mean")
    )
    squared_diffs = "zip_with(profile, mean, (own, usual) -> pow(own - usual, 2))"
    # Safe to broadcast: there are at most ``num_segments`` centroids.
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "customer_id",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _build_customer_profiles(
    tables: Tables, categories: DataFrame, num_categories: int
) -> DataFrame:
    copies = join_null_safe(copy_categories(tables), categories, ["category_name"])
    shares = ", ".join(
        f"count_if(axis = {i}) / count(*)" for i in range(num_categories)
    )
    return (
        tables.read("rental", "inventory_id", "customer_id")
        .join(copies, "inventory_id")
        .groupBy("customer_id")
        .agg(F.expr(f"array({shares})").cast("array<double>").alias("profile"))
        .join(tables.read("rental_customer", "customer_id"), "customer_id")
    )
