"""Film recommendations from ALS latent factors, in time linear in the number of rentals."""

import math

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.clock import add_days
from reelstats.operators.joins import force_shuffle_join, get_shuffle_partitions
from reelstats.operators.ranking import ranking_order
from reelstats.operators.running import running_count, with_running_aggregates
from reelstats.plans.catalogue import film_copies
from reelstats.plans.rentals import latest_rental_date
from reelstats.sources.scratch import materialize, materialize_and_count
from reelstats.sources.tables import Source, open_tables

# Split long position ranges into chunks of this size to avoid skewing a single task.
POSITIONS_PER_ROW = 1000
# Each ALS task holds one block of the history, and the factors it references, in memory.
ROWS_PER_BLOCK = 8_000_000

_OUTPUT_SCHEMA = "customer_id bigint, list_position int, film_id bigint, score double"


def film_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    n: int = 10,
    holdout_days: int = 60,
    num_factors: int = 16,
    num_groups: int = 64,
    confidence: float = 4.0,
    penalty: float = 0.4,
    iterations: int = 6,
) -> DataFrame:
    """Recommend films that each customer has not yet rented, based on rental history.

    Implicit-feedback ALS learns ``num_factors`` latent factors per customer and film. It runs for
    ``iterations`` with regularization ``penalty``, weighting a rented film ``1 + confidence`` times
    as much as an unrented one. Customers are then grouped by their most similar anchor film, where
    the anchors are the ``num_groups`` most rented films. All films are ranked against each group's
    centroid, and each customer gets the top ``n`` of that ranking that they have not rented.

    The last ``holdout_days`` are excluded from the history for evaluation; use 0 for production
    recommendations.
    """
    tables = open_tables(spark, source)
    history, num_rows = materialize_and_count(
        tables.read("rental", "inventory_id", "customer_id", "rental_date")
        .where(
            F.col("rental_date") < add_days(latest_rental_date(tables), -holdout_days)
        )
        .join(film_copies(tables), "inventory_id")
        .select("customer_id", "film_id")
        .distinct()
        .join(tables.read("rental_customer", "customer_id"), "customer_id")
    )
    if not num_rows:
        return spark.createDataFrame([], _OUTPUT_SCHEMA)

    customers = _index_keys(history, "customer_id", "user")
    films = _index_keys(history, "film_id", "item")
    interactions = history.join(customers, "customer_id").join(
        films.drop("count"), "film_id"
    )
    als = ALS(
        rank=num_factors, maxIter=iterations, regParam=penalty, alpha=confidence, seed=0
    )
    als = als.setImplicitPrefs(True).setNumBlocks(_num_blocks(history, num_rows))
    model = als.fit(interactions.selectExpr("user", "item", "1F AS rating"))
    item_factors = materialize(
        films.join(model.itemFactors.toDF("item", "traits"), "item")
    )
    user_factors = customers.join(model.userFactors.toDF("user", "taste"), "user")

    members = materialize(
        _assign_nearest_anchor(
            user_factors, item_factors.where(F.col("item") <= num_groups)
        )
    )
    return _first_unseen(
        members,
        _rank_films_per_group(members, item_factors, num_factors, n),
        history,
        n,
    )


def _num_blocks(history: DataFrame, num_rows: int) -> int:
    """Choose one ALS block per core, up to the shuffle partition count, or more if memory requires.

    Each ALS iteration sends a customer's factors to every block that contains one of their films,
    and vice versa, so more blocks mean more shuffle data per rental.
    """
    cores = history.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, get_shuffle_partitions(history)),
        math.ceil(num_rows / ROWS_PER_BLOCK),
    )


def _index_keys(history: DataFrame, key: str, number: str) -> DataFrame:
    """Count rows per key and index the keys by descending ``count``, as ALS requires 32-bit ids."""
    counts = history.groupBy(key).count()
    order = ranking_order("count", key)
    return materialize(
        with_running_aggregates(counts, [], order, **{number: running_count()})
    )


def _assign_nearest_anchor(user_factors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add ``group``, the index of the anchor film with the highest cosine similarity to the user."""
    anchor_vectors = np.array([row.traits for row in anchors.orderBy("item").collect()])
    anchor_vectors /= np.linalg.norm(anchor_vectors, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )
    similarities = F.transform(
        _matrix_literal(anchor_vectors),
        lambda vector, group: F.struct(
            _dot_product(vector, "taste"), group.alias("group")
        ),
    )
    return user_factors.withColumn("group", F.array_max(similarities)["group"])


def _rank_films_per_group(
    members: DataFrame, item_factors: DataFrame, num_factors: int, n: int
) -> DataFrame:
    """Return ``group, film_id, score, position``, ranked to the depth any group member could need."""
    means = [
        F.avg(F.try_divide(F.col("taste")[i], "length")) for i in range(num_factors)
    ]
    with_norms = members.withColumn("length", F.sqrt(_dot_product("taste", "taste")))
    centroids = with_norms.groupBy("group").agg(*means).fillna(0.0).collect()
    scores = F.zip_with(
        F.lit([centroid.group for centroid in centroids]),
        _matrix_literal(np.array([centroid[1:] for centroid in centroids])),
        lambda group, vector: F.struct(
            group.alias("group"), _dot_product(vector, "traits").alias("score")
        ),
    )
    depths = members.groupBy("group").agg((F.max("count") + n).alias("depth"))
    candidates = materialize(
        _prune_low_scores(item_factors.select("film_id", F.inline(scores)), depths)
    )
    order = ranking_order("score", "film_id")
    return materialize(
        with_running_aggregates(candidates, ["group"], order, position=running_count())
    )


def _prune_low_scores(scored: DataFrame, depths: DataFrame) -> DataFrame:
    """Keep at least the top ``depth`` scores per group, including ties.

    Scores are counted in logarithmic buckets with a relative width of about 1/8. A bucket is kept
    if fewer than ``depth`` scores fall in higher buckets. Only the bucket counts are shuffled.
    """
    bucketed = scored.withColumn(
        "band", F.expr("sign(score) * floor(8 * log1p(abs(score) * 1e100))")
    )
    num_above_expr = "sum(count) OVER (PARTITION BY group ORDER BY band DESC) - count"
    thresholds = (
        bucketed.groupBy("group", "band")
        .count()
        .withColumn("above", F.expr(num_above_expr))
        .join(depths, "group")
        .where("above < depth")
        .groupBy("group")
        .agg(F.min("band").alias("lowest"))
    )
    return (
        bucketed.join(F.broadcast(thresholds), "group")
        .where("band >= lowest")
        .select(scored.columns)
    )


def _first_unseen(
    members: DataFrame, rankings: DataFrame, history: DataFrame, n: int
) -> DataFrame:
    """Return each customer's top ``n`` unrented films from their group's ranking.

    For a customer who rented ``count`` films, only the top ``count + n`` need to be checked.
    """
    members = members.selectExpr("customer_id", "group", f"count + {n} AS depth")
    seen_positions = (
        history.join(members, "customer_id")
        .join(rankings, ["group", "film_id"])
        .where("position <= depth")
        .withColumn("first", F.expr(f"position - (position - 1) % {POSITIONS_PER_ROW}"))
        .groupBy("customer_id", "first")
        .agg(F.collect_list("position").alias("seen"))
    )
    chunk_expr = f"sequence(first, least(first + {POSITIONS_PER_ROW} - 1, depth))"
    unseen_expr = f"slice(array_except({chunk_expr}, coalesce(seen, array())), 1, {n})"
    return (
        members.withColumn(
            "first", F.expr(f"explode(sequence(1, depth, {POSITIONS_PER_ROW}))")
        )
        .join(force_shuffle_join(seen_positions), ["customer_id", "first"], "left")
        .withColumn("unseen", F.expr(unseen_expr))
        .groupBy("customer_id", "group")
        .agg(
            F.expr(
                f"slice(sort_array(flatten(collect_list(unseen))), 1, {n}) AS listed"
            )
        )
        .selectExpr("customer_id", "group", "posexplode(listed) AS (place, position)")
        .join(rankings, ["group", "position"])
        .selectExpr("customer_id", "place + 1 AS list_position", "film_id", "score")
    )


def _matrix_literal(matrix: np.ndarray) -> Column:
    return F.from_json(F.lit(str(matrix.tolist())), "array<array<double>>")


def _dot_product(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
