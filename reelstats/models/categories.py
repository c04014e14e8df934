"""Classify films into categories from their descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.joins import repartition_for_fanout
from reelstats.operators.ranking import ranking_order, top_per_group
from reelstats.plans.catalogue import category_links
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables

# Smoothing strength: at this many films, a word's category distribution has the same weight as the
# global prior. This stops rare words, such as names, from dominating the prediction.
PRIOR_FILMS = 60
# Sum log evidence as fixed-point integers so that near ties do not depend on row order.
EVIDENCE_SCALE = 1_000_000


def film_category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each film's category from its description, to label new films and flag wrong labels.

    Uses naive Bayes over the distinct words of the full description. Predictions are leave-one-out
    to avoid label leakage: the model is count-based, so subtracting a film's own counts gives
    exactly the model trained on all other films.
    """
    tables = open_tables(spark, source)
    labels = (
        category_links(tables)
        .groupBy("film_id")
        .agg(F.collect_list("category_name").alias("labels"))
    )
    # Add an empty token to every film so that it gets a score for every category.
    word_expr = r"explode(array_union(split(lower(description), '\\P{L}+'), array('')))"
    words = materialize(
        repartition_for_fanout(
            tables.read("film", "film_id", "description"), ["film_id"]
        )
        .where(F.col("description").rlike("[A-Za-z]"))
        .join(labels, "film_id", "left")
        .selectExpr(
            "film_id", "coalesce(labels, array()) AS labels", f"{word_expr} AS word"
        )
    )
    films = words.where("word = ''")
    predictions = top_per_group(
        _score_labels(words), ["film_id"], ranking_order("score", "label"), 1
    )
    return films.join(predictions, "film_id", "left").selectExpr(
        "film_id", "size(labels) > 0 AS is_labelled", "label AS predicted_category"
    )


def _score_labels(words: DataFrame) -> DataFrame:
    """Return ``film_id, label, score`` for every label assigned to at least one other film."""
    labelled = words.withColumn("label", F.explode("labels"))
    word_counts = materialize(labelled.groupBy("label", "word").count())
    label_sizes = word_counts.where("word = ''").selectExpr(
        "label", "count AS label_size"
    )
    total = label_sizes.agg(F.sum("label_size")).scalar()
    model = materialize(
        word_counts.join(label_sizes, "label").withColumn("total", total)
    )
    evidence_expr = (
        f"bigint({EVIDENCE_SCALE} * log1p((count - own) / ({PRIOR_FILMS} * prior)))"
    )
    return (
        words.join(model, "word")
        .withColumn("own", F.expr("int(array_contains(labels, label))"))
        .where("count > own")
        .withColumn("prior", F.expr("(label_size - own) / (total - size(labels))"))
        .groupBy("film_id", "label")
        .agg(
            F.expr(
                f"log(max(prior)) + sum({evidence_expr}) / {EVIDENCE_SCALE} AS score"
            )
        )
    )
