"""Detection of likely duplicate actor and film records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import full_name, normalize_name
from reelstats.operators.edit_distance import edit_distance_self_join
from reelstats.operators.joins import join_null_safe, join_aggregated
from reelstats.sources.scratch import materialize
from reelstats.sources.tables import Source, open_tables


def actor_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find actors whose names match after normalizing case, whitespace and Unicode form.

    ``group_id`` is the smallest actor id in the group. ``num_identical`` counts the actors with
    exactly this first and last name. Rankings by name merge those and keep other variants separate.
    """
    actors = open_tables(spark, source).read("actor")
    name_columns = ["first_name", "last_name"]
    name_variants = materialize(
        actors.groupBy(name_columns)
        .agg(F.count("*").alias("num_identical"), F.min("actor_id").alias("first_id"))
        .withColumn("plain_name", normalize_name(full_name()))
    )
    duplicate_groups = (
        name_variants.groupBy("plain_name")
        .agg(
            F.min("first_id").alias("group_id"),
            F.sum("num_identical").alias("group_size"),
        )
        .where("plain_name != '' AND group_size > 1")
    )
    collisions = join_null_safe(
        actors,
        join_aggregated(name_variants, duplicate_groups, ["plain_name"]),
        name_columns,
    )
    return collisions.select("actor_id", "group_id", "group_size", "num_identical")


def near_duplicate_titles(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Find all pairs of films whose titles are within an edit distance of ``max_edits``.

    Case and leading or trailing spaces are ignored. Films with a null or blank title are excluded.
    """
    films = open_tables(spark, source).read("film", "film_id", "title")
    normalized_films = films.withColumn("title", F.trim(F.lower("title"))).where(
        "title != ''"
    )
    return edit_distance_self_join(normalized_films, "film_id", "title", max_edits)
