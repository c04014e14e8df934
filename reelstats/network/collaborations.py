"""Actor co-occurrence and film similarity by cast. Duplicate actor-film pairs count once."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators.cooccurrence import find_cooccurring_pairs
from reelstats.operators.joins import join_aggregated
from reelstats.operators.set_similarity import set_similarity_self_join
from reelstats.plans.catalogue import actor_film_pairs
from reelstats.plans.rentals import rentals_per_film
from reelstats.sources.tables import Source, open_tables


def costar_pairs(
    spark: SparkSession, source: Source, *, min_films: int = 2
) -> DataFrame:
    """Find actor pairs sharing at least ``min_films`` films, with the total rentals of those films.

    All films are included, regardless of cast size.
    """
    tables = open_tables(spark, source)
    credits = join_aggregated(
        actor_film_pairs(tables), rentals_per_film(tables), ["film_id"], "left"
    )
    pairs = find_cooccurring_pairs(
        credits.fillna(0), "film_id", "actor_id", "num_rentals", min_films
    )
    return pairs.withColumnRenamed("num_shared", "num_films")


def similar_films_by_cast(
    spark: SparkSession,
    source: Source,
    *,
    min_similarity: float = 0.7,
    min_cast: int = 3
) -> DataFrame:
    """Find all pairs of films with nearly the same cast, such as sequels and reissues.

    ``similarity`` is the Jaccard similarity of the two casts.
    """
    casts = actor_film_pairs(open_tables(spark, source))
    return set_similarity_self_join(
        casts, "film_id", "actor_id", min_similarity, min_cast
    )
