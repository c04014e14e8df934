"""An exact Jaccard self-join by prefix filtering (Xiao et al., PPJoin, WWW 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import join_aggregated
from reelstats.operators.pairs import self_join_within_groups
from reelstats.operators.running import running_count, with_running_aggregates
from reelstats.sources.scratch import materialize


def set_similarity_self_join(
    members: DataFrame,
    set_col: str,
    element_col: str,
    min_similarity: float,
    min_size: int = 1,
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``min_similarity``.

    Returns pairs ``<set_col>_a < <set_col>_b`` with ``num_shared`` and ``similarity``. ``members``
    must have distinct rows without nulls. With each set's elements ordered rarest first, two
    similar sets must share an element in their prefixes. Joining only the prefixes excludes
    frequent elements from candidate generation; candidates are then verified against the full
    sets. Sets are stored as one row per element throughout, so they can be of any size.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    id_a, id_b = f"{set_col}_a", f"{set_col}_b"

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def union_size(overlap: Column) -> Column:
        return F.col("size_a") + F.col("size_b") - overlap

    members = materialize(members.select(set_col, element_col))
    ranked = _rank_elements_by_rarity(members, set_col, element_col, min_size)
    prefixes = materialize(
        ranked.where(meets_threshold(F.col("remaining"), F.col("size")))
    )
    max_overlap = F.least("remaining_a", "remaining_b")
    candidates = (
        self_join_within_groups(prefixes, [element_col])
        .where(
            (F.col(id_a) < F.col(id_b))
            & meets_threshold(max_overlap, union_size(max_overlap))
        )
        .select(id_a, id_b, "size_a", "size_b")
        .distinct()
    )
    overlap = F.col("num_shared")
    return (
        candidates.join(members.withColumnRenamed(set_col, id_a), id_a)
        .join(members.withColumnRenamed(set_col, id_b), [id_b, element_col])
        .groupBy(id_a, id_b, "size_a", "size_b")
        .agg(F.count("*").alias("num_shared"))
        .where(meets_threshold(overlap, union_size(overlap)))
        .select(
            id_a,
            id_b,
            "num_shared",
            (overlap / union_size(overlap)).alias("similarity"),
        )
    )


def _rank_elements_by_rarity(
    members: DataFrame, set_col: str, element_col: str, min_size: int
) -> DataFrame:
    """Add the set ``size`` and ``remaining``, the inclusive suffix length in rarest-first order."""
    set_sizes = members.groupBy(set_col).agg(F.count("*").alias("size"))
    frequencies = members.groupBy(element_col).agg(F.count("*").alias("frequency"))
    with_sizes = join_aggregated(
        members, set_sizes.where(F.col("size") >= min_size), [set_col]
    )
    frequency_order = [F.desc("frequency"), element_col]
    return with_running_aggregates(
        join_aggregated(with_sizes, frequencies, [element_col]),
        [set_col],
        frequency_order,
        remaining=running_count(),
    )
