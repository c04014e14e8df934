"""An exact edit-distance self-join by segment matching (Li et al., Pass-Join, VLDB 2011).

If a string is split into k + 1 segments, k edits leave at least one intact at nearly the same
position, so only strings in a bucket that shares a segment need to be compared. Titles follow
templates, however, and common segments such as "and the" produce skewed buckets. Two matching
strings are still within k edits after their shared segment is removed, so skewed buckets are split
recursively until every bucket is small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import repartition_for_fanout, union_all, with_suffix
from reelstats.operators.pairs import self_join_within_groups
from reelstats.sources.scratch import materialize, materialize_and_count

CROWDED_BUCKET = 128


def edit_distance_self_join(
    rows: DataFrame, id_col: str, text: str, max_edits: int
) -> DataFrame:
    """Return all pairs ``<id_col>_a < <id_col>_b`` within ``max_edits``, with their ``distance``.

    An edit inserts, deletes or replaces one code point. Texts are deduplicated before the search.
    """
    rows = materialize(
        rows.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    )
    distinct_texts = materialize(rows.groupBy("text").agg(F.min("id").alias("id")))
    fuzzy_matches = (
        _find_candidate_pairs(distinct_texts, max_edits)
        .join(with_suffix(distinct_texts, "_a"), "id_a")
        .join(with_suffix(distinct_texts, "_b"), "id_b")
        .select(
            "text_a",
            "text_b",
            F.levenshtein("text_a", "text_b", max_edits).alias("distance"),
        )
        .where("distance > 0")
        .join(with_suffix(rows, "_a"), "text_a")
        .join(with_suffix(rows, "_b"), "text_b")
    )
    exact_matches = (
        self_join_within_groups(rows, ["text"])
        .where("id_a < id_b")
        .withColumn("distance", F.lit(0))
    )
    output_cols = [
        F.least("id_a", "id_b").alias(f"{id_col}_a"),
        F.greatest("id_a", "id_b").alias(f"{id_col}_b"),
        "distance",
    ]
    return fuzzy_matches.select(output_cols).unionByName(
        exact_matches.select(output_cols)
    )


def _find_candidate_pairs(distinct_texts: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct candidate pairs ``id_a < id_b``, a superset of those within ``max_edits``.

    Each text gets one entry as the shorter side of a pair, and one per possible length of a
    shorter match. ``width`` is the length of the shorter side's ``rest``.
    """
    length_diff = F.explode(F.lit([None, *range(max_edits + 1)]))
    entries = distinct_texts.withColumn("excess", length_diff).selectExpr(
        "id",
        "excess IS NULL AS is_shorter",
        "0L AS bucket",
        "text AS rest",
        "length(text) - coalesce(excess, 0) AS width",
    )
    entries = repartition_for_fanout(entries.where("width >= 0"), ["id"])
    unskewed_entries = []
    while True:
        entries = materialize(_explode_segments(entries, max_edits))
        skewed_buckets, num_skewed = materialize_and_count(
            _find_skewed_buckets(entries, max_edits)
        )
        if not num_skewed:
            break
        unskewed_entries.append(entries.join(skewed_buckets, "bucket", "left_anti"))
        entries = entries.join(skewed_buckets, "bucket", "left_semi").distinct()
    return (
        self_join_within_groups(
            union_all([*unskewed_entries, entries]),
            ["bucket"],
            "is_shorter",
            "NOT is_shorter",
        )
        .where(f"id_a != id_b AND levenshtein(rest_a, rest_b, {max_edits}) >= 0")
        .selectExpr("least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b")
        .distinct()
    )


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one entry per segment and position, moving the segment from ``rest`` to the bucket hash.

    In the longer text, segment i only needs to be checked at positions where at most i edits
    precede it and the remaining edits follow it.
    """
    edits_after = f"({max_edits} - segment)"
    shifts = f"""sequence(greatest(-segment, length(rest) - width - {edits_after}),
                          least(segment, length(rest) - width + {edits_after}))"""
    return (
        entries.withColumn("segment", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("shift", F.expr(f"explode(if(is_shorter, array(0), {shifts}))"))
        .withColumn("offset", F.expr(f"int(width * segment div {max_edits + 1})"))
        .withColumn(
            "size", F.expr(f"int(width * (segment + 1) div {max_edits + 1}) - offset")
        )
        .where("offset + shift >= 0 AND offset + shift + size <= length(rest)")
        .selectExpr(
            "id",
            "is_shorter",
            "xxhash64(bucket, width, segment, substr(rest, offset + shift + 1, size)) AS bucket",
            "left(rest, offset + shift) || substr(rest, offset + shift + size + 1) AS rest",
            "width - size AS width",
        )
    )


def _find_skewed_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return buckets with many entries on both join sides and enough text left to split again."""
    smaller_side_count = F.least(
        F.count_if("is_shorter"), F.count_if(~F.col("is_shorter"))
    )
    return (
        entries.where(F.col("width") > max_edits)
        .groupBy("bucket")
        .agg(smaller_side_count.alias("smaller_side"))
        .where(F.col("smaller_side") > CROWDED_BUCKET)
        .select("bucket")
    )
