"""Find enough verified edges to connect all near duplicates that share a bucket.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Each member is compared
with one pivot, which resolves a bucket of duplicates in linear time. For members not yet known to
be connected, an exact prefix filter generates the remaining candidate pairs. If there are many, a
sample is verified first, since each new edge eliminates the candidates between the groups it joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, map_arrow_partitions, with_arrow_columns
from reelstats.llm.dedup.similarity import TOLERANCE, Similarity
from reelstats.llm.ragged import Ragged
from reelstats.operators.graph.components import connected_components
from reelstats.operators.joins import join_aggregated, with_suffix
from reelstats.sources.scratch import materialize, materialize_and_count

# The first iteration verifies about max(MIN_PAIRS_PER_STEP, prefix shingle count) pairs and scans
# MATCHES_PER_PAIR shingle matches per pair. Both only affect the order of work, not the result.
MIN_PAIRS_PER_STEP = 250_000
MATCHES_PER_PAIR = 100


def find_shared_buckets(docs: DataFrame) -> DataFrame:
    """Return each colliding ``node``, its shared ``buckets`` and total collisions (``mates``)."""
    members = docs.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg((F.count("*") - 1).alias("mates"))
        .where("mates > 0")
    )
    return (
        join_aggregated(members, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("mates").alias("mates"))
    )


def find_connecting_edges(words: DataFrame, similarity: Similarity) -> DataFrame:
    """Return verified ``node, other`` edges with the same connectivity as all in-bucket edges.

    Each input row has a ``node``, its ``buckets``, its hashed ``words`` and a pivot ``priority``.
    """
    members = words.select("node", "priority", F.explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.max_by("node", "priority").alias("other"))
    pivot_pairs = materialize(
        join_aggregated(members.drop("priority"), pivots, ["bucket"]).where(
            "node != other"
        )
    )
    pivot_edges = _verified(
        pivot_pairs.select("node", "other").distinct(), words, similarity
    )

    best_pivots = pivot_edges.groupBy("node").agg(
        F.max_by("other", "priority").alias("label")
    )
    by_bucket = _with_group(pivot_pairs, best_pivots).groupBy("bucket")
    mixed_buckets = by_bucket.agg(F.expr("min(group) < max(group) AS mixed")).where(
        "mixed"
    )
    unresolved_nodes = (
        join_aggregated(pivot_pairs, mixed_buckets, ["bucket"])
        .select("node")
        .distinct()
    )
    prefixes = _prefixes(
        _with_group(words.join(unresolved_nodes, "node"), best_pivots), similarity
    )
    return _add_cross_group_edges(pivot_edges, prefixes, words, similarity).drop(
        "priority"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node in ``edges``, with one label per connected component."""
    endpoints = edges.selectExpr("other AS team", "explode(array(node, other)) AS node")
    return connected_components(endpoints)


def _add_cross_group_edges(
    edges: DataFrame, prefixes: DataFrame, words: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify growing samples of candidates and merge groups until one pass covers the remainder."""
    prefixes, num_shingles = materialize_and_count(prefixes)
    max_pairs = max(MIN_PAIRS_PER_STEP, num_shingles)
    while True:
        head_fraction = (
            MATCHES_PER_PAIR * max_pairs / max(_count_prefix_matches(prefixes), 1)
        )
        heads = _sample_rows(prefixes.where("in_head"), head_fraction, seed=max_pairs)
        pairs, num_pairs = materialize_and_count(
            _prefix_filter_pairs(prefixes, heads, similarity)
        )
        pair_fraction = max_pairs / max(num_pairs, 1)
        edges = edges.union(
            _verified(
                _sample_rows(pairs, pair_fraction, seed=max_pairs), words, similarity
            )
        )
        if min(head_fraction, pair_fraction) >= 1:
            return edges
        prefixes = materialize(_with_group(prefixes, label_components(edges)))
        max_pairs *= 2


def _sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of the rows by hash. A fraction of 1 or more keeps every row."""
    return rows.where(
        F.pmod(F.xxhash64(F.lit(seed), "*"), F.lit(1 << 52)) < fraction * (1 << 52)
    )


def _with_group(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Set ``group`` to the node's label, or its id if unlabelled. Group members are connected."""
    labelled = rows.join(labels, "node", "left")
    return labelled.withColumn("group", F.coalesce("label", "node")).drop("label")


def _verified(pairs: DataFrame, words: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the near-duplicate ``node, other`` pairs, with the ``priority`` of ``other``."""

    def verify_batch(batch: pa.Array) -> Columns:
        left, right = (Ragged.of_bytes(side, np.uint64) for side in batch.flatten())
        return [list(map(similarity.links, left, right))]

    other_words = words.selectExpr("node AS other", "words AS other_words", "priority")
    with_words = pairs.join(other_words, "other").join(
        words.select("node", "words"), "node"
    )
    compared = with_arrow_columns(
        with_words, F.struct("words", "other_words"), verify_batch, "link boolean"
    )
    return materialize(compared.where("link").select("node", "other", "priority"))


def _prefixes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's prefix: its rarest shingles, one of which any near duplicate must share.

    ``size`` is the text's shingle count, and ``rest`` is the count from this shingle onward in
    ascending frequency order. Shingles unique to one text are dropped. ``in_head`` marks the
    shorter prefix that must overlap for the text to match a longer one.
    """

    def explode_shingles(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for nodes, groups, words in (batch.flatten() for batch in batches):
            shingles = [
                similarity.shingles(row) for row in Ragged.of_bytes(words, np.uint64)
            ]
            sizes = [len(row) for row in shingles]
            repeated = [np.repeat(column, sizes) for column in (nodes, groups, sizes)]
            yield *repeated, np.concatenate(shingles).view(np.int64)

    input_col = F.struct("node", "group", "words")
    schema = "node long, group long, size long, shingle long"
    doc_shingles = materialize(
        map_arrow_partitions(docs, input_col, explode_shingles, schema)
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("uses"))
        .where("uses > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("uses"), F.desc("shingle")
    )
    threshold = similarity.threshold
    remaining_fraction = (F.col("rest") + TOLERANCE) / F.col("size")
    return (
        join_aggregated(doc_shingles, shared_shingles, ["shingle"])
        .select(
            "shingle",
            "node",
            "group",
            "size",
            F.row_number().over(frequency_window).alias("rest"),
        )
        .where(remaining_fraction >= threshold)
        .withColumn("in_head", remaining_fraction >= 2 * threshold / (1 + threshold))
    )


def _count_prefix_matches(prefixes: DataFrame) -> float:
    """Count the matches between prefix shingles and head shingles from a different group."""
    counts = [
        F.count("*").cast("double").alias("texts"),
        F.count_if("in_head").alias("heads"),
    ]
    per_group = prefixes.groupBy("shingle", "group").agg(*counts)
    matches = F.expr("sum(texts) * sum(heads) - sum(texts * heads) AS matches")
    return (
        per_group.groupBy("shingle").agg(matches).agg(F.sum("matches")).first()[0] or 0
    )


def _prefix_filter_pairs(
    prefixes: DataFrame, heads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cross-group ``node, other`` candidate pairs that pass the prefix filter.

    From their rarest common shingle onward, both texts need enough shingles to reach the required
    overlap (Xiao et al., 2008). Heads are joined by group first to avoid within-group pairs.
    """
    min_overlap_ratio = similarity.threshold / (1 + similarity.threshold)
    heads = with_suffix(heads, "_b", keys=["shingle"])
    group_bounds = heads.groupBy("shingle", "group_b").agg(
        F.min("size_b").alias("size_b"), F.max("rest_b").alias("rest_b")
    )
    is_candidate = F.expr("size_b <= size") & (
        F.least("rest", "rest_b") + TOLERANCE
        >= min_overlap_ratio * F.expr("size + size_b")
    )
    return (
        prefixes.join(group_bounds, "shingle")
        .where((F.col("group") != F.col("group_b")) & is_candidate)
        .drop("size_b", "rest_b")
        .join(heads, ["shingle", "group_b"])
        .where(is_candidate & F.expr("size_b < size OR node_b < node"))
        .select("node", F.col("node_b").alias("other"))
        .distinct()
    )
