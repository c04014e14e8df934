"""Cluster near-duplicate documents into classes: connected components of the similarity graph.

Documents with identical words are deduplicated first, so each copy costs only one row. Only texts
that share an Order MinHash bucket with another text are re-read and aligned.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import (
    Columns,
    sanitize_text,
    temp_column_name,
    with_arrow_columns,
)
from reelstats.llm.dedup.links import (
    label_components,
    find_connecting_edges,
    find_shared_buckets,
)
from reelstats.llm.dedup.similarity import Similarity, hash_words, label_occurrences
from reelstats.llm.dedup.sketches import OrderMinHash
from reelstats.llm.words import hash_windows
from reelstats.operators.joins import join_aggregated
from reelstats.sources.scratch import materialize


def near_duplicate_classes(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    sketch: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for each input row.

    ``class_id`` is the smallest integer id in the class, and is null only if all its ids are null.
    Texts shorter than one shingle are grouped by identical words, and texts without words by exact
    match; null text is treated as empty. Long texts are compared in full. Repeated rows count as
    duplicates, and rows that share an id are each clustered by their own text. Other columns are
    ignored.
    """
    rows_df, classes_df = _cluster_duplicates(
        docs_df, similarity, sketch, id_col, text_col
    )
    return rows_df.join(classes_df, "fingerprint").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    sketch: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id from each class of :func:`near_duplicate_classes`."""
    _, classes_df = _cluster_duplicates(docs_df, similarity, sketch, id_col, text_col)
    join_key = temp_column_name()
    representatives_df = classes_df.where("leads").select(
        F.col("address").alias(join_key)
    )
    matched_df = docs_df.withColumn(join_key, _row_key(id_col, text_col)).join(
        representatives_df.hint("shuffle_hash"), join_key, "left_semi"
    )
    return matched_df.dropDuplicates([join_key]).drop(join_key)


def _cluster_duplicates(
    docs_df: DataFrame,
    similarity: Similarity,
    sketch: OrderMinHash,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``fingerprint``, and each fingerprint's class and first row's key."""
    keyed_df = docs_df.select(
        F.col(id_col).alias("doc_id"),
        _row_key(id_col, text_col).alias("address"),
        sanitize_text(text_col).alias("text"),
    )
    rows_df = materialize(_with_sketches(keyed_df, similarity, sketch).drop("text"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "address")
    texts_df = materialize(
        rows_df.groupBy("fingerprint")
        .agg(
            F.min(sort_key).alias("first_row"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges_df = find_connecting_edges(_find_candidates(texts_df, keyed_df), similarity)
    components_df = materialize(
        texts_df.drop("buckets")
        .join(label_components(edges_df), "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    representatives_df = components_df.groupBy("label").agg(
        F.min("first_row").alias("leader"), F.sum("copies").alias("class_size")
    )
    return rows_df, join_aggregated(
        components_df, representatives_df, ["label"]
    ).selectExpr(
        "fingerprint",
        "first_row.address",
        "first_row = leader AS leads",
        "leader.doc_id AS class_id",
        "class_size",
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and text checksum to distinguish rows that share an id."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(sanitize_text(text_col)).alias("checksum")
    )


def _with_sketches(
    docs_df: DataFrame, similarity: Similarity, sketch: OrderMinHash
) -> DataFrame:
    """Add a 128-bit ``fingerprint`` of each text's words and its Order MinHash ``buckets``."""

    def sketch_batch(texts: pa.Array) -> Columns:
        word_hashes = hash_words(texts)
        contents = (
            row if len(row) else text.as_buffer()
            for row, text in zip(word_hashes, texts)
        )
        shingles = map(
            label_occurrences, hash_windows(word_hashes, similarity.shingle_words)
        )
        return [
            list(map(xxhash.xxh3_128_digest, contents)),
            list(map(sketch.buckets, shingles)),
        ]

    return with_arrow_columns(
        docs_df, F.col("text"), sketch_batch, "fingerprint binary, buckets array<long>"
    )


def _find_candidates(texts_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Return ``node, buckets, priority, words`` for texts that share a bucket.

    The text with the most bucket collisions is most likely the original, so it is the best pivot.
    """
    priority = F.shiftleft("mates", 20) + F.pmod(
        F.xxhash64("fingerprint"), F.lit(1 << 20)
    )
    candidates_df = (
        find_shared_buckets(texts_df)
        .join(texts_df.drop("buckets"), "node")
        .select("node", "buckets", "first_row.address", priority.alias("priority"))
    )
    matched_df = docs_df.join(
        candidates_df.hint("shuffle_hash"), "address"
    ).dropDuplicates(["address"])
    hashed_df = with_arrow_columns(
        matched_df,
        F.col("text"),
        lambda texts: [hash_words(texts).to_binary()],
        "words binary",
    )
    return materialize(hashed_df.select("node", "buckets", "priority", "words"))
