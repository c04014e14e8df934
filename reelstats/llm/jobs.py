"""Jobs that run the operators with production settings on a folder of Parquet tables.

Each job returns a compact report, with long outputs such as token ids replaced by digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    bpe,
    chat,
    dedup,
    licenses,
    lm,
    packing,
    quality,
    search,
    secret_scan,
)
from reelstats.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.7


def read_table(spark: SparkSession, folder: str | os.PathLike, table: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{table}.parquet")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    vocabulary = _load_vocabulary(tokenizer, "word_bpe_49k.json")
    return bpe.round_trip(docs, vocabulary, bpe.build_lexicon(docs, vocabulary)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_report(read_table(spark, folder, "documents"), tokenizer)


def packing_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize, split and pack ``docs``, replacing each piece's token ids with a checksum."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), _load_vocabulary(tokenizer, "byte_bpe_50k.json")
    )
    pieces = packing.cut_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(
        pieces, SEQUENCE_TOKENS, order=("doc_id", "piece", "ids_crc32")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", _is_holdout(parts=7).alias("held_out"), "text"
    )
    model = lm.train_language_model(docs.where("NOT held_out"))
    return lm.score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.word_counts.num_uses).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five 8-bit quantized vectors by inner product for every fiftieth id."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"), scale=256)
    return search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    docs = read_table(spark, folder, "documents")
    features = materialize(quality.with_statistics(docs).select("doc_id", "statistics"))
    model = quality.fit_quality_model(features, training_labels(spark, folder))
    return quality.with_quality_score(features, model).select(
        "doc_id",
        _is_holdout(parts=4).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, holding out a quarter to evaluate the classifier."""
    return read_table(spark, folder, "labels").where(~_is_holdout(parts=4))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses. The ``base`` columns cover only bare mentions."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    mentions = F.filter("detections", lambda detection: detection["kind"] == "mention")
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("detections")).alias("labels"),
        "score",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it passes the filter."""
    return quality.apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest document id."""
    clusters = dedup.near_duplicate_classes(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "class_id")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's training text and loss mask, splitting very long ones."""
    conversations = chat.gather_turns(read_table(spark, folder, "conversations"))
    return chat.with_formatted_text(conversations).drop("turns")


def formatting_report(records: DataFrame) -> DataFrame:
    """Format each ``conv_id, part, record`` row, then parse the text back and digest the result."""
    formatted = chat.with_formatted_text(chat.with_turns(records).drop("record")).drop(
        "turns"
    )
    return chat.digest_conversations(chat.with_parsed_text(formatted))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_kinds = secret_scan.PATTERN_KINDS
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(secret_scan.format_spans(filter_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
    )


def _is_holdout(parts: int) -> Column:
    """Flag ids in one of ``parts`` hash buckets as the holdout set. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % parts).eqNullSafe(2)


def _load_vocabulary(path: str | None, default_name: str) -> bpe.Vocabulary:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer file, or set TOKENIZER_DIR to {default_name}'s folder"
        )
    return bpe.Vocabulary.from_file(
        path or Path(os.environ["TOKENIZER_DIR"], default_name)
    )
