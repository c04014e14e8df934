"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones, and update ``n_chars`` when the
text changes. Null text is treated as empty, and the quality rules reject both. Duplicate rows are
filtered identically and reduced to one row by deduplication. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import dedup, jobs, quality, secret_scan
from reelstats.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a quality classifier on the labelled ``docs`` and drop low-scoring documents."""
    labels = jobs.training_labels(spark, folder)
    model = quality.fit_quality_model(quality.with_statistics(docs), labels)
    scored = quality.with_quality_score(
        quality.with_statistics(_nest_columns(docs)), model
    )
    return _unnest_columns(scored.where(F.col("score") >= jobs.MIN_QUALITY_SCORE))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    checked = quality.apply_quality_rules(
        _nest_columns(docs), host="doc.source", key="doc.doc_id"
    )
    return _unnest_columns(checked.where("kept"), new_text="clean_text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _unnest_columns(
        secret_scan.redact_secrets(_nest_columns(docs)), new_text="redacted"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return jobs.packing_report(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the other columns in ``doc`` so results cannot overwrite them."""
    return docs.select(F.struct("*").withField("text", F.lit(0)).alias("doc"), "text")


def _unnest_columns(df: DataFrame, new_text: str | None = None) -> DataFrame:
    columns = {name: F.col("doc")[name] for name in df.schema["doc"].dataType.names}
    columns["text"] = F.when(F.col("text").isNotNull(), F.col(new_text or "text"))
    if new_text and "n_chars" in columns:
        changed = F.col(new_text) != F.col("text")
        columns["n_chars"] = F.when(changed, F.length(new_text)).otherwise(
            columns["n_chars"]
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))
