"""Remove boilerplate lines, such as menus and footers, shared by many documents of a host.

Line frequencies are counted by shuffling hashes rather than text, using only built-in functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import sanitize_text, temp_column_name
from reelstats.llm.quality.expressions import bind_once, total, words_of
from reelstats.operators.joins import join_aggregated
from reelstats.sources.scratch import materialize

# Number of salt values for the skewed join of frequent lines to their documents. Adaptive query
# execution can split the partitions further.
NUM_SALTS = 64

_ROW_KEY_COLUMNS = ("host", "checksum", "copy")


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for boilerplate line removal.

    A line is removed if it occurs in more than ``max_documents`` of a host's documents, regardless
    of host size. Lines of up to ``max_short_words`` words also recur by chance, especially on
    large hosts, so they must additionally occur in more than ``max_share`` of its documents.

    A document with removed lines is flagged as ``depleted`` if it retains fewer than
    ``min_words_left`` words, or less than ``min_share_left`` of its words.
    """

    max_documents: int = 4
    max_share: float = 0.01
    min_words_left: int = 20
    min_share_left: float = 0.3
    max_short_words: int = 2


def remove_frequent_lines(
    docs: DataFrame,
    limits: LineLimits = LineLimits(),
    host: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``clean_text``, ``n_lines_removed``, ``n_words_removed`` and ``depleted``.

    Lines are compared after lowercasing, collapsing whitespace and normalizing numbers. Blank
    lines are preserved. A host's documents that match on every line count once, so duplicate rows
    and exact copies are not mistaken for boilerplate; deduplication is a separate step. Null hosts
    form their own group. A null text is treated as empty and is not flagged as ``depleted``. All
    input rows and columns are returned; columns with an output column's name are overwritten.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    content = sanitize_text(text)
    keyed_docs = docs.withColumn(
        join_key,
        F.struct(
            F.xxhash64(F.col(host).isNull(), host).alias("host"),
            F.xxhash64(content).alias("checksum"),
            # Distribute duplicate texts across tasks to avoid skew.
            F.hash(key).alias("copy"),
        ),
    )
    doc_stats = keyed_docs.select(f"{join_key}.*", _line_stats(content).alias("lines"))
    boilerplate = _flag_boilerplate(materialize(doc_stats), limits).select(
        F.struct(*_ROW_KEY_COLUMNS).alias(join_key),
        F.struct("numbers", "words", "depleted").alias(result_col),
    )
    result = F.col(result_col)
    output_columns = {
        "clean_text": F.nvl2(
            result, _remove_lines(content, result["numbers"]), content
        ),
        "n_lines_removed": F.coalesce(F.array_size(result["numbers"]), F.lit(0)).cast(
            "long"
        ),
        "n_words_removed": F.coalesce(result["words"], F.lit(0)),
        "depleted": F.coalesce(result["depleted"], F.lit(False)),
    }
    joined = keyed_docs.join(boilerplate.hint("shuffle_hash"), join_key, "left")
    return joined.withColumns(output_columns).drop(join_key, result_col)


def _line_stats(text: Column) -> Column:
    """Return the ``hash`` and word count (``words``) of each normalized line."""

    def summarize_line(words: Column) -> Column:
        return F.struct(F.xxhash64(words).alias("hash"), F.size(words).alias("words"))

    lines = F.split(F.regexp_replace(F.lower(text), "[0-9]+", "0"), "\n")
    return F.transform(F.transform(lines, words_of), summarize_line)


def _flag_boilerplate(doc_stats: DataFrame, limits: LineLimits) -> DataFrame:
    """Summarize the lines to remove from each document that contains frequent lines.

    Returns their line ``numbers``, their total ``words`` and the document's ``depleted`` flag.
    """
    doc_stats = doc_stats.withColumns(
        {"content": F.xxhash64("lines.hash"), "all_words": total(F.col("lines.words"))}
    )
    exploded = F.posexplode("lines").alias("number", "line")
    lines = doc_stats.select("*", exploded).select("*", "line.*").where("words > 0")
    frequent_lines = _find_frequent_lines(doc_stats, lines, limits).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    min_words = F.greatest(
        F.lit(limits.min_words_left), limits.min_share_left * F.col("all_words")
    )
    words_removed = total(F.col("removed.words"))
    return (
        lines.withColumn("salt", F.pmod(F.hash(*_ROW_KEY_COLUMNS), F.lit(NUM_SALTS)))
        .join(frequent_lines, ["host", "hash", "salt"], "left_semi")
        .groupBy(*_ROW_KEY_COLUMNS, "all_words")
        .agg(F.collect_set(F.struct("number", "words")).alias("removed"))
        .withColumns({"numbers": F.col("removed.number"), "words": words_removed})
        .withColumn("depleted", F.col("all_words") - F.col("words") < min_words)
    )


def _find_frequent_lines(
    doc_stats: DataFrame, lines: DataFrame, limits: LineLimits
) -> DataFrame:
    """Return the ``host`` and ``hash`` of lines above the frequency limits for their length."""
    host_counts = doc_stats.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    candidates = (
        lines.groupBy("host", "hash", "words")
        .agg(F.count_distinct("content").alias("documents"))
        .where(F.col("documents") > limits.max_documents)
    )
    exceeds_max_share = F.col("documents") > limits.max_share * F.col("host_documents")
    return (
        join_aggregated(candidates, host_counts, ["host"])
        .where((F.col("words") > limits.max_short_words) | exceeds_max_share)
        .select("host", "hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Return ``text`` without the lines at the zero-based ``line_numbers``."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining)
