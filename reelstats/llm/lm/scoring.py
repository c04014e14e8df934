"""Train a context-mixing model and a unigram baseline on a corpus, and score texts with both.

Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended to each.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import (
    Columns,
    map_arrow_partitions,
    sanitize_text,
    with_arrow_columns,
)
from reelstats.llm.counting import WordCounts
from reelstats.llm.lm.contexts import ContextPredictors, Stream, counts_to_log_odds
from reelstats.llm.lm.mixing import iter_blocks, code_lengths
from reelstats.llm.ragged import Ragged
from reelstats.llm.words import SPACE, Words, split_words
from reelstats.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_SLOTS_PER_WORD = 2
_MIN_SLOT_BITS = 12
_CELLS_PER_SHARD = 1 << 18
# A byte encodes to at most four nibbles, so a table is flushed well before uint32 counts overflow.
_BYTES_PER_TABLE = 1 << 29
_RESULT_COLUMNS = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a materialized word count table and hashed context predictors."""

    word_counts: WordCounts
    frequent_words: pa.Table
    predictors: ContextPredictors
    log_odds: np.ndarray


def train_language_model(
    docs: DataFrame,
    max_slot_bits: int = 21,
    max_frequent_words: int = 200_000,
    text: str = "text",
) -> LanguageModel:
    """Train a model by counting tokens, and bits per hashed context, across all texts.

    Predictor tables scale with the corpus at two slots per distinct word. Every task gets a copy,
    so they are capped at ``2 ** max_slot_bits`` slots; past that, more contexts collide but none
    are dropped. The default allows 72 MB for scoring and four times that per training task, and
    each extra bit doubles both. Counts for the top ``max_frequent_words`` words are broadcast and
    the rest are joined, which does not affect scores.

    Null texts are treated as empty, duplicate rows are counted, and empty input gives zero counts.
    """
    word_counts = WordCounts.of(
        docs, sanitize_text(text), lambda texts: _append_end_token(split_words(texts))
    )
    frequent_words = word_counts.most_frequent(max_frequent_words)
    target_bits = max(
        (_SLOTS_PER_WORD * word_counts.num_distinct).bit_length(), _MIN_SLOT_BITS
    )
    predictors = ContextPredictors(
        _byte_counts(frequent_words), min(target_bits, max_slot_bits)
    )
    log_odds = _train_predictors(docs, sanitize_text(text), predictors)
    return LanguageModel(word_counts, frequent_words, predictors, log_odds)


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace each text with its log10 probability under the context-mixing and baseline models.

    ``score`` and ``bits_per_byte`` come from context mixing. ``base_score`` sums
    ``log10((count + 1) / (tokens + distinct + 1))`` over the text's ``n_tokens`` tokens, of which
    ``n_known`` were seen in training. A null or empty text has only the end token, and long texts
    are not truncated. Duplicate rows and ids are preserved; conflicting columns are overwritten.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (model.frequent_words, model.log_odds)
    )
    predictors = model.predictors

    def score_batch(texts: pa.Array) -> Columns:
        frequent_words, log_odds = broadcast_tables.value
        words = split_words(texts)
        stream = Stream.of_words(words)
        bits = code_lengths(stream, predictors, log_odds)
        return [
            bits,
            stream.lengths,
            *_lookup_frequent_tokens(_append_end_token(words), frequent_words),
        ]

    passthrough_columns = F.struct("*").withField(text, F.lit(0))
    rows = docs.select(
        passthrough_columns.alias("row"), sanitize_text(text).alias("text")
    )
    schema = (
        "bits double, n_bytes long, n_tokens long, log_uses double, rare array<binary>"
    )
    partial_scores = materialize(
        with_arrow_columns(rows, F.col("text"), score_batch, schema)
        .withColumn("row_id", F.monotonically_increasing_id())
        .drop("text")
    )
    rare_word_stats = (
        partial_scores.select("row_id", F.explode("rare").alias("word"))
        .join(model.word_counts.table, "word")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.expr("log10(uses + 1)")).alias("rare_uses"),
        )
    )
    log_total = math.log10(
        model.word_counts.num_uses + model.word_counts.num_distinct + 1
    )
    results = [
        F.col("n_tokens"),
        F.expr("n_tokens - size(rare) + coalesce(rare_known, 0)"),
        F.expr("log_uses + coalesce(rare_uses, 0)") - F.col("n_tokens") * log_total,
        -F.col("bits") * math.log10(2),
        F.expr("bits / n_bytes"),
    ]
    return partial_scores.join(rare_word_stats, "row_id", "left").select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(text, *_RESULT_COLUMNS).columns
        ),
        *(result.alias(name) for name, result in zip(_RESULT_COLUMNS, results)),
    )


def _append_end_token(words: pa.LargeListArray) -> Words:
    """Dictionary-encode the words and append the end token to each text."""
    encoded = Words.of_lists(words)
    word_ids = encoded.numbers
    vocabulary = encoded.spellings
    terminated_ids = np.insert(word_ids.values, word_ids.offsets[1:], len(vocabulary))
    return Words(
        Ragged(terminated_ids, word_ids.offsets + np.arange(len(word_ids) + 1)),
        pa.concat_arrays([vocabulary, pa.array([_END_TOKEN], vocabulary.type)]),
    )


def _lookup_frequent_tokens(tokens: Words, frequent_words: pa.Table) -> Columns:
    """Return each text's token count, frequent-token sum of log10(count + 1), and rare tokens."""
    indices = pc.index_in(tokens.spellings, frequent_words["word"].combine_chunks())
    log_counts = np.log10(
        frequent_words["uses"].take(indices).fill_null(0).to_numpy() + 1.0
    )
    token_log_counts = log_counts[tokens.numbers.values]
    rare_ids = tokens.numbers.where(token_log_counts == 0)
    rare_words = pa.LargeListArray.from_arrays(
        rare_ids.offsets, tokens.spellings.take(rare_ids.values)
    )
    return [tokens.numbers.lengths, tokens.numbers.sums(token_log_counts), rare_words]


def _byte_counts(frequent_words: pa.Table) -> np.ndarray:
    """Estimate byte frequencies from the frequent words. Used only to assign the short codes."""
    words = Ragged.of_bytes(frequent_words["word"].combine_chunks())
    word_counts = frequent_words["uses"].to_numpy()
    counts = np.bincount(words.values, np.repeat(word_counts, words.lengths), 256)
    counts[SPACE] = word_counts.sum()
    return counts


def _train_predictors(
    docs: DataFrame, text: Column, predictors: ContextPredictors
) -> np.ndarray:
    """Count cells per partition, sum the counts by shard, and return the log odds table."""
    shard_size = math.gcd(_CELLS_PER_SHARD, predictors.num_cells)

    def count_cells(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        counts = np.zeros(predictors.num_cells, np.uint32)
        bytes_counted = 0
        for texts in batches:
            stream = Stream.of_words(split_words(texts))
            for _, _, positions in iter_blocks(stream):
                if bytes_counted >= _BYTES_PER_TABLE:
                    yield _to_sparse_shards(counts, shard_size)
                    counts[:], bytes_counted = 0, 0
                np.add.at(
                    counts, predictors.cells(stream, positions)[0].ravel(), np.uint32(1)
                )
                bytes_counted += len(positions)
        if bytes_counted:
            yield _to_sparse_shards(counts, shard_size)

    def merge_shard_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shard_size, np.int64)
        for batch in batches:
            for bitmap, counts in zip(batch["used"], batch["counts"]):
                mask = np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)).view(bool)
                totals[np.flatnonzero(mask)] += np.frombuffer(counts.as_py(), np.uint32)
        log_odds = counts_to_log_odds(totals).tobytes()
        yield pa.record_batch({"shard": [key[0].as_py()], "log_odds": [log_odds]})

    shards = (
        map_arrow_partitions(
            docs, text, count_cells, "shard long, used binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, "shard long, log_odds binary")
    )
    table = np.zeros((predictors.num_cells // shard_size, shard_size), np.int8)
    for shard_id, log_odds in shards.collect():
        table[shard_id] = np.frombuffer(log_odds, np.int8)
    return table.ravel()


def _to_sparse_shards(counts: np.ndarray, shard_size: int) -> Columns:
    """Encode each non-empty shard as its id, a bitmap of nonzero cells, and their counts."""
    rows = [
        (shard_id, np.packbits(mask).tobytes(), shard[np.flatnonzero(mask)].tobytes())
        for shard_id, shard in enumerate(counts.reshape(-1, shard_size))
        if (mask := shard > 0).any()
    ]
    return list(zip(*rows))
