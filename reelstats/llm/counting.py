"""Count word frequencies across a corpus and select the top N words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, map_arrow_partitions
from reelstats.llm.words import Words
from reelstats.sources.scratch import materialize_and_aggregate

MAX_FREQUENT_WORD_BYTES = 64

_CANDIDATE_MULTIPLIER = 20


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``word, uses`` table with its distinct word and total occurrence counts."""

    table: DataFrame
    num_distinct: int
    num_uses: int

    @staticmethod
    def of(
        docs_df: DataFrame, text_col: Column, split: Callable[[pa.Array], Words]
    ) -> "WordCounts":
        """Count words, pre-aggregating each batch so frequent words do not skew the shuffle."""

        def count_partition(batches: Iterator[pa.Array]) -> Iterator[Columns]:
            for words in map(split, batches):
                yield words.spellings, words.counts()

        batch_counts_df = map_arrow_partitions(
            docs_df, text_col, count_partition, "word binary, uses long"
        )
        counts_df, totals = materialize_and_aggregate(
            batch_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")),
            num_distinct=F.count("*"),
            num_uses=F.coalesce(F.sum("uses"), F.lit(0)),
        )
        return WordCounts(counts_df, **totals)

    def most_frequent(self, max_words: int) -> pa.Table:
        """Return up to ``max_words`` of the most frequent words, breaking ties lexicographically.

        Only short words with at least ``num_uses / (20 * max_words)`` occurrences are candidates.
        At most ``20 * max_words`` can qualify, which bounds the final sort regardless of the
        number of partitions.
        """
        min_count = self.num_uses / (_CANDIDATE_MULTIPLIER * max(max_words, 1))
        is_short = F.length("word") <= MAX_FREQUENT_WORD_BYTES
        candidates_df = self.table.where(is_short & (F.col("uses") >= min_count))
        return candidates_df.orderBy(F.desc("uses"), "word").limit(max_words).toArrow()
