"""BPE encoding and decoding of DataFrames.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, which a trainer can
read without conversion. Encoding and decoding need no shuffle.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, sanitize_text, with_arrow_columns
from reelstats.llm.bpe.transducer import Transducer, compile_transducer
from reelstats.llm.bpe.vocabulary import Vocabulary
from reelstats.llm.counting import WordCounts
from reelstats.llm.ragged import Ragged
from reelstats.llm.shipping import ship_file


def build_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_words: int = 100_000,
    text: str = "text",
) -> bytes:
    """Compile a lexicon that maps up to ``max_words`` of the most frequent words to token ids.

    The lexicon can be saved and reused on other corpora with the same vocabulary; its contents
    never affect the encoded ids. Empty input produces an empty lexicon.
    """
    counts = WordCounts.of(docs, sanitize_text(text), vocabulary.splitter.split)
    words = counts.most_frequent(max_words)["word"].combine_chunks()
    ids = vocabulary.encode_words(words)
    return compile_transducer(
        {word: ids[i].tolist() for i, word in enumerate(words.to_pylist())}
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes | None = None,
    text: str = "text",
) -> DataFrame:
    """Add ``ids`` and ``n_tokens``; words not in ``lexicon`` fall back to exact BPE merging.

    Null or empty text produces no ids. Texts and words may be of any length. Duplicate rows are
    kept, other columns pass through, and result columns overwrite any of the same name.
    """
    return _encode(docs, vocabulary, lexicon, text, lambda *_: [], "")


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes | None = None,
    text: str = "text",
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to inspect the text a model receives."""
    return _encode(
        docs,
        vocabulary,
        lexicon,
        text,
        lambda vocab, ids: [vocab.decode(ids)],
        ", decoded string",
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, including special tokens. Null or empty ids decode to an empty string."""
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_arrow_columns(
        df,
        F.coalesce(ids, F.lit(b"")),
        lambda packed_ids: [
            vocab_bc.value.decode(Ragged.of_bytes(packed_ids, np.uint32))
        ],
        "decoded string",
    )


def _encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon: bytes | None,
    text: str,
    extra_columns_fn: Callable[[Vocabulary, Ragged], Columns],
    extra_schema: str,
) -> DataFrame:
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    lexicon_file = (
        ship_file(docs.sparkSession, ".lexicon", lexicon) if lexicon else None
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids = vocab_bc.value.encode(
            texts, _open_lexicon(lexicon_file) if lexicon_file else None
        )
        return [ids.to_binary(), ids.lengths, *extra_columns_fn(vocab_bc.value, ids)]

    return with_arrow_columns(
        docs,
        sanitize_text(text),
        encode_batch,
        "ids binary, n_tokens long" + extra_schema,
    )


@lru_cache(maxsize=2)
def _open_lexicon(name: str) -> Transducer:
    return Transducer.memory_mapped(SparkFiles.get(name))
