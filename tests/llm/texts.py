"""Test data and helpers for the text operators. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, get_sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "It's  a   test,\n\n isn't it?  ",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u0301 ﬁ Ⅷ ½ 2024",
    "a\u00a0 \u00a0b \u2003 c\u3000d \x85e\x1cf \x00 g",
    "漢字かな 🙂👩\u200d👩\u200d👧 привет мир",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|",
    "a" * 300 + " " + "ab" * 200 + "!" * 90,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate a text of pronounceable pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]

    def make_word(word_id: int) -> str:
        quotient, remainder = divmod(word_id, len(syllables))
        return (make_word(quotient) if quotient else "") + syllables[remainder]

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(get_sample_dir(scale) / f"{table}.parquet").to_pylist()


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_input_tables(input_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame as Parquet to a job's input directory and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), input_dir / f"{name}.parquet")
    return str(input_dir)
