"""Test row-level operators on nulls, duplicate rows, column name collisions and empty input."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import bpe, chat, licenses, lm, packing, quality, secret_scan
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, get_tokenizer_path
from tests.support import assert_rows_equal, make_df, collect_rows

ROWS = [(doc_id, "a", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [
    (None, None, None),
    (None, None, generate_text(1, 60)),
    (4, "b", generate_text(2, 60)),
] * 2
INPUT_COLUMNS = {"doc_id", "source", "text"}
INTERNAL_COLUMN_NAMES = [
    "row",
    "row_id",
    "bits",
    "word",
    "host",
    "line",
    "number",
    "place",
    "odd.name",
]
OPERATORS = [
    "encoding",
    "scoring",
    "packing",
    "classifier",
    "licenses",
    "rules",
    "chat",
    "secrets",
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(spark, "doc_id long, source string, text string", ROWS).coalesce(2)


@pytest.fixture(scope="module", params=OPERATORS)
def operator(request, docs) -> Callable[[DataFrame], DataFrame]:
    match request.param:
        case "encoding":
            vocabulary = bpe.Vocabulary.from_file(
                get_tokenizer_path("word_bpe_49k.json")
            )
            lexicon = bpe.build_lexicon(docs.limit(0), vocabulary)
            return lambda df: bpe.round_trip(df, vocabulary, lexicon)
        case "scoring":
            language_model = lm.train_language_model(
                docs, max_slot_bits=8, max_frequent_words=5
            )
            return lambda df: lm.score_texts(df, language_model)
        case "packing":
            ids = F.repeat(F.lit("abcd"), F.length("text") % 9).cast("binary")
            return lambda df: packing.pack_pieces(
                packing.cut_pieces(df.withColumn("ids", ids), 12, end_id=2), 12
            )
        case "classifier":
            labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
            model = quality.fit_quality_model(
                quality.with_statistics(docs), labels_df, 8
            )
            return lambda df: quality.with_quality_score(
                quality.with_statistics(df), model
            )
        case "chat":
            record = F.expr("named_struct('prompt', source, 'completion', text)")
            return lambda df: chat.with_parsed_text(
                chat.with_formatted_text(
                    chat.with_turns(df.withColumn("record", record))
                )
            )
        case "licenses":
            return licenses.scan_licenses
        case "rules":
            return quality.apply_quality_rules
        case "secrets":
            return lambda df: secret_scan.redact_secrets(secret_scan.scan_secrets(df))


def test_preserves_rows_and_handles_column_name_collisions(docs, operator):
    baseline_df = operator(docs)
    expected = collect_rows(baseline_df)
    assert_rows_equal([row[:1] for row in expected], [row[:1] for row in ROWS])

    colliding_columns = [
        name for name in baseline_df.columns if name not in INPUT_COLUMNS
    ] + INTERNAL_COLUMN_NAMES
    result_df = operator(
        docs.withColumns({name: F.lit("extra") for name in colliding_columns})
    )
    assert sorted(result_df.columns) == sorted(
        baseline_df.columns + INTERNAL_COLUMN_NAMES
    )
    reordered_df = result_df.select(
        *baseline_df.columns, *(f"`{name}`" for name in INTERNAL_COLUMN_NAMES)
    )
    assert_rows_equal(
        reordered_df,
        [row + ("extra",) * len(INTERNAL_COLUMN_NAMES) for row in expected],
    )


def test_empty_input_returns_no_rows(docs, operator):
    assert_rows_equal(operator(docs.limit(0)), [])


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT string(X'61FF2062') AS text")
    assert_rows_equal(
        secret_scan.redact_secrets(invalid_df).select("redacted"), [("a\ufffd b",)]
    )
