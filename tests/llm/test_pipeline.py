"""Test the pipeline on a fully synthetic corpus with one test case for each stage."""

import pytest

import corpus_pipeline
from reelstats.sources.scratch import materialize
from tests.llm.texts import generate_text, write_input_tables
from tests.support import assert_rows_equal, make_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, doc int"
FOOTER = "\nSubscribe to our newsletter"
SECRET = "q7Zr2LxW9bTn4VyK8dHs3GmP6cJf"


def make_row(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> tuple:
    return doc_id, text, None, source, None if text is None else len(text), 1, 2


GOOD_ROWS = [make_row(i, generate_text(i, 60 + 9 * i)) for i in range(40)]
FOOTER_ROWS = [make_row(40 + i, generate_text(40 + i, 90) + FOOTER) for i in range(8)]
EDGE_CASE_ROWS = [
    make_row(None, generate_text(50, 99), None),
    make_row(51, generate_text(51, 20_000)),
]
ROW_WITH_SECRET = make_row(52, f"{generate_text(52, 300)} token={SECRET}")
DUPLICATE_ROWS = [GOOD_ROWS[3], make_row(53, GOOD_ROWS[30][1] + " again")]
SHORT_ROWS = [make_row(54, generate_text(54, 30)), make_row(55, ""), make_row(56, None)]
LOW_QUALITY_ROWS = [
    make_row(100 + i, generate_text(100 + i, 60 + 9 * i).replace(" ", "$$$ "))
    for i in range(24)
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [
        *GOOD_ROWS,
        *FOOTER_ROWS,
        *EDGE_CASE_ROWS,
        ROW_WITH_SECRET,
        *DUPLICATE_ROWS,
        *SHORT_ROWS,
        *LOW_QUALITY_ROWS,
    ]
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(r[0], int(r not in LOW_QUALITY_ROWS)) for r in rows],
    )
    input_dir = write_input_tables(tmp_path_factory.mktemp("corpus"), labels=labels_df)
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(2)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, input_dir))
    return stage_outputs


def test_each_stage_produces_expected_rows(results):
    expected = [*GOOD_ROWS, *EDGE_CASE_ROWS]
    assert_rows_equal(
        results["quality_classifier"],
        [*expected, *FOOTER_ROWS, ROW_WITH_SECRET, *DUPLICATE_ROWS, *SHORT_ROWS],
    )
    expected += [
        make_row(doc_id, text.removesuffix(FOOTER)) for doc_id, text, *_ in FOOTER_ROWS
    ]
    assert_rows_equal(
        results["quality_rules"], [*expected, ROW_WITH_SECRET, *DUPLICATE_ROWS]
    )
    assert_rows_equal(results["near_dedup"], [*expected, ROW_WITH_SECRET])
    expected.append(make_row(52, ROW_WITH_SECRET[1].replace(SECRET, "[SECRET]")))
    assert_rows_equal(results["secret_scans"], expected)
    assert_rows_equal(
        results["packing"].where("piece = 0").select("doc_id"),
        [r[:1] for r in expected],
    )


def test_all_stages_except_last_preserve_schema(spark, results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == make_df(spark, DOCUMENT_SCHEMA, []).dtypes


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    labels_df = make_df(spark, "doc_id long, quality int", [])
    input_dir = write_input_tables(
        tmp_path, documents=make_df(spark, DOCUMENT_SCHEMA, []), labels=labels_df
    )
    assert collect_rows(corpus_pipeline.run(spark, input_dir)) == []
