"""Test quality rules against a Python reference and per-host line removal against known results."""

import random
import re
from collections import Counter

from reelstats.llm import jobs, quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, make_df, collect_rows

PAGE_SCHEMA = "doc_id long, source string, text string"
LIMITS = quality.LineLimits(
    max_documents=2, max_share=0.5, min_words_left=2, min_share_left=0.3
)


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    num_symbols, num_duplicate_lines = sum(c in "#*$%&|<>" for c in text), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def clean_and_collect(spark, rows: list[tuple]) -> list[tuple]:
    result_df = quality.remove_frequent_lines(make_df(spark, PAGE_SCHEMA, rows), LIMITS)
    return collect_rows(
        result_df.select("doc_id", "clean_text", "n_lines_removed", "depleted")
    )


def test_metrics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#  \n\t", k=size)) for size in range(0, 400, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        generate_text(1, 40_000, vocabulary=40),
    ]
    metrics_df = quality.with_text_measures(make_documents_df(spark, texts)).drop(
        "text"
    )
    assert_rows_equal(
        metrics_df,
        [(i, *reference_quality_metrics(text)) for i, text in enumerate(texts)],
    )


def test_removes_frequent_lines_per_host_after_normalization(spark, like_a_cluster):
    rows = [
        (1, None, "Page 1 of 9\nred fox\n\nPage 1 of 9"),
        (2, None, "blue hen\n\n page  22 OF 9\r"),
        (3, None, "Page 3 of 9\n\nowl"),
        (4, None, None),
        (5, "", "Page 1 of 9\ngrey cat"),
    ]
    assert_rows_equal(
        clean_and_collect(spark, rows),
        [
            (1, "red fox\n", 2, True),
            (2, "blue hen\n", 1, False),
            (3, "\nowl", 1, True),
            (4, "", 0, False),
            (5, "Page 1 of 9\ngrey cat", 0, False),
        ],
    )


def test_duplicates_count_once_and_both_thresholds_must_be_exceeded(spark):
    duplicate_rows = [(None, "a", "menu\nsame words")] * 3 + [
        (1, "a", "menu\nother words")
    ]
    rows_at_max_share = [
        (10 + i, "b", f"menu\n{generate_text(i, 5)}" if i < 3 else generate_text(i, 5))
        for i in range(6)
    ]
    rows = duplicate_rows + rows_at_max_share
    assert_rows_equal(
        clean_and_collect(spark, rows),
        [(doc_id, text, 0, False) for doc_id, _, text in rows],
    )


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    texts = ["menu\na b", "c d\nmenu", "e f\nmenu\ng", "e f\nmenu\ng", "h\ni"]
    expected = [("a b", 1), ("c d", 1), ("e f\ng", 1), ("e f\ng", 1), ("h\ni", 0)]
    assert_rows_equal(
        clean_and_collect(spark, [(7, "a", t) for t in texts]),
        [(7, *e, False) for e in expected],
    )


def test_rejects_only_documents_that_are_mostly_boilerplate(spark):
    footer = generate_text(0, 60)
    rows = [
        (i, "a", f"{generate_text(i, 5 if i == 1 else 80)}\n{footer}")
        for i in range(1, 9)
    ]
    result_df = quality.apply_quality_rules(make_df(spark, PAGE_SCHEMA, rows))
    expected = [(i, False, i != 1) for i in range(1, 9)]
    assert_rows_equal(result_df.select("doc_id", "base_failed", "kept"), expected)


def test_removes_same_passages_from_large_and_small_hosts(spark):
    passage = generate_text(0, 200)
    notice = "All rights reserved."
    quotation = generate_text(1, 30)
    shared_lines = (
        [passage] * 5
        + [notice] * 5
        + [quotation] * 4
        + ["Thank you."] * 5
        + ["Menu"] * 81
    )
    rows = [
        (
            i,
            host,
            f"{generate_text(i + 2, 50)}\n{shared_lines[i] if i < len(shared_lines) else ''}",
        )
        for host, size in [("small", 100), ("large", 8000)]
        for i in range(size)
    ]
    result_df = quality.apply_quality_rules(make_df(spark, PAGE_SCHEMA, rows))
    # The hosts differ only in the two-word line, too rare in the large host to count as boilerplate.
    retained_lines = {"small": [quotation], "large": [quotation, "Thank you."]}
    expected = [
        (i, host, len(line.split()), line != passage)
        for host in retained_lines
        for i, line in enumerate(shared_lines)
        if line not in retained_lines[host]
    ]
    affected_df = result_df.where("n_lines_removed > 0 OR NOT kept")
    assert_rows_equal(
        affected_df.select("doc_id", "source", "n_words_removed", "kept"), expected
    )


def test_job_computes_metrics_for_all_documents_without_python_udfs(spark, sample):
    result_df = jobs.quality_rule_verdicts(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
    rows = collect_rows(result_df)
    expected = [
        (doc["doc_id"], *reference_quality_metrics(doc["text"]))
        for doc in read_sample_rows("documents")
    ]
    assert_rows_equal([row[:7] for row in rows], expected)
    assert not any(row[6] and row[7] for row in rows)
    assert sum(row[7] for row in rows) > 0.99 * sum(not row[6] for row in rows)
    assert any(row[8] for row in rows)
