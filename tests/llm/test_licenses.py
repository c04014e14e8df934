"""Test license scanning against known notices, reference implementations and unfiltered matching."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import jobs, licenses
from reelstats.llm.licenses.scanning import Detection, suppress_contained
from reelstats.llm.licenses.signatures import PRIORITIES
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    write_input_tables,
)
from tests.support import assert_rows_equal, collect_rows

SIGNATURES = licenses.builtin_signatures()
SCANNER = licenses.Scanner(SIGNATURES)
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


def reference_mention_stats(text: str | None) -> tuple:
    tokens = tokenize(text)
    mentions = [
        (position, PHRASES[phrase])
        for position in range(len(tokens))
        for phrase in {" ".join(tokens[position : position + size]) for size in (2, 3)}
        & PHRASES.keys()
    ]
    positions = [position for position, _ in mentions]
    labels = sorted({label for _, label in mentions})
    first = min(positions, default=None)
    last = max(positions, default=None)
    return len(tokens), len(positions), first, last, ",".join(labels)


@pytest.mark.parametrize(
    "notice, labels",
    [
        ("Licensed under CC BY-NC-SA 4.0.", "cc-by cc-by-nc-sa"),
        ("https://creativecommons.org/licenses/by-nd/3.0/", "cc-by-nd"),
        ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc"),
        ("GNU Lesser General Public License, version 2.1", "gpl lgpl-2.1"),
        ("GNU Affero General Public License v3", "agpl-3.0 gpl"),
        ("released under GPLv2 or later", "gpl-2.0-or-later"),
        (
            "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
            "apache-2.0 llvm-exception",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License")',
            "apache-2.0",
        ),
        ("Released under the MIT License.", "mit"),
        ("the 3-clause BSD licence", "bsd-3-clause"),
        ("Mozilla Public\n * License, v. 2.0", "mpl-2.0"),
        ("© 2021. Tous droits réservés.", "copyright reserved"),
        ("Er kam mit dem Apache und submit licenses", ""),
    ],
)
def test_detects_known_notices(notice, labels):
    assert {
        detection.label for detection in SCANNER.scan(" ".join(tokenize(notice)))
    } == set(labels.split())


def test_has_over_200_unique_signatures():
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 200


@settings(max_examples=12)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 25))
def test_prefilter_has_no_false_negatives(first, data):
    for rule in SIGNATURES[first : first + 25]:
        text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert any(keyword in text for keyword in rule.keywords), rule


@settings(max_examples=4, derandomize=True)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 25))
def test_detects_every_signature_in_surrounding_text(first, data):
    excluded_chars = [
        chr(code) for code in range(128) if not re.fullmatch("[a-z0-9 ]", chr(code))
    ]
    alphabet = st.characters(codec="utf-8", exclude_characters=excluded_chars)
    for rule in SIGNATURES[first : first + 25]:
        notice = data.draw(
            st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet)
        )
        detections = SCANNER.scan(
            " ".join(tokenize(f"Some prose. {notice}, and on it goes"))
        )
        assert rule.label in {detection.label for detection in detections}, (
            rule,
            notice,
        )


@settings(max_examples=300)
@given(
    st.sets(
        st.tuples(
            st.sampled_from(list(PRIORITIES)), st.integers(0, 6), st.integers(1, 5)
        )
    )
)
def test_suppression_matches_brute_force(spans):
    detections = [
        Detection("x", kind, PRIORITIES[kind], start, start + n)
        for kind, start, n in spans
    ]

    def suppresses(outer: Detection, inner: Detection) -> bool:
        is_contained = outer.start <= inner.start and inner.end <= outer.end
        return is_contained and outer != inner and outer.priority >= inner.priority

    expected = {
        a
        for a in detections
        if a.kind == "mention" or not any(suppresses(b, a) for b in detections)
    }
    assert set(suppress_contained(detections)) == expected


def test_ties_are_broken_by_rule_order():
    rules = list(
        licenses.parse_signatures("b; name; terms; our terms\na; name; our; our terms")
    )
    assert licenses.Scanner(rules).scan("see our terms") == [("b", "name", 70, 1, 3)]


def test_job_counts_all_mentions(spark, tmp_path):
    notices = ["cc by,CC_BY cc cc by", "cc byé acc by"]
    notices += ["All rights\nreserved: General Public License"]
    texts = [
        *EDGE_CASE_TEXTS,
        *notices,
        f"{generate_text(1, 50_000)} CC BY-SA",
        "cc by " * 5000,
    ]
    texts += [doc["text"] for doc in read_sample_rows("documents")]
    input_dir = write_input_tables(tmp_path, documents=make_documents_df(spark, texts))
    rows = collect_rows(jobs.license_findings(spark, input_dir))
    assert_rows_equal(
        [row[:6] for row in rows],
        [(i, *reference_mention_stats(t)) for i, t in enumerate(texts)],
    )
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0
