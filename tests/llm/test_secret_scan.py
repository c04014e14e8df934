"""Test secret scanning. All credentials in this module are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import jobs, secret_scan
from reelstats.llm.secret_scan import (
    PATTERN_KINDS,
    AllowList,
    find_secrets,
    window_entropies,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

SECRET = "q7Zr2LxW9bTn4VyK8dHs3GmP6cJf"
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = [
    (
        "assign",
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]
FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    ": ",
    "AKIA",
    "0f1e2d3c",
    "QRSTUVW",
    *'=" 🙂',
]


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span for span in find_secrets(text) if span.kind in PATTERN_KINDS
    ] == reference_secret_spans(text)


def test_overlapping_spans_use_code_point_offsets():
    spans = find_secrets('🙂 TOKEN = "00ff00ff00ff00ff" password: short')
    assert spans == [("assign", 2, 27), ("hex", 11, 27)]


def test_value_spans_with_same_start_follow_rule_order():
    spans = find_secrets(
        '🙂 TOKEN = "00ff00ff00ff00ff" password: short', values_only=True
    )
    assert spans == [("assign", 11, 27), ("hex", 11, 27)]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = ["🙂 Api_Key': 'made.up.value' token=short", None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = jobs.secret_findings(spark, tmp_path)
    expected_spans = ["assign:2:26", ""]
    assert column(findings_df, "spans") == expected_spans
    digests = [
        hashlib.sha256(serialized.encode()).hexdigest() for serialized in expected_spans
    ]
    assert column(findings_df, "base_sha256") == digests


@settings(max_examples=100)
@given(st.text("abcde", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_full_recomputation(text, window_size):
    window_counts = [
        Counter(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in c.values())
        for c in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits,
    ],
)
def test_detects_full_span_of_random_keys(alphabet):
    rng = random.Random(1)
    findings = [
        find_secrets(f"use {''.join(rng.choices(alphabet, k=32))}.") for _ in range(300)
    ]
    assert sum(any(span[1:] == (4, 36) for span in spans) for spans in findings) >= 290


@pytest.mark.parametrize(
    ("alphabet", "min_recall"),
    [
        ("0123456789ABCDEF", 0.99),
        (string.ascii_uppercase + "234567", 0.8),
        (string.ascii_lowercase + string.digits, 0.88),
        (string.ascii_letters + string.digits, 0.88),
    ],
)
def test_detects_full_span_of_short_random_keys(alphabet, min_recall):
    rng = random.Random(1)
    for length in range(16, 32):
        texts = [
            f"use {''.join(rng.choices(alphabet, k=length))}." for _ in range(1000)
        ]
        is_full_match = [
            any(span[1:] == (4, 4 + length) for span in find_secrets(t)) for t in texts
        ]
        assert sum(is_full_match) >= min_recall * len(texts), length


def test_uppercase_key_is_not_truncated_after_leading_digits():
    assert ("entropy_hex", 0, 24) in find_secrets("7302958164820573C9EB4FAD")


@pytest.mark.parametrize(
    "text",
    ["misunderstanding", "readConfigFolder", "MAX_BUFFER_LENGTH", "00FF00FF00FF00FF"],
)
def test_ignores_short_identifiers_and_repeating_patterns(text):
    assert not find_secrets(text)


def test_sliding_window_detects_key_inside_padding():
    [(kind, start, end)] = find_secrets("A" * 500 + SECRET + "A" * 500)
    assert kind == "entropy_base64" and 490 < start <= 500 and 528 <= end < 538


@pytest.mark.parametrize(
    "text",
    [
        "thequickbrownfoxjumpsoverlazydogs",
        "QuickBrownFoxJumpsOverLazyDog",
        "/usr/local/python3/quick-brown_fox/Jumps",
        "3F2504E1-6789-4BDC-A90C-0305E82C7B61",
        f"{SECRET}EXAMPLE",
        f"checksum: {SECRET}",
        f"data:image/png;base64,{SECRET}",
    ],
)
def test_allow_list_suppresses_false_positives(text):
    assert find_secrets(text, AllowList(values=(), contexts=()))
    assert not find_secrets(text)


def test_redacts_overlapping_spans_and_secret_at_end_of_long_text(spark):
    long_text = generate_text(1, 100_000)
    *clean_texts, hex_text = EDGE_CASE_TEXTS
    assert [span.kind for span in find_secrets(hex_text)] == ["hex", "hex"]
    texts = [
        *clean_texts,
        f"{SECRET} token={SECRET}.00ff00ff00ff00ff!",
        f"{long_text} {SECRET}",
    ]
    expected = [t or "" for t in clean_texts] + [
        "[SECRET] token=[SECRET]!",
        f"{long_text} [SECRET]",
    ]
    assert (
        column(secret_scan.redact_secrets(make_documents_df(spark, texts)), "redacted")
        == expected
    )


def test_job_matches_reference_spans(spark, sample):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_secret_spans(doc["text"])
        kind_counts = Counter(span[0] for span in spans)
        serialized = ",".join("%s:%d:%d" % s for s in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return (
            doc["doc_id"],
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )

    findings_df = jobs.secret_findings(spark, sample)
    assert_rows_equal(
        findings_df.drop("spans"),
        map(build_expected_row, read_sample_rows("documents")),
    )
    assert any("entropy_hex" in spans for spans in column(findings_df, "spans"))
