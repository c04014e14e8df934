"""Tests for language-model scores against reference counts and probability invariants."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import jobs, lm
from reelstats.llm.lm import mixing, scoring
from reelstats.llm.lm.contexts import Stream, counts_to_log_odds, lookup_bit_log_odds
from reelstats.llm.words import split_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_rows

TRAINING_TEXTS = [
    generate_text(seed, 300, vocabulary=200) for seed in range(30)
] + EDGE_CASE_TEXTS


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_score(text: str | None, counts: Counter) -> tuple[int, int, float]:
    freqs = [counts[token] for token in tokenize(text)]
    total = counts.total() + len(counts) + 1
    return (
        len(freqs),
        sum(map(bool, freqs)),
        math.fsum(math.log10((c + 1) / total) for c in freqs),
    )


def make_token_stream(texts: list[str]) -> Stream:
    return Stream.of_words(split_words(pa.array(texts)))


def compute_code_lengths(model: lm.LanguageModel, texts: list[str]) -> np.ndarray:
    return mixing.code_lengths(
        make_token_stream(texts), model.predictors, model.log_odds
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, TRAINING_TEXTS).repartition(3)
    return lm.train_language_model(docs, max_slot_bits=12, max_frequent_words=50)


def test_baseline_matches_reference_on_frequent_rare_and_unknown_words(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 30_000, vocabulary=400)]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    rows = collect_rows(lm.score_texts(make_documents_df(spark, texts), model))
    assert_rows_equal(
        [row[:4] for row in rows],
        [(i, *reference_score(t, counts)) for i, t in enumerate(texts)],
    )
    assert all(
        -math.inf < score < 0 < bits_per_byte for *_, score, bits_per_byte in rows
    )


def test_partitioned_counts_match_single_pass(model):
    stream = make_token_stream([text or "" for text in TRAINING_TEXTS])
    cells = [
        model.predictors.cells(stream, positions)[0].ravel()
        for *_, positions in mixing.iter_blocks(stream)
    ]
    counts = np.bincount(np.concatenate(cells), minlength=model.predictors.num_cells)
    assert np.array_equal(model.log_odds, counts_to_log_odds(counts))


def test_flushing_count_tables_early_preserves_counts(spark, model, monkeypatch):
    monkeypatch.setattr(scoring, "_BYTES_PER_TABLE", 1000)
    retrained = lm.train_language_model(
        make_documents_df(spark, TRAINING_TEXTS), 12, max_frequent_words=50
    )
    assert np.array_equal(retrained.log_odds, model.log_odds)


def test_bit_log_odds_are_conditioned_on_preceding_bits():
    counts = np.random.default_rng(0).integers(0, 50, 48)
    log_odds = lookup_bit_log_odds(
        np.arange(len(counts))[None], counts_to_log_odds(counts)
    )[0]
    for bit, width in enumerate((8, 4, 2, 1)):
        branch_counts = counts.reshape(-1, width).sum(axis=1) + 0.3
        branch_ids = np.arange(len(counts)) // width
        assert log_odds[bit] == pytest.approx(
            np.log(branch_counts[branch_ids] / branch_counts[branch_ids ^ 1]), abs=0.051
        )


def test_predictor_tables_scale_with_corpus_and_reduce_code_length(spark, model):
    docs = make_documents_df(
        spark, [generate_text(seed, 2000, vocabulary=20_000) for seed in range(60)]
    )
    large_model, small_model = (
        lm.train_language_model(docs, max_slot_bits=bits) for bits in (21, 12)
    )
    assert (
        len(large_model.log_odds)
        > 4 * len(small_model.log_odds)
        == 4 * len(model.log_odds)
    )
    unseen = [generate_text(1000, 2000, vocabulary=20_000)]
    assert compute_code_lengths(large_model, unseen) < compute_code_lengths(
        small_model, unseen
    )


def test_next_byte_probabilities_sum_to_one(model):
    stream = make_token_stream([generate_text(7, 40, vocabulary=200)] * 256)
    data = stream.data.copy()
    data[stream.starts + stream.lengths - 1] = range(256)
    full_bits, prefix_bits = (
        mixing.code_lengths(variant, model.predictors, model.log_odds)
        for variant in (
            replace(stream, data=data),
            replace(stream, lengths=stream.lengths - 1),
        )
    )
    assert np.exp2(prefix_bits - full_bits).sum() == pytest.approx(1, abs=2e-3)


def test_unseen_text_has_shorter_code_length_than_shuffled_text(model):
    text = generate_text(1000, 500, vocabulary=200)
    original_bits, shuffled_bits = compute_code_lengths(
        model, [text, "".join(random.Random(1).sample(text, len(text)))]
    )
    source_entropy = 500 * math.log2(200)
    assert (
        source_entropy < original_bits < 1.25 * source_entropy
        and shuffled_bits > 2 * source_entropy
    )


def test_online_learning_reduces_code_length_on_out_of_domain_text(model, monkeypatch):
    text = generate_text(5, 3000, vocabulary=100_000)
    adaptive_bits = compute_code_lengths(model, [text])
    monkeypatch.setattr(mixing, "WEIGHT_INERTIA", 1e30)
    frozen_weights_bits = compute_code_lengths(model, [text])
    monkeypatch.setattr(mixing, "GAIN_INERTIA", 1e30)
    assert adaptive_bits < frozen_weights_bits < compute_code_lengths(model, [text])


def test_score_depends_only_on_document_tokens(model):
    text = generate_text(3, 400)
    batch_bits = compute_code_lengths(
        model, [generate_text(4, 9000), text, "", text.upper().replace(" ", " \n")]
    )
    assert batch_bits[[1, 3]] == pytest.approx(
        compute_code_lengths(model, [text])[0], rel=1e-5
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = lm.train_language_model(make_documents_df(spark, []), max_slot_bits=8)
    scored = lm.score_texts(make_documents_df(spark, ["two words"]), empty_model)
    assert_rows_equal(scored.select("n_tokens", "n_known", "base_score"), [(3, 0, 0.0)])
    assert column(scored, "score")[0] < 0


def test_job_trains_only_on_training_split(spark, sample):
    docs = {doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")}
    held_out = {doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in docs.keys() - held_out for token in tokenize(docs[doc_id])
    )
    rows = collect_rows(jobs.language_model_scores(spark, sample))
    expected = []
    for doc_id, text in docs.items():
        n_tokens, n_known, score = reference_score(text, counts)
        expected.append(
            (doc_id, doc_id in held_out, n_tokens, n_known, counts.total(), score)
        )
    assert_rows_equal([row[:6] for row in rows], expected)
    assert np.median([row[7] for row in rows if row[1]]) < 2.6
