"""Test the quality classifier against a dense ridge regression solution and held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reelstats.llm import jobs, quality
from reelstats.llm.quality.classifier import FourierFeatures, fit_isotonic_regression
from reelstats.llm.quality.statistics import STATISTICS, compute_text_statistics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import make_df, collect_rows, get_sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_statistics_for_empty_and_short_texts():
    empty_stats, short_stats = compute_text_statistics(
        pa.array(["", "Go go go GO 42!\n"])
    )
    assert not empty_stats.any()
    expected = {
        "upper_case_share": 3 / 16,
        "digit_share": 2 / 16,
        "exclamation_share": 1 / 16,
        "log_words": math.log(6),
        "letterless_word_share": 1 / 5,
        "repeated_word_share": 3 / 5,
        "repeated_trigram_share": 1 / 5,
    }
    assert {
        name: short_stats[STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    scales = np.array([1.0, 2.0, 0.5])
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_decreasing_bins():
    knots, values = fit_isotonic_regression(
        [(3.0, 1, 4), (1.0, 0, 2), (2.0, 3, 4), (4.0, 5, 5)]
    )
    assert (knots.tolist(), values.tolist()) == ([1, 2, 3, 4], [0, 0.5, 0.5, 1])


def test_distributed_fit_matches_dense_ridge_solution(spark):
    # Every other text is deliberately corrupted for the test.
    texts = [
        generate_text(i, 60 + i).replace(" ", "$$ " if i % 2 else " ")
        for i in range(80)
    ]
    targets = np.array([0.5, *(1 - i % 2 for i in range(1, 80))])
    labels = [(i, 1 - i % 2) for i in range(80)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    unlabeled_texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    docs_df = quality.with_statistics(
        make_documents_df(spark, texts + unlabeled_texts).repartition(3)
    )
    model = quality.fit_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), 32, penalty=0.1
    )

    features = model.features(compute_text_statistics(pa.array(texts)))
    gram = features.T @ features + 0.1 * np.eye(32)
    expected_weights = np.linalg.solve(gram, features.T @ (targets - targets.mean()))
    assert model.weights == pytest.approx(expected_weights)
    scores = np.array(column(quality.with_quality_score(docs_df, model), "score"))
    assert ((0 <= scores) & (scores <= 1)).all()
    assert ((scores[1:80] >= 0.7) == targets[1:]).all()


@pytest.mark.parametrize("labels, score", [([], 1.0), ([(0, 0), (1, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = quality.with_statistics(
        make_documents_df(spark, ["one", None, generate_text(1, 90)])
    )
    model = quality.fit_quality_model(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), num_features=8
    )
    assert column(quality.with_quality_score(docs_df, model), "score") == [score] * 3


def test_job_predicts_held_out_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = collect_rows(jobs.quality_scores(spark, get_sample_dir("sf0.1")))
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in rows)
    for label in (0, 1):
        is_correct = [
            row[3] == label
            for row in rows
            if row[1] and true_labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) > 0.95
    training_ids = {
        row[0]
        for row in collect_rows(jobs.training_labels(spark, get_sample_dir("sf0.1")))
    }
    assert not training_ids & {row[0] for row in rows if row[1]}
