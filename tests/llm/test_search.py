"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from reelstats.llm import jobs, search
from tests.llm.texts import read_sample_rows
from tests.support import assert_rows_equal, make_df

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_upper_bounds_are_at_least_exact_scores(width):
    components = np.random.default_rng(width).integers(-(10**6), 10**6, (40, width))
    vectors = search.Vectors.of(np.arange(40), components)
    for level in vectors.levels:
        assert (level @ level.T >= components @ components.T).all()


def test_pruning_drops_most_smooth_vectors_and_retains_top_k():
    components = np.random.default_rng(0).integers(-9, 10, (500, 64)).cumsum(axis=1)
    vectors = search.Vectors.of(np.arange(500), components)
    scores = components[:20] @ components[20:].T
    thresholds = np.sort(scores)[:, -5]
    retained_pairs = set(
        zip(*search.prune_by_upper_bound(vectors[:20], vectors[20:], thresholds))
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= retained_pairs
    assert len(retained_pairs) < 0.03 * scores.size


def test_handles_ties_duplicates_and_mixed_dimensions_across_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 300)
    rng = np.random.default_rng(1)
    rows = [(i - 9, rng.integers(-2, 3, 9 - i % 3).tolist()) for i in range(150)]
    rows += [(i, [2] * 9) for i in range(200, 280)] + [rows[3], rows[3], (300, [])]
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, rows + [(None, [9] * 9), (303, None), (306, [9, None])]
    )
    result_df = search.top_inner_products(
        vectors_df.where("vec_id % 3 = 0"), vectors_df, k=4
    )
    assert_rows_equal(
        result_df, brute_force_top_k([row for row in rows if row[0] % 3 == 0], rows, 4)
    )


def test_handles_few_or_no_candidates_and_column_name_collisions(spark):
    vectors_df = make_df(
        spark, f"{VECTOR_SCHEMA}, score string, row int", [(0, [1, 2]), (1, [-3, 1])]
    )
    assert_rows_equal(
        search.top_inner_products(vectors_df, vectors_df, k=5),
        [(0, 1, 1, -1), (1, 1, 0, -1)],
    )
    assert_rows_equal(
        search.top_inner_products(vectors_df, vectors_df.limit(0), k=5), []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [None], [math.nan], [math.inf, 0.0], [-math.inf]]
    vectors_df = make_df(
        spark,
        "embedding array<float>",
        [(v,) for v in [[0.5, -0.001], *invalid_vectors]],
    )
    assert_rows_equal(search.quantize(vectors_df, 256), [([128, -1],)])


def test_job_finds_top_five_neighbors(spark, sample):
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_sample_rows("embeddings")
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert_rows_equal(jobs.nearest_embeddings(spark, sample), expected)
