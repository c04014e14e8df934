"""Tests that recommendations minimize data movement without dropping required candidates."""

import random
from unittest import mock

from pyspark.ml.recommendation import ALS

from reelstats.models import recommendations
from reelstats.operators import joins
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    settings,
    write_tables,
)


def test_als_blocks_match_core_count_and_rankings_are_pruned(
    spark, tmp_path, monkeypatch
):
    rng, films = random.Random(0), range(600)
    rented_films = [
        *films,
        *rng.choices(films, [1 / (film + 1) for film in films], k=2400),
    ]
    history = [(i, film, i % 500, "2024-01-01") for i, film in enumerate(rented_films)]
    write_tables(
        tmp_path,
        film=[(film,) for film in films],
        inventory=[(film, film) for film in films],
        rental_customer=[(customer,) for customer in range(500)],
        rental=[*history, (-1, 0, 0, "2024-06-01")],
    )
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(joins, "SPREAD_BYTES_PER_TASK", 1)
    with (
        settings(spark, {"spark.sql.shuffle.partitions": str(num_cores + 1)}),
        mock.patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as mock_fit,
        mock.patch.object(recommendations, "_first_unseen") as mock_first_unseen,
    ):
        recommendations.film_recommendations(spark, tmp_path)
    max_candidates = max(
        count
        for _, count in collect_rows(
            mock_first_unseen.call_args.args[1].groupBy("group").count()
        )
    )
    assert max_candidates < len(films) / 4
    als = mock_fit.call_args.args[0]
    assert als.getNumUserBlocks() == als.getNumItemBlocks() == num_cores


def test_block_count_scales_beyond_core_count_for_large_history(spark):
    num_rows = 1000 * recommendations.ROWS_PER_BLOCK + 1
    assert recommendations._num_blocks(spark.range(1), num_rows) == 1001


def test_pruning_preserves_top_k_scores(spark):
    scores = [
        1e30,
        2.0,
        1.0,
        1.0,
        0.99,
        1e-40,
        0.0,
        -0.0,
        -1e-40,
        -0.99,
        -1.0,
        -1.0,
        -1e30,
    ]
    depths = range(1, len(scores) + 2)
    scored_rows = [
        (depth, film, score) for depth in depths for film, score in enumerate(scores)
    ]
    pruned_df = recommendations._prune_low_scores(
        make_df(spark, "group int, film_id long, score double", scored_rows),
        make_df(spark, "group int, depth long", zip(depths, depths)),
    )
    top_k_rows = {row for row in scored_rows if row[2] >= min(scores[: row[0]])}
    assert top_k_rows <= set(collect_rows(pruned_df)) < set(scored_rows)


def test_recommendations_exclude_rented_films_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "POSITIONS_PER_ROW", 4)
    rng, films = random.Random(0), range(30)
    seen_by_customer = [
        range(20),
        [29],
        *(rng.sample(films, count) for count in range(1, 31)),
    ]
    members = [
        (customer, 0, len(seen)) for customer, seen in enumerate(seen_by_customer)
    ]
    ranking = [(0, film, -float(film), film + 1) for film in films]
    history = [
        (customer, film)
        for customer, seen in enumerate(seen_by_customer)
        for film in seen
    ]
    recommendations_df = recommendations._first_unseen(
        make_df(spark, "customer_id long, group int, count long", members),
        make_df(spark, "group int, film_id long, score double, position long", ranking),
        make_df(spark, "customer_id long, film_id long", history),
        3,
    )
    expected = [
        (customer, rank, film, -float(film))
        for customer, seen in enumerate(seen_by_customer)
        for rank, film in enumerate(sorted(set(films) - set(seen))[:3], 1)
    ]
    assert_rows_equal(recommendations_df, expected)
