"""Test the co-star network jobs on graphs with long paths, large casts and planted communities."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from pathlib import Path

import numpy as np
import pytest

from reelstats import customers, network
from reelstats.operators.graph import adjacency, communities, distances
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_query,
    collect_rows,
    write_tables,
)

FILM_ACTOR_PAIRS_SQL = """
    SELECT DISTINCT actor_id, film_id
    FROM film_actor JOIN actor USING (actor_id) JOIN film USING (film_id)
"""


def write_casts(folder, casts, **other_tables):
    actors = {actor for cast in casts for actor in cast} | {-1}
    return write_tables(
        folder,
        actor=[(actor,) for actor in actors],
        film=[(film,) for film in range(len(casts))],
        film_actor=[(actor, film) for film, cast in enumerate(casts) for actor in cast],
        **other_tables,
    )


@pytest.fixture(scope="module")
def chains(tmp_path_factory):
    """A star joined to a 150-node path with a shortcut, a separate cycle and an isolated actor."""
    path = [0, *random.Random(0).sample(range(100, 250), 150)]
    star = [(0, actor) for actor in range(1, 9)]
    cycle = pairwise([*range(300, 330), 300])
    casts = [*star, *pairwise(path), (path[20], path[40]), *cycle, [400]]
    return write_casts(tmp_path_factory.mktemp("chains"), casts)


@pytest.fixture(scope="module")
def giant_casts(tmp_path_factory):
    """A skewed dataset: three large overlapping casts, many small ones and rentals across them."""
    rng = random.Random(0)
    casts = [rng.sample(range(90), 45) for _ in range(3)]
    casts += [rng.sample(range(120), rng.randint(1, 5)) for _ in range(40)]
    films = [*range(len(casts)), *[0, 1, 2] * 12]
    return write_casts(
        tmp_path_factory.mktemp("giants"),
        casts,
        inventory=[(film, film) for film in range(len(casts))],
        rental=[
            (rental_id, rng.choice(films), rng.randrange(150))
            for rental_id in range(600)
        ],
        rental_customer=[(customer,) for customer in range(140)],
    )


@pytest.mark.parametrize("job", [network.costar_components, network.actor_separation])
def test_job_matches_sql_on_long_paths(spark, chains, job):
    assert_matches_sql(job, job(spark, chains), chains)


def test_separation_matches_sql_when_stride_growth_is_capped(
    spark, chains, monkeypatch
):
    monkeypatch.setattr(distances, "SMALL_STEP_ROWS", 8000)
    assert_matches_sql(
        network.actor_separation, network.actor_separation(spark, chains), chains
    )


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize(
    "job",
    [
        network.costar_pairs,
        network.costar_components,
        network.actor_separation,
        customers.customer_favorite_actor,
    ],
)
def test_job_matches_sql_on_large_casts(spark, giant_casts, job):
    assert assert_matches_sql(job, job(spark, giant_casts), giant_casts) > 0


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize("graph", ["sample", "messy", "chains", "giant_casts"])
def test_influence_matches_exact_pagerank(spark, request, monkeypatch, graph):
    monkeypatch.setattr(adjacency, "NEIGHBOURS_PER_ROW", 4)
    folder = request.getfixturevalue(graph)
    actors = [
        actor
        for (actor,) in run_query(folder, "SELECT actor_id FROM actor ORDER BY ALL")
    ]
    adjacency_matrix = np.zeros((len(actors), len(actors)))
    pairs_sql = f"SELECT a.actor_id, b.actor_id FROM ({FILM_ACTOR_PAIRS_SQL}) a JOIN ({FILM_ACTOR_PAIRS_SQL}) b USING (film_id)"
    for src, dst in run_query(folder, pairs_sql):
        adjacency_matrix[actors.index(src), actors.index(dst)] = src != dst
    degrees = adjacency_matrix.sum(axis=0)
    transition_matrix = np.where(
        degrees > 0, adjacency_matrix / np.maximum(degrees, 1), 1 / len(actors)
    )
    restart = np.full(len(actors), 0.15 / len(actors))
    exact_ranks = np.linalg.solve(
        np.eye(len(actors)) - 0.85 * transition_matrix, restart
    )

    result = network.actor_influence(spark, folder).toPandas().sort_values("actor_id")
    assert list(result.actor_id) == actors
    assert list(result.num_costars) == list(degrees)
    np.testing.assert_allclose(result.influence, exact_ranks, rtol=0.0005)


@pytest.mark.usefixtures("small_limits")
@pytest.mark.parametrize(
    "gala", [[], range(120)], ids=["alone", "with a film of everybody"]
)
def test_planted_communities_are_recovered(spark, tmp_path, gala):
    rng = random.Random(1)
    planted_communities = [range(start, 120, 10) for start in range(10)]
    casts = [
        rng.sample(members, 5) + rng.sample(range(120), rng.random() < 0.3)
        for members in planted_communities
        for _ in range(20)
    ]
    folder = write_casts(tmp_path, [*casts, gala, [500, 501], [600]])
    rows_by_actor = {
        row.actor_id: row for row in network.actor_communities(spark, folder).collect()
    }

    for actor in range(120):
        assert (
            rows_by_actor[actor].community_id,
            rows_by_actor[actor].community_size,
        ) == (actor % 10, 12)
        assert rows_by_actor.pop(actor).inside_share > 0.5
    assert sorted(map(tuple, rows_by_actor.values())) == [
        (-1, -1, 1, None),
        (500, 500, 2, 1.0),
        (501, 500, 2, 1.0),
        (600, 600, 1, None),
    ]


def assert_converged_with_correct_shares(rows: list[tuple], casts: list) -> None:
    """Enumerate all edges to verify each share and that no single move improves modularity."""
    community_by_actor = {actor: community for actor, community, *_ in rows}
    weights, volumes = defaultdict(Counter), Counter()
    for cast in casts:
        for actor, costar in permutations(cast, 2):
            weights[actor][community_by_actor[costar]] += 1 / (len(cast) - 1)
            volumes[community_by_actor[actor]] += 1 / (len(cast) - 1)
    for actor, current_label, _, inside_share in rows:
        strength = weights[actor].total()
        assert inside_share == (
            pytest.approx(weights[actor][current_label] / strength)
            if strength
            else None
        )
        modularity_gains = {
            label: weights[actor][label]
            - (volumes[label] - strength * (label == current_label))
            * strength
            / volumes.total()
            for label in [current_label, *weights[actor]]
        }
        assert max(modularity_gains.values()) <= modularity_gains[current_label] + 1e-6


@pytest.mark.parametrize("cast_size", [256, 257])
def test_shares_are_correct_on_both_sides_of_hub_threshold(spark, tmp_path, cast_size):
    casts = [range(cast_size), *([actor, actor + 1] for actor in range(0, 100, 2))]
    rows = collect_rows(network.actor_communities(spark, write_casts(tmp_path, casts)))
    assert_converged_with_correct_shares(rows, casts)


def test_communities_are_independent_of_hub_threshold(spark, giant_casts, request):
    baseline_rows = collect_rows(network.actor_communities(spark, giant_casts))
    casts = run_query(
        giant_casts,
        f"SELECT list(actor_id) FROM ({FILM_ACTOR_PAIRS_SQL}) GROUP BY film_id",
    )
    assert_converged_with_correct_shares(baseline_rows, [cast for (cast,) in casts])
    request.getfixturevalue("small_limits")
    assert_rows_equal(network.actor_communities(spark, giant_casts), baseline_rows)


def test_community_detection_raises_on_non_convergence(spark, giant_casts, monkeypatch):
    monkeypatch.setattr(communities, "MAX_SWEEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        network.actor_communities(spark, giant_casts)


def test_intermediate_checkpoints_are_deleted(spark, giant_casts):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("reelstats-*/pass-*"))
    network.actor_influence(spark, giant_casts)
    assert len(set(checkpoint_dir.glob("reelstats-*/pass-*")) - existing_paths) == 1
