"""Graph analytics on actors and the films they share."""

from reelstats.network.collaborations import costar_pairs, similar_films_by_cast
from reelstats.network.structure import (
    actor_communities,
    actor_influence,
    actor_separation,
    costar_components,
)

__all__ = [
    "actor_communities",
    "actor_influence",
    "actor_separation",
    "costar_components",
    "costar_pairs",
    "similar_films_by_cast",
]
