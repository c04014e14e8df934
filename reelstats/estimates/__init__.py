"""Approximate aggregates from sketches and samples, with known error."""

from reelstats.estimates.audiences import (
    approx_actor_audience,
    approx_category_audience,
)
from reelstats.estimates.previews import (
    approx_city_hours_percentiles,
    approx_top_films,
    sampled_category_revenue,
)

__all__ = [
    "approx_actor_audience",
    "approx_category_audience",
    "approx_city_hours_percentiles",
    "approx_top_films",
    "sampled_category_revenue",
]
