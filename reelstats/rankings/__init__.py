"""Rankings and comparisons that extend the standard reports to every category, city and month."""

from reelstats.rankings.categories import (
    category_scorecard,
    rental_hours_by_category_city,
    top_category_per_city,
)
from reelstats.rankings.leaders import (
    actor_rental_ranking,
    top_actors_per_category,
    top_films_per_category_month,
)

__all__ = [
    "actor_rental_ranking",
    "category_scorecard",
    "rental_hours_by_category_city",
    "top_actors_per_category",
    "top_category_per_city",
    "top_films_per_category_month",
]
