"""Customer activity, spending and preferences."""

from reelstats.customers.activity import (
    cohort_retention,
    dormant_customers_by_city,
    rolling_renting_customers,
)
from reelstats.customers.spending import customer_statements, customer_value_scores
from reelstats.customers.tastes import (
    also_rented_films,
    customer_favorite_actor,
    frequent_film_sets,
)

__all__ = [
    "also_rented_films",
    "cohort_retention",
    "customer_favorite_actor",
    "customer_statements",
    "customer_value_scores",
    "dormant_customers_by_city",
    "frequent_film_sets",
    "rolling_renting_customers",
]
