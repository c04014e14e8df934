"""The seven standard reports, their drill-down views, and report publishing."""

from reelstats.reports.drilldown import (
    actor_names,
    actor_names_by_rentals,
    actors_ranked_by_films,
    all_city_group_customers,
    category_hours_across_cities,
    category_revenues,
    city_group_customers,
    city_group_hours,
    copies_without_film,
    customer_activity_by_address,
    customer_statuses,
    customers_by_city_prefix,
    customers_by_city_substring,
    film_titles,
    films_in_category,
    leading_actors,
    most_rented_films,
    rental_details,
    rental_lengths_in_hours,
    rental_lengths_in_seconds,
    stock_levels,
    table_rows,
    titled_films_per_actor,
)
from reelstats.reports.publish import publish_reports
from reelstats.reports.standard import (
    customer_activity_by_city,
    films_not_in_inventory,
    films_per_category,
    top_actors_by_rentals,
    top_actors_in_category,
    top_category_by_rental_hours,
    top_revenue_category,
)

__all__ = [
    "actor_names",
    "actor_names_by_rentals",
    "actors_ranked_by_films",
    "all_city_group_customers",
    "category_hours_across_cities",
    "category_revenues",
    "city_group_customers",
    "city_group_hours",
    "copies_without_film",
    "customer_activity_by_address",
    "customer_activity_by_city",
    "customer_statuses",
    "customers_by_city_prefix",
    "customers_by_city_substring",
    "film_titles",
    "films_in_category",
    "films_not_in_inventory",
    "films_per_category",
    "leading_actors",
    "most_rented_films",
    "publish_reports",
    "rental_details",
    "rental_lengths_in_hours",
    "rental_lengths_in_seconds",
    "stock_levels",
    "table_rows",
    "titled_films_per_actor",
    "top_actors_by_rentals",
    "top_actors_in_category",
    "top_category_by_rental_hours",
    "top_revenue_category",
]
