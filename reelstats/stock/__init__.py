"""Inventory utilization and rental return metrics."""

from reelstats.stock.returns import (
    overdue_rentals,
    rental_hours_percentiles,
    rentals_out_per_day,
    return_curve_by_category,
)
from reelstats.stock.usage import (
    copy_utilization,
    film_peak_demand,
    films_never_rented,
    overlapping_rentals,
)

__all__ = [
    "copy_utilization",
    "film_peak_demand",
    "films_never_rented",
    "overdue_rentals",
    "overlapping_rentals",
    "rental_hours_percentiles",
    "rentals_out_per_day",
    "return_curve_by_category",
]
