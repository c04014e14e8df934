"""Prediction, recommendation and segmentation models that can be evaluated on held-out data."""

from reelstats.models.categories import film_category_prediction
from reelstats.models.demand import category_demand_forecast
from reelstats.models.recommendations import film_recommendations
from reelstats.models.risks import customer_lapse_prediction, late_return_prediction
from reelstats.models.segments import customer_taste_segments

__all__ = [
    "category_demand_forecast",
    "customer_lapse_prediction",
    "customer_taste_segments",
    "film_category_prediction",
    "film_recommendations",
    "late_return_prediction",
]
