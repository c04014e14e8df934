"""Revenue breakdowns and revenue leakage checks."""

from reelstats.revenue.breakdowns import (
    film_revenue_concentration,
    monthly_category_revenue,
    revenue_subtotals,
)
from reelstats.revenue.leaks import (
    repeated_payments,
    revenue_reconciliation,
    unpaid_rentals,
)

__all__ = [
    "film_revenue_concentration",
    "monthly_category_revenue",
    "repeated_payments",
    "revenue_reconciliation",
    "revenue_subtotals",
    "unpaid_rentals",
]
