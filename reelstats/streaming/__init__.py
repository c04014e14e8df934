"""Streaming jobs that update stored tables from new files, exactly once across restarts.

Each job takes an ``output`` directory for its tables and checkpoint. Rerunning with the same
directory processes only new data. Static tables are read as of the start of the run.
"""

from reelstats.streaming.daily import stream_daily_city_rentals, stream_trending_films
from reelstats.streaming.payments import (
    stream_payment_ingest,
    stream_rental_payment_match,
)
from reelstats.streaming.reports import (
    stream_category_revenue,
    stream_rental_hours_from_changes,
    stream_top_actors,
)
from reelstats.streaming.runner import Pace
from reelstats.streaming.status import stream_copy_status, stream_customer_sessions

__all__ = [
    "Pace",
    "stream_category_revenue",
    "stream_copy_status",
    "stream_customer_sessions",
    "stream_daily_city_rentals",
    "stream_payment_ingest",
    "stream_rental_hours_from_changes",
    "stream_rental_payment_match",
    "stream_top_actors",
    "stream_trending_films",
]
