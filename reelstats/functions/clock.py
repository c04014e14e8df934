"""Wall-clock arithmetic on timestamps without a time zone (``timestamp_ntz``).

These functions are independent of the session time zone. Spark's ``date_trunc``, ``timestamp_diff``
and ``unix_timestamp`` are not, and give different results around daylight saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed seconds from ``start`` to ``end``, with microsecond precision.

    The result is a decimal so that its sum neither overflows nor depends on row order.
    """
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds for sorting and comparison; summing them may overflow."""
    return (elapsed_seconds(start, end) * MICROS_PER_SECOND).cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of 24-hour periods from ``start`` to ``end``."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def elapsed_whole_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete 24-hour periods from ``start`` to ``end``."""
    return F.extract(F.lit("DAY"), _to_column(end) - _to_column(start)).cast("long")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return elapsed_micros(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def rental_seconds() -> Column:
    """Return the rental duration in seconds, or null if either date is null."""
    return elapsed_seconds("rental_date", "return_date")


def to_hours(seconds: Column | str) -> Column:
    """Convert seconds to fractional hours. Apply after summing to keep the sum exact."""
    return _to_column(seconds).cast("double") / SECONDS_PER_HOUR


def add_days(timestamp: Column | str, days: Column | int) -> Column:
    """Add ``days`` 24-hour periods to ``timestamp``."""
    return _to_column(timestamp) + F.make_dt_interval(F.lit(days))


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
