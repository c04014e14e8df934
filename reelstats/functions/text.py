"""Name formatting and pattern matching. String comparisons are exact unless noted otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join first and last name with a space. Nulls are treated as empty; the space is kept."""
    return F.concat_ws("", first, F.lit(" "), last)


def pattern_labels(column: str, patterns: Sequence[str]) -> Column:
    """Return an array with ``'<pattern> condition'`` for each LIKE pattern the column matches."""
    labels = [
        F.when(F.col(column).like(pattern), f"{pattern} condition")
        for pattern in dict.fromkeys(patterns)
    ]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def normalize_name(name: Column) -> Column:
    """Normalize a non-null ``name`` to NFC, lowercase it, and collapse and trim spaces."""
    # Spark has no function for Unicode normalization, but ships the ICU library that does it.
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    composed = F.java_method(normalizer, F.lit("compose"), name, F.lit(False))
    return F.trim(F.regexp_replace(F.lower(composed), " +", " "))
