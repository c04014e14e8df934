"""Column expressions shared by the quality rules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark's subexpression elimination does not apply inside lambdas, so an array that a lambda
    indexes would otherwise be recomputed for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def words_of(text: Column) -> Column:
    """Split ``text`` into non-empty words on ASCII whitespace."""
    normalized = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
