"""Monetary expressions that use decimals throughout, so totals are exact in any row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum, or null if all amounts are null."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)
