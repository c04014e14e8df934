"""Joins from customers to their cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import pattern_labels
from reelstats.sources.tables import Tables

# LIKE patterns for the standard report's city groups: starts with a capital A; contains a hyphen.
CITY_PATTERNS = ("A%", "%-%")


def customer_cities(tables: Tables, *customer_columns: str) -> DataFrame:
    """Return ``customer_columns`` and the ``city`` name for each customer with a matching city."""
    return _customers_in_cities(tables, tables.read("city"), customer_columns)


def customer_conditions(tables: Tables, patterns: Sequence[str]) -> DataFrame:
    """Return ``customer_id, condition`` for each pattern that a customer's city matches."""
    condition = F.explode(pattern_labels("city", patterns)).alias("condition")
    return _customers_in_cities(
        tables, tables.read("city").select("city_id", condition), ["customer_id"]
    )


def _customers_in_cities(
    tables: Tables, cities: DataFrame, customer_columns: Sequence[str]
) -> DataFrame:
    addresses = tables.read("address").join(cities, "city_id")
    customers = tables.read("rental_customer", "address_id", *customer_columns)
    return customers.join(addresses, "address_id").drop("address_id", "city_id")
