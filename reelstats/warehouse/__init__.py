"""Warehouse jobs for downstream reporting: rental facts, change data capture and data erasure."""

from reelstats.warehouse.changes import merge_rental_changes
from reelstats.warehouse.erasure import erase_former_customers
from reelstats.warehouse.facts import build_rental_facts
from reelstats.warehouse.history import build_rental_history

__all__ = [
    "build_rental_facts",
    "build_rental_history",
    "erase_former_customers",
    "merge_rental_changes",
]
