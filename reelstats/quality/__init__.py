"""Data quality checks: profiling, referential integrity, validation and duplicate detection."""

from reelstats.quality.audits import join_integrity_audit, table_profile
from reelstats.quality.duplicates import actor_name_collisions, near_duplicate_titles
from reelstats.quality.validation import validate_rentals

__all__ = [
    "actor_name_collisions",
    "join_integrity_audit",
    "near_duplicate_titles",
    "table_profile",
    "validate_rentals",
]
