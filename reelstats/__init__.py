"""Spark analytics jobs for a film-rental business.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
folder of Parquet tables or a :class:`Tables`. Jobs are grouped into one package per subject, such
as :mod:`reelstats.reports` and :mod:`reelstats.stock`; ``python -m reelstats list`` lists them all.
"""

from reelstats.session import build_session
from reelstats.sources.scratch import release_scratch
from reelstats.sources.store import TableStore
from reelstats.sources.tables import InputError, Tables

__all__ = ["InputError", "TableStore", "Tables", "build_session", "release_scratch"]
