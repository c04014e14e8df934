"""Reference SQL queries that define the expected output of jobs.

Each job that can be expressed in SQL has a ``<job>.sql`` file next to its module. These files use
the DuckDB dialect and are written for clarity, without the optimizations that make the jobs scale.
The tests compare each job's output against its reference query.
"""

import inspect
from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job`` with its default parameters, or None if it has none."""
    path = resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
