"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelstats import (
    customers,
    estimates,
    models,
    network,
    quality,
    rankings,
    reports,
    revenue,
    stock,
    streaming,
    warehouse,
)

SUBJECTS = (
    reports,
    rankings,
    revenue,
    stock,
    customers,
    network,
    quality,
    warehouse,
    streaming,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for subject in SUBJECTS
    for name, job in inspect.getmembers(subject, inspect.isfunction)
}
