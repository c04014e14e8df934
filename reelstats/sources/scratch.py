"""Intermediate results, written to the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage and outlives any executor. Unlike a cached or checkpointed DataFrame
it also tells the optimizer its true size, so later joins choose their strategy on facts.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.files import Location

_RUN_FOLDER = f"reelstats-{uuid.uuid4().hex}"
_current_folder = ContextVar("scratch folder", default=_RUN_FOLDER)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return (
        f"{get_shared_root(spark)}/{_current_folder.get()}/{prefix}-{uuid.uuid4().hex}"
    )


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames backed by it become unreadable."""
    Location(spark, f"{get_shared_root(spark)}/{_RUN_FOLDER}").remove()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a separate scratch directory within the context and delete it on exit."""
    scratch_dir = f"{_RUN_FOLDER}/block-{uuid.uuid4().hex}"
    token = _current_folder.set(scratch_dir)
    try:
        yield
    finally:
        _current_folder.reset(token)
        Location(spark, f"{get_shared_root(spark)}/{scratch_dir}").remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result."""
    return materialize_and_aggregate(rows)[0]


def materialize_and_aggregate(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and evaluate ``aggregates`` over them in the same pass."""
    return _write(rows, new_scratch_path(rows.sparkSession, "step"), aggregates)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_and_aggregate(rows, num_rows=F.count("*"))
    return materialized, metrics["num_rows"]


class IterationCheckpoint:
    """Checkpoint for iterative algorithms that retains only the latest iteration on disk."""

    def __init__(self):
        self._folder: str | None = None

    def advance(self, rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Like :func:`materialize_and_aggregate`, but also delete the previous result's files."""
        previous_path, self._folder = self._folder, new_scratch_path(
            rows.sparkSession, "pass"
        )
        result = _write(rows, self._folder, aggregates)
        if previous_path:
            Location(rows.sparkSession, previous_path).remove()
        return result


def _write(
    rows: DataFrame, path: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    (rows.observe(observation, *metric_exprs) if metric_exprs else rows).write.parquet(
        path
    )
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized, observation.get if metric_exprs else {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the scratch root directory shared by the driver and all executors."""
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root_dir:
        return root_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a process-scoped temp directory for local sessions with no checkpoint directory."""
    return tempfile.TemporaryDirectory(prefix="reelstats-", ignore_cleanup_errors=True)
