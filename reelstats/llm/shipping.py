"""Distribute files and this library's code to all executors, including those added later."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import reelstats
from reelstats.sources.files import Location
from reelstats.sources.scratch import get_shared_root

_shipped_app_ids: set[str] = set()


def ship_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute ``content`` to all executors and return its file name for ``SparkFiles.get``."""
    path = _write_file(spark, suffix, content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on Python workers, unless it was loaded from an archive."""
    package_dir = Path(reelstats.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    spark.sparkContext.addPyFile(_write_file(spark, ".zip", buffer.getvalue()))
    _shipped_app_ids.add(app_id)


def _write_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write ``content`` to shared storage and return its qualified path.

    The file is kept outside the scratch directory because new executors fetch every file the
    session has added.
    """
    path = f"{get_shared_root(spark)}/reelstats-files/{uuid.uuid4().hex}{suffix}"
    Location(spark, path).write_bytes(content)
    return Location(spark, path).qualified()
