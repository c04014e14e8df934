"""Output table storage with atomic multi-table commits.

Overwriting Parquet in place deletes the old data before the new data is durable, and cannot update
two tables atomically. Instead, every write goes to a new directory, and a small commit file then
lists the current directories::

    <output>/<table>/<write>/part=<partition>/*.parquet
    <output>/_commits/<number>.json

Uncommitted writes from an interrupted run are invisible to readers. This module never deletes
files; :meth:`TableStore.superseded_paths` lists what a retention job may remove. Concurrent writers
to the same output directory are not supported.
"""

import copy
import json
import os
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.sources.files import Location
from reelstats.sources.scratch import new_scratch_path

Output = str | os.PathLike | None

NULL_PARTITION = "none"
MAX_FOLDERS_PER_PARTITION = 32

# Write directories are named by target commit number, plus a random suffix unique to each attempt.
_WRITE_NAME_PATTERN = re.compile(r"(\d{12})-[0-9a-f]{12}")


@dataclass(frozen=True)
class StoredTable:
    """An output table definition: name, DDL schema and SQL partition expression.

    The partition expression must have low cardinality, such as a month or an
    :func:`id_range_partition_expr`.

    A table with a ``fold`` is merge-on-read: updates are appended as partial rows, and ``fold`` is
    the query over ``{rows}`` that merges them. Compaction persists the merged result.
    """

    name: str
    columns: str
    partition_by: str | None = None
    fold: str | None = None

    @staticmethod
    def like(name: str, rows: DataFrame) -> "StoredTable":
        """Define an unpartitioned table with the schema of ``rows``."""
        return StoredTable(name, rows.schema.toNullable().toDDL())

    def partition(self) -> Column:
        return F.coalesce(
            F.expr(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition()).distinct().collect()]


def id_range_partition_expr(column: str) -> str:
    """Return a SQL expression that maps an id to the lower bound of its range partition.

    Ids issued at about the same time share a range, so a batch of recent rows touches few
    partitions. Ranges span at least 65,536 ids and widen as ids grow, with 32 ranges per power of
    two, so a table of any size has at most a few thousand partitions.
    """
    shift_bits = f"greatest(16, int(log2(abs(double({column})))) - 5)"
    return f"shiftleft(shiftright({column}, {shift_bits}), {shift_bits})"


class TableStore:
    """Transactional store for the tables in one output directory (scratch storage by default).

    Incremental writers identify themselves with ``owner``. Opening a directory that belongs to a
    different owner raises ``ValueError``.
    """

    def __init__(
        self, spark: SparkSession, output: Output = None, owner: str | None = None
    ):
        self.spark = spark
        path = (
            new_scratch_path(spark, "output") if output is None else os.fspath(output)
        )
        self.folder = Location(spark, path)
        self._state = {"commit": 0, "batch_id": -1, "tables": {}}
        if commits := self._commit_files():
            self._state = json.loads((self.folder / commits[-1]).read_text())
        if owner is not None and self._state.setdefault("owner", owner) != owner:
            raise ValueError(
                f"{path} belongs to {self._state['owner']}, not to {owner}"
            )

    @property
    def table_names(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def last_batch_id(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self._state["batch_id"]

    @property
    def stream_id(self) -> str | None:
        """The id of the streaming query whose batches were committed."""
        return self._state.get("stream_id")

    def partitions(self, table: StoredTable) -> list[str]:
        return list(self._folders(table.name))

    def read(
        self, table: StoredTable | str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions; the result is empty if the table was never written.

        The DataFrame is a snapshot and is unaffected by later writes.
        """
        if isinstance(table, str):
            table = self._stored(table)
        paths = [
            f"{self.folder}/{folder}"
            for partition, folders in self._folders(table.name).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        rows = self.spark.read.schema(table.columns).parquet(*paths)
        rows = rows if paths else rows.limit(0)
        return self.spark.sql(table.fold, rows=rows) if table.fold else rows

    def create_views(self, database: str) -> None:
        """Register each table as the catalog view ``<database>.<table>`` for SQL access.

        Views are pinned to the current commit, so call this again after a run. No data is copied.
        """
        for table in map(self._stored, self.table_names):
            folders = [
                folder
                for paths in self._folders(table.name).values()
                for folder in paths
            ]
            path_glob = f"{self.folder.qualified()}/{{{','.join(folders)}}}".replace(
                "`", "``"
            )
            empty_relation = (
                f"(SELECT inline(CAST(array() AS ARRAY<STRUCT<{table.columns}>>)))"
            )
            relation = f"parquet.`{path_glob}`" if folders else empty_relation
            query = (table.fold or "SELECT * FROM {rows}").format(rows=relation)
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{table.name} AS {query}")

    @contextmanager
    def transaction(
        self, batch_id: int | None = None, stream_id: str | None = None
    ) -> Iterator[None]:
        """Commit all writes in the block atomically, rolling back on failure."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            self._state["commit"] += 1
            if batch_id is not None:
                self._state.update(batch_id=batch_id, stream_id=stream_id)
            staged_commit = self.folder / f"_commits/{uuid.uuid4().hex}.draft"
            staged_commit.write_text(json.dumps(self._state, indent=1))
            staged_commit.rename_to(
                self.folder / _get_commit_path(self._state["commit"])
            )
        except BaseException:
            self._state = previous_state
            raise

    def replace(
        self,
        table: StoredTable,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Drop the given partitions (the whole table by default) and append ``rows``."""
        active_folders = {
            partition: folders
            for partition, folders in self._folders(table.name).items()
            if partitions is not None and partition not in partitions
        }
        for partition, folder in self._write(table, rows).items():
            active_folders[partition] = [*active_folders.get(partition, []), folder]
        metadata = {
            "columns": table.columns,
            "fold": table.fold,
            "folders": active_folders,
        }
        self._state["tables"][table.name] = metadata

    def append(self, table: StoredTable, rows: DataFrame) -> None:
        """Append ``rows``, then compact any partitions fragmented by repeated appends."""
        self.replace(table, rows, partitions=())
        fragmented = [
            partition
            for partition, folders in self._folders(table.name).items()
            if len(folders) > MAX_FOLDERS_PER_PARTITION
        ]
        if fragmented:
            self.replace(table, self.read(table, fragmented), fragmented)

    def superseded_paths(self) -> list[str]:
        """List the directories and commit files needed only by readers of earlier commits."""
        latest_commit = _get_commit_path(self._state["commit"])
        superseded = [
            commit for commit in self._commit_files() if commit < latest_commit
        ]
        for table in self.table_names:
            active = {
                folder
                for folders in self._folders(table).values()
                for folder in folders
            }
            for write_dir in self._finished_writes(table):
                partition_dirs = self._partition_folders(write_dir).values()
                if active.isdisjoint([write_dir, *partition_dirs]):
                    superseded.append(write_dir)
                else:
                    superseded.extend(
                        folder for folder in partition_dirs if folder not in active
                    )
        return [f"{self.folder}/{path}" for path in superseded]

    def _stored(self, name: str) -> StoredTable:
        metadata = self._state["tables"][name]
        return StoredTable(name, metadata["columns"], fold=metadata.get("fold"))

    def _commit_files(self) -> list[str]:
        names = (self.folder / "_commits").children()
        return [f"_commits/{name}" for name in names if name.endswith(".json")]

    def _finished_writes(self, table: str) -> list[str]:
        """List a table's write directories, excluding any that a running job has yet to commit."""
        return [
            f"{table}/{name}"
            for name in (self.folder / table).children()
            if (match := _WRITE_NAME_PATTERN.fullmatch(name))
            and int(match[1]) <= self._state["commit"]
        ]

    def _folders(self, table: str) -> dict[str, list[str]]:
        return self._state["tables"].get(table, {}).get("folders", {})

    def _write(self, table: StoredTable, rows: DataFrame) -> dict[str, str]:
        write_dir = (
            f"{table.name}/{self._state['commit'] + 1:012d}-{uuid.uuid4().hex[:12]}"
        )
        rows = rows.select(
            [
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(table.columns)
            ]
        )
        if table.partition_by is None:
            rows.write.parquet(f"{self.folder}/{write_dir}")
            return {NULL_PARTITION: write_dir}
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = rows.withColumn("part", table.partition()).hint(
            "rebalance", "part"
        )
        rebalanced.write.partitionBy("part").parquet(f"{self.folder}/{write_dir}")
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        return {
            name.removeprefix("part="): f"{write_dir}/{name}"
            for name in (self.folder / write_dir).children()
            if name.startswith("part=")
        }


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:012d}.json"
