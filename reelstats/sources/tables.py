"""Read input tables and validate them against their declared schemas."""

import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

from reelstats.sources.files import Location
from reelstats.sources.schemas import SCHEMAS, get_table_ddl

_INTEGERS_BY_WIDTH = (ByteType(), ShortType(), IntegerType(), LongType())
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")
_MISSING_TABLE_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


class InputError(ValueError):
    """An input table or column is missing or has the wrong type."""


class Tables:
    """The input tables of one rental business.

    Tables are opened lazily and only the requested columns are validated, so a job can run on
    any input that contains the tables and columns it reads.
    """

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def in_folder(
        spark: SparkSession,
        folder: str | os.PathLike,
        names: Mapping[str, str] | None = None,
    ) -> "Tables":
        """Return tables stored at ``<folder>/<table>.parquet``, each a file or a directory.

        ``names`` maps declared table names to physical names where they differ, such as
        ``{"rental_customer": "customer"}``.
        """
        return _ParquetTables(spark, os.fspath(folder), names or {})

    @staticmethod
    def in_catalog(
        spark: SparkSession, database: str, names: Mapping[str, str] | None = None
    ) -> "Tables":
        """Return tables from a session catalog database. See :meth:`in_folder` for ``names``."""
        return _CatalogTables(spark, database, names or {})

    @staticmethod
    def of_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        """Wrap existing DataFrames, keyed by declared table name."""
        return Tables(spark, frames.get)

    def narrowed(self, **filters: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Return a batch-only view of these tables with the given per-table filters applied."""
        return Tables(
            self.spark,
            lambda table: filters.get(table, lambda df: df)(self._open(table)),
        )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read ``columns`` (default: all declared) from ``table``, cast to their declared types."""
        projection = [
            self._declared(table, name) for name in columns or SCHEMAS[table].names
        ]
        return self._open(table).select(projection)

    def read_stream(
        self, table: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the declared columns of ``table`` as a stream of appended rows."""
        columns = [self._declared(table, name) for name in SCHEMAS[table].names]
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        return self._open_stream(table, options).select(columns)

    def _open_stream(self, table: str, options: dict) -> DataFrame:
        raise InputError(
            f"table '{table}' must be in a folder or catalog to be read as a stream"
        )

    def _open(self, table: str) -> DataFrame:
        if table not in self._opened:
            try:
                df = self._open_table(table)
            except AnalysisException as error:
                if error.getCondition() in _MISSING_TABLE_ERRORS:
                    raise InputError(
                        f"table '{table}' is missing: {error.getMessage()}"
                    ) from error
                raise
            if df is None:
                raise InputError(f"table '{table}' is missing")
            self._opened[table] = df
        return self._opened[table]

    def _declared(self, table: str, column: str) -> Column | str:
        expected = SCHEMAS[table][column].dataType
        actual = {field.name.lower(): field for field in self._open(table).schema}.get(
            column
        )
        if actual is None:
            raise InputError(f"table '{table}' lacks column '{column}'")
        if (actual.name, actual.dataType) == (column, expected):
            return column
        if not self._converts_without_loss(actual.dataType, expected):
            raise InputError(
                f"column '{column}' of table '{table}' is {actual.dataType.simpleString()}, "
                f"not {expected.simpleString()}"
            )
        return F.col(actual.name).cast(expected).alias(column)

    def _converts_without_loss(self, actual: DataType, expected: DataType) -> bool:
        if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
            return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(
                expected
            )
        if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
            return (
                actual.scale <= expected.scale
                and actual.precision - actual.scale
                <= expected.precision - expected.scale
            )
        if (actual, expected) == (TimestampType(), TimestampNTZType()):
            # Outside UTC, daylight saving transitions can shift durations by an hour.
            return self.spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES
        return actual == expected


class _ParquetTables(Tables):
    def __init__(self, spark: SparkSession, folder: str, names: Mapping[str, str]):
        self._paths = {
            table: f"{folder.rstrip('/')}/{names.get(table, table)}.parquet"
            for table in SCHEMAS
        }
        super().__init__(spark, self._open_files)

    def _open_files(self, table: str) -> DataFrame:
        """Read a table, skipping the schema inference job if a file matches the declared schema."""
        path, reader = self._paths[table], self.spark.read
        file_fields = {
            (f.name, f.type) for f in Location(self.spark, path).parquet_schema() or ()
        }
        if file_fields >= {(f.name, f.type) for f in to_arrow_schema(SCHEMAS[table])}:
            reader = reader.schema(get_table_ddl(table))
        return reader.parquet(path)

    def _open_stream(self, table: str, options: dict) -> DataFrame:
        path = self._paths[table]
        if Location(self.spark, path).is_file():
            # The file stream source requires a directory or glob, so match a single file by glob.
            folder, _, name = path.rpartition("/")
            path = f"{folder}/{{{name}}}"
        reader = self.spark.readStream.schema(self._open(table).schema)
        return reader.options(**options).parquet(path)


class _CatalogTables(Tables):
    def __init__(self, spark: SparkSession, database: str, names: Mapping[str, str]):
        self._names = {
            table: f"{database}.{names.get(table, table)}" for table in SCHEMAS
        }
        super().__init__(spark, lambda table: spark.table(self._names[table]))

    def _open_stream(self, table: str, options: dict) -> DataFrame:
        return self.spark.readStream.options(**options).table(self._names[table])


Source = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a :class:`Tables` instance."""
    return source if isinstance(source, Tables) else Tables.in_folder(spark, source)
