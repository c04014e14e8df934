"""Helpers for building small test inputs and comparing job output with its reference SQL."""

import itertools
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.plain_sql import get_job_sql
from reelstats.sources.schemas import SCHEMAS

# Force the query plans of large inputs on small data, in a time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}


def get_sample_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def make_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows whose values are in schema order.

    Timestamps and decimals may be given as strings. Omitted trailing values are null.
    """
    schema = to_arrow_schema(SCHEMAS[table])

    def cast_value(value, dtype: pa.DataType):
        if isinstance(value, str) and pa.types.is_timestamp(dtype):
            return datetime.fromisoformat(value)
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(dtype)
            else value
        )

    records = [
        {f.name: cast_value(value, f.type) for f, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(
    folder: Path, table: str, rows: pa.Table | Iterable[Sequence]
) -> None:
    """Add one Parquet file to a table, with a later modification time than its existing files."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows),
        staging_path,
    )
    os.utime(staging_path, (staging_path.stat().st_mtime + file_index,) * 2)
    staging_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write every source table to ``folder``, leaving unspecified tables empty."""
    for table in SCHEMAS:
        append_parquet_file(folder, table, tables.get(table, []))
    return folder


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the given DDL schema without starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def database(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = folder / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_query(folder: Path, sql: str) -> list[tuple]:
    with database(folder) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | list, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates, comparing floats with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (got, wanted) in enumerate(zip(actual, expected)):
        assert len(got) == len(wanted), f"row {index}: {got} instead of {wanted}"
        assert all(
            map(_values_match, got, wanted)
        ), f"row {index}: {got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(job: Callable, result: DataFrame, folder: Path) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    with database(folder) as connection:
        expected = connection.sql(get_job_sql(job)).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.schema.simpleString() == schema.simpleString(), (
        result.schema,
        schema,
    )
    assert_rows_equal(result, collect_rows(expected))
    return expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_at(
    owner: type, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a method's nth call and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise OSError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | Decimal)
    ]
    return exact_values, [
        float(value) for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
