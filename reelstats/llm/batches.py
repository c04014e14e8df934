"""Helpers for applying vectorized functions to a column in Arrow batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstats.llm.ragged import lengths_to_offsets
from reelstats.llm.shipping import ship_library

SLICE_BYTES = 6 * 1024 * 1024

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8 with nulls as empty strings, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = {
        field: F.col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(fields).drop(temp_name)


def with_arrow_columns(
    df: DataFrame, source: Column, batch_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each slice of ``source``.

    Only ``source`` is serialized to Python; the other columns stay in the JVM.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_slices(arrays):
            yield _to_record_batch(batch_fn(batch), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on a result column does not evaluate it twice.
    return with_struct_fields(
        df, F.arrow_udf(map_batches, return_type).asNondeterministic()(source)
    )


def map_arrow_partitions(
    df: DataFrame,
    source: Column,
    partition_fn: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's slices of ``source`` and return its rows."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(_iter_slices(batch.column(0) for batch in batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.select(source.alias("source")).mapInArrow(map_partition, schema)


def vectorize_row_function(
    row_fn: Callable[..., tuple],
) -> Callable[[pa.Array], Columns]:
    """Wrap a function that maps one value to one row for use with :func:`with_arrow_columns`."""
    return lambda values: list(zip(*map(row_fn, values.to_pylist())))


def _iter_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield non-empty slices of at most :data:`SLICE_BYTES` plus one value."""
    for array in filter(len, arrays):
        if pa.types.is_nested(array.type):
            sizes = np.full(len(array), array.nbytes // len(array))
        else:
            sizes = pc.binary_length(array).fill_null(0).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(array)]):
            yield array[start:end]
    # Python workers are reused across tasks and would otherwise hold unused buffers while idle.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
