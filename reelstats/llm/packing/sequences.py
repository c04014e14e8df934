"""Split documents into pieces and pack the pieces into fixed-capacity sequences."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import temp_column_name
from reelstats.llm.packing.patterns import PackingPattern, plan_patterns
from reelstats.operators.running import running_count, with_running_aggregates
from reelstats.sources.scratch import materialize

ID_BYTES = 4

_RUN_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def cut_pieces(docs: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them into one row per piece.

    Adds ``piece`` (zero-based), ``start`` and ``length``, and slices ``ids`` to the piece. Only
    documents longer than ``capacity`` are split, and only their first piece may be shorter than
    that. Null or empty ids produce one piece containing the end id. Other columns are copied to
    each piece, or overwritten if they share a name with an output column.
    """
    ids_col = temp_column_name()
    piece_col = temp_column_name()
    all_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    last_index = F.floor(F.length(ids_col) / ID_BYTES) - 1
    end = last_index % capacity + 1 + F.col(piece_col) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    output_columns = {
        "piece": F.col(piece_col).cast("int"),
        "start": start,
        "length": end - start,
        "ids": F.substring(ids_col, start * ID_BYTES + 1, (end - start) * ID_BYTES),
    }
    return (
        docs.withColumn(ids_col, all_ids)
        .withColumn(
            piece_col, F.explode(F.sequence(F.lit(0), F.floor(last_index / capacity)))
        )
        .withColumns(output_columns)
        .drop(ids_col, piece_col)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Packing is planned for the whole table from its length histogram, which has at most
    ``capacity`` rows. Pieces of each length are then ranked by ``order``, in blocks so that a
    skewed length spans many tasks, and the rank determines the slot. Pieces that tie on ``order``,
    such as duplicate rows and null ids, each get their own slot. Raises ``ValueError`` unless
    every ``length`` is between 1 and ``capacity``.
    """
    sort_keys = [F.col(name).alias(f"key_{i}") for i, name in enumerate(order)]
    staged = materialize(
        pieces.select("length", *sort_keys, F.struct("*").alias("row"))
    )
    counts = dict(staged.groupBy("length").count().limit(capacity + 1).collect())
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs = pieces.sparkSession.createDataFrame(
        _build_run_table(plan_patterns(counts, capacity))
    )
    ranked = with_running_aggregates(
        staged, ["length"], staged.columns[1:-1], number=running_count()
    )
    assigned = ranked.join(F.broadcast(runs), "length").where(
        "number > first_rank AND number <= end_rank"
    )
    passthrough_columns = pieces.drop("sequence_id", "offset").columns
    return assigned.withColumn("place", F.expr("number - 1 - first_rank")).select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        F.expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
        F.expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated token ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_run_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build the lookup table from piece rank ranges to sequence slots.

    There is one row per pattern and distinct length, which amounts to a few rows per length.
    """
    runs, next_rank, sequence_id = [], Counter(), 0
    for lengths, copies in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            end_rank = next_rank[length] + per_sequence * copies
            runs.append(
                (length, next_rank[length], end_rank, per_sequence, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += per_sequence * length
        sequence_id += copies
    schema = pa.schema([(name, pa.int64()) for name in _RUN_COLUMNS])
    return pa.Table.from_pylist([dict(zip(_RUN_COLUMNS, run)) for run in runs], schema)
