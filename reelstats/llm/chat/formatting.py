"""Convert chat records to training text and back. Only :func:`gather_turns` needs a shuffle."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.llm.batches import (
    Columns,
    vectorize_row_function,
    sanitize_text,
    with_arrow_columns,
)
from reelstats.llm.chat.layouts import (
    LAYOUTS,
    Layout,
    Turn,
    detect_layout,
    field_paths,
    schema_fingerprint,
)
from reelstats.llm.chat.template import Template

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def gather_turns(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Group per-turn ``conv_id, turn, role, text`` rows into ``conv_id, part, turns, is_whole``.

    Each part covers ``turns_per_part`` turn numbers, which spreads very long conversations across
    rows and tasks; concatenating the formatted parts in order gives the full text. Part 0 is
    flagged ``is_whole`` if it is the only part. Turns with a null number form a final, null part,
    and ties are broken by role and text. Null roles and texts become empty strings, duplicate rows
    are kept, and rows with a null id form one conversation. Other columns are ignored.
    """
    message = F.struct(
        sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    entries_df = df.select(
        "conv_id", part, F.struct("turn", message.alias("said")).alias("entry")
    )
    # Turns in other parts add a null marker entry to part 0, so is_whole needs no join.
    in_other_part = F.col("turn").isNull() | ~F.col("turn").between(
        0, turns_per_part - 1
    )
    markers_df = df.where(in_other_part).select("conv_id", F.lit(0).alias("part"))
    return (
        entries_df.unionByName(markers_df, allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("entry"))["said"].alias("turns"),
            F.expr("every(part <=> 0 AND entry IS NOT NULL)").alias("is_whole"),
        )
        .where(F.size("turns") > 0)
    )


def with_turns(
    df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record_col: str = "record"
) -> DataFrame:
    """Add each record's schema ``fingerprint``, detected ``layout`` and extracted ``turns``.

    Records may be JSON strings or structs. Layout detection is cached by fingerprint. Null records,
    invalid JSON and unknown layouts produce null turns; group these rows by fingerprint to find
    which layouts to add. Null roles and texts become empty strings. Duplicate rows are kept, and
    existing columns with the output names are overwritten.
    """

    def convert_batch(texts: pa.Array) -> Columns:
        layout_cache: dict[str, Layout | None] = {}

        def convert_record(text: str) -> tuple:
            record, paths = _parse_record(text)
            if (key := schema_fingerprint(paths)) not in layout_cache:
                layout_cache[key] = detect_layout(paths, layouts)
            layout = layout_cache[key]
            return (
                (key, layout.name, layout.turns(record))
                if layout
                else (key, None, None)
            )

        return vectorize_row_function(convert_record)(texts)

    is_string = isinstance(df.schema[record_col].dataType, StringType)
    source = (
        sanitize_text(record_col)
        if is_string
        else F.to_json(record_col, {"ignoreNullFields": "false"})
    )
    schema = f"fingerprint string, layout string, turns {_TURNS_SCHEMA}"
    return with_arrow_columns(df, source, convert_batch, schema)


def with_formatted_text(df: DataFrame, template: Template = Template()) -> DataFrame:
    """Render ``turns`` as ``formatted`` and ``loss_spans``; null or empty turns give empty text."""

    def render(turns: list[dict | None] | None) -> tuple:
        valid_turns = filter(None, turns or [])
        return template.render(
            Turn(turn["role"] or "", turn["text"] or "") for turn in valid_turns
        )

    schema = "formatted string, loss_spans array<struct<start: long, end: long>>"
    return with_arrow_columns(
        df, F.col("turns"), vectorize_row_function(render), schema
    )


def with_parsed_text(df: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse ``formatted`` into ``turns`` and the unescaped ``loss_text`` under its loss mask."""

    def parse(row: dict) -> tuple:
        text = row["formatted"] or ""
        spans = row["loss_spans"] or []
        loss_texts = (
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        return template.parse(text), "".join(loss_texts)

    source = F.struct("formatted", "loss_spans")
    schema = f"turns {_TURNS_SCHEMA}, loss_text string"
    return with_arrow_columns(df, source, vectorize_row_function(parse), schema)


def _parse_record(text: str | None) -> tuple[object, frozenset[str]]:
    try:
        record = json.loads(text or "")
        return record, field_paths(record)
    except (ValueError, RecursionError):
        return None, frozenset()
