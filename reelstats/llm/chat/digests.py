"""Per-conversation digests for verifying that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, map_arrow_partitions

_ROWS_PER_BATCH = 10_000
_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def digest_conversations(parsed_df: DataFrame) -> DataFrame:
    """Return one digest row per integer ``conv_id`` from the output of :func:`with_parsed_text`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text under the loss mask. Parts flagged ``is_whole`` are hashed map-side, so their
    text is not shuffled. Partial SHA-256 digests cannot be merged, so the parts of any other
    conversation are streamed through a single task in order, one at a time.
    """
    is_whole = F.expr(
        "is_whole IS TRUE" if "is_whole" in parsed_df.columns else "false"
    )
    turn_texts = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    texts = F.array(F.array_join(turn_texts, ""), "loss_text")
    digests = F.transform(texts, lambda text: F.unhex(F.sha2(text, 256)))
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
        F.when(is_whole, digests).alias("digests"),
        F.when(~is_whole, texts).alias("texts"),
    )
    partitioned_df = parts_df.repartition("conv_id")
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
    return map_arrow_partitions(sorted_df, F.struct("*"), _digest_partition, _SCHEMA)


def _digest_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
    parts = (part for batch in slices for part in batch.to_pylist())
    digests = (
        (key, *_digest_conversation(group))
        for key, group in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield list(zip(*rows))


def _digest_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    hashers = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for hasher, text in zip(hashers, part["texts"] or ()):
            hasher.update(text.encode())
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
    turns_digest, loss_digest = part["digests"] or (
        hasher.digest() for hasher in hashers
    )
    return n_turns, turns_digest.hex(), loss_chars, loss_digest.hex(), formatted_chars
