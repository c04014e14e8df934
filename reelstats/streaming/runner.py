"""Write a stream to stored tables with exactly-once semantics.

These jobs must count arbitrarily late rows, so no watermark could ever evict data from Spark's
state store. They keep their state in Parquet tables instead, and update it from each micro-batch
with batch joins and aggregations, which also benefit from adaptive skew handling.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.files import Location
from reelstats.sources.scratch import temporary_scratch
from reelstats.sources.store import Output, TableStore


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    Without an ``interval``, a job processes all available data and returns. With one, such as
    ``"1 minute"``, it polls for new files until its query is stopped.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


def open_stream_output(
    spark: SparkSession, output: Output, job: Callable, **parameters
) -> TableStore:
    """Open a stream's output store, which only the same job with the same parameters can resume."""
    return TableStore(
        spark, output, owner=f"{job.__name__} with {json.dumps(parameters)}"
    )


def run_micro_batches(
    stream: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame], None],
    pace: Pace,
) -> None:
    """Call ``process_batch`` on each new micro-batch inside a ``store`` transaction.

    The batch id is committed with the batch's writes. On restart Spark replays the last batch,
    which is skipped if already committed and otherwise reprocessed from the same state. Batch
    ids are specific to a checkpoint, so any other checkpoint is rejected.
    """
    checkpoint = store.folder / "_stream"
    _validate_checkpoint_consistency(store, checkpoint)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch_id:
            stream_id = _read_stream_id(checkpoint)
            with temporary_scratch(store.spark), store.transaction(batch_id, stream_id):
                process_batch(batch)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_checkpoint_consistency(store: TableStore, checkpoint: Location) -> None:
    """Raise ``ValueError`` if the store and checkpoint are out of sync.

    Both must belong to the same stream, and the store's last batch id must lie between the
    checkpoint's last committed and last started batch ids, inclusive.
    """
    last_started, last_committed = (
        _get_last_batch_id(checkpoint / log) for log in ("offsets", "commits")
    )
    same_stream = store.stream_id in (None, _read_stream_id(checkpoint))
    if not (same_stream and last_committed <= store.last_batch_id <= last_started):
        raise ValueError(
            f"{checkpoint} is missing or is not the checkpoint of the tables beside it; "
            "restore both from the same moment, or start again with a new output folder"
        )


def _read_stream_id(checkpoint: Location) -> str | None:
    if not (checkpoint / "metadata").is_file():
        return None
    return json.loads((checkpoint / "metadata").read_text())["id"]


def _get_last_batch_id(log: Location) -> int:
    return max((int(name) for name in log.children() if name.isdigit()), default=-1)
