"""Tests that streaming jobs match their reference SQL regardless of batching and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelstats import TableStore, streaming
from reelstats.streaming import Pace
from tests.inputs import SHOP_TABLES, generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    write_tables,
)

STREAMED_TABLES = {
    streaming.stream_category_revenue: ["payment"],
    streaming.stream_top_actors: ["rental"],
    streaming.stream_rental_hours_from_changes: ["rental_change"],
    streaming.stream_daily_city_rentals: ["rental"],
    streaming.stream_trending_films: ["rental"],
    streaming.stream_payment_ingest: ["payment"],
    streaming.stream_rental_payment_match: ["rental", "payment"],
    streaming.stream_copy_status: ["rental"],
    streaming.stream_customer_sessions: ["rental"],
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows, runs a job and checks it against its reference SQL.

    The source starts as the shop dataset with no rentals or payments.
    """
    source = write_tables(
        tmp_path / "input", **SHOP_TABLES | {"rental": [], "payment": []}
    )

    def append_and_run(job, **rows_by_table):
        for table, rows in rows_by_table.items():
            append_parquet_file(source, table, rows)
        result_df = job(spark, source, tmp_path / "output")
        assert_matches_sql(job, result_df, source)
        return result_df

    return append_and_run


def test_late_arriving_rental_merges_existing_sessions(feed):
    job = streaming.stream_customer_sessions
    start_times = ["2024-01-29", "2024-02-04", "2024-02-07 00:00:00.000001"]
    rentals = [(rental_id, 1, 1, start) for rental_id, start in enumerate(start_times)]
    assert feed(job, rental=rentals).count() == 3
    assert_rows_equal(
        feed(job, rental=[(4, 1, 1, "2024-02-01")]).select("num_rentals"), [(3,), (1,)]
    )


def test_rentals_and_payments_match_in_either_arrival_order(feed):
    job = streaming.stream_rental_payment_match
    early_payment = (1, 1, "1.00", "2024-01-02")
    late_payment = (2, 2, None, "2024-01-01")
    assert_rows_equal(feed(job, payment=[early_payment]), [])
    rentals = [(1, 1, 1, "2024-01-01"), (2, 1, 1, "2024-01-01")]
    assert_rows_equal(feed(job, rental=rentals).select("payment_id"), [(1,), (None,)])
    assert_rows_equal(
        feed(job, payment=[early_payment, late_payment]).select("payment_id"),
        [(1,), (2,)],
    )


def test_cdc_update_retracts_hours_and_delete_removes_row(feed):
    job = streaming.stream_rental_hours_from_changes
    returned = (
        1,
        "insert",
        "2024-07-01",
        9,
        3,
        1,
        "2024-07-01 08:00",
        "2024-07-01 09:30",
    )
    assert_rows_equal(
        feed(job, rental_change=[returned]), [("A% condition", "Children", 1, 1.5)]
    )
    reopened = (2, "update", *returned[2:-1])
    assert_rows_equal(
        feed(job, rental_change=[reopened]), [("A% condition", "Children", 1, None)]
    )
    assert_rows_equal(feed(job, rental_change=[(3, "delete", "2024-07-02", 9)]), [])
    assert_rows_equal(feed(job, rental_change=[returned]), [])


def test_resume_requires_same_job_and_parameters(spark, shop, tmp_path):
    streaming.stream_customer_sessions(spark, shop, tmp_path)
    with pytest.raises(ValueError, match="belongs to stream_customer_sessions"):
        streaming.stream_copy_status(spark, shop, tmp_path)
    with pytest.raises(ValueError, match='"quiet_days": 3'):
        streaming.stream_customer_sessions(spark, shop, tmp_path, quiet_days=7)


def test_micro_batches_clean_up_temporary_files(spark, shop, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("reelstats-*/*"))
    streaming.stream_payment_ingest(spark, shop, tmp_path)
    assert set(checkpoint_dir.glob("reelstats-*/*")) == files_before


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = write_tables(tmp_path / "input", **SHOP_TABLES)
    output = tmp_path / "output"
    job = streaming.stream_copy_status

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while TableStore(spark, output).last_batch_id < batch_id:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source, output, pace=Pace(interval="1 second"))
        try:
            wait_for_batch(0)
            append_parquet_file(source, "rental", [(8, 1, 2, "2024-04-01")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(job, future.result(), source)


def test_resume_rejects_missing_or_mismatched_checkpoint(spark, tmp_path):
    job = streaming.stream_copy_status
    source = write_tables(tmp_path / "input", **SHOP_TABLES)
    job(spark, source, tmp_path / "current")
    job(spark, source, tmp_path / "other")
    shutil.copytree(tmp_path / "current", tmp_path / "earlier")
    append_parquet_file(source, "rental", [(8, 1, 2, "2024-04-01")])
    job(spark, source, tmp_path / "current")

    out_of_sync_pairs = [("current", "earlier"), ("earlier", "current")]
    for tables, checkpoint in [
        ("current", None),
        ("earlier", "other"),
        *out_of_sync_pairs,
    ]:
        restored_dir = tmp_path / f"{tables}-with-{checkpoint}"
        shutil.copytree(
            tmp_path / tables, restored_dir, ignore=shutil.ignore_patterns("_stream")
        )
        if checkpoint:
            shutil.copytree(tmp_path / checkpoint / "_stream", restored_dir / "_stream")
        with pytest.raises(ValueError, match="not the checkpoint of the tables"):
            job(spark, source, restored_dir)


def test_actor_enters_top_n_with_cumulative_count(spark, tmp_path):
    overrides = {"film_actor": [(3, 1), (5, 2)], "rental": [(1, 1), (2, 1), (3, 3)]}
    source = write_tables(tmp_path / "input", **SHOP_TABLES | overrides)
    job = streaming.stream_top_actors
    assert_rows_equal(job(spark, source, tmp_path / "output", n=1), [("Bo Kim", 2)])
    append_parquet_file(source, "rental", [(4, 3), (5, 3)])
    assert_rows_equal(job(spark, source, tmp_path / "output", n=1), [("Di Fox", 3)])
