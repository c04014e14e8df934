"""Tests for jobs that persist tables: reruns, partial rebuilds and failure recovery."""

from datetime import date, datetime

from reelstats import TableStore, quality, warehouse
from reelstats.sources.files import Location
from tests.inputs import SHOP_TABLES, generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    failing_at,
    run_query,
    collect_rows,
    write_tables,
)


def test_every_rental_is_stored_once_as_valid_or_quarantined(
    spark, shop, messy, tmp_path
):
    quality.validate_rentals(spark, shop, tmp_path)
    reasons_df = quality.validate_rentals(spark, messy, tmp_path)
    assert_matches_sql(quality.validate_rentals, reasons_df, messy)

    store = TableStore(spark, tmp_path)
    quarantined_df = store.read("quarantined_rentals")
    assert quarantined_df.where("size(reasons) = 0").isEmpty()
    stored_df = store.read("valid_rentals").union(quarantined_df.drop("reasons"))
    assert_rows_equal(stored_df, run_query(messy, "FROM rental"))


def test_partial_rebuild_overwrites_only_selected_month_partitions(spark, tmp_path):
    def write_source(name: str, *rental_dates: str | None):
        rentals = [
            (rental_id, 1, 1, start) for rental_id, start in enumerate(rental_dates)
        ]
        return write_tables(tmp_path / name, **SHOP_TABLES | {"rental": rentals})

    output = tmp_path / "facts"
    old_source = write_source("old", "2024-01-05", "2024-02-05", "2024-03-05", None)
    new_source = write_source(
        "new", "2024-01-06", "2024-01-07", "2024-03-06", "2024-03-07", None, None
    )
    warehouse.build_rental_facts(spark, old_source, output)
    january_files = (
        TableStore(spark, output).read("rental_facts", ["2024-01-01"]).inputFiles()
    )

    facts_df = warehouse.build_rental_facts(
        spark, new_source, output, months=["2024-02", "2024-03", None]
    )
    expected_counts = [(date(2024, 1, 1), 1), (date(2024, 3, 1), 2), (None, 2)]
    assert_rows_equal(facts_df.groupBy("rental_month").count(), expected_counts)
    assert january_files and set(january_files) <= set(facts_df.inputFiles())


def test_rental_facts_are_complete_after_retrying_failed_run(spark, messy, tmp_path):
    with failing_at(Location, "rename_to"):
        warehouse.build_rental_facts(spark, messy, tmp_path)
    facts_df = warehouse.build_rental_facts(spark, messy, tmp_path)
    assert_matches_sql(warehouse.build_rental_facts, facts_df, messy)


def test_merge_handles_out_of_order_changes_across_runs(spark, messy, tmp_path):
    tables = generate_messy_tables(seed=1)
    change_log = tables.pop("rental_change")
    first_source = write_tables(
        tmp_path / "first", **tables, rental_change=change_log[::2]
    )
    second_source = write_tables(
        tmp_path / "second", **tables, rental_change=change_log[1::2]
    )
    output = tmp_path / "copy"

    first_run_rows = collect_rows(
        warehouse.merge_rental_changes(spark, first_source, output)
    )
    with failing_at(Location, "rename_to"):
        warehouse.merge_rental_changes(spark, second_source, output)
    assert_rows_equal(
        warehouse.merge_rental_changes(spark, first_source, output), first_run_rows
    )

    merged_df = warehouse.merge_rental_changes(spark, second_source, output)
    assert_matches_sql(warehouse.merge_rental_changes, merged_df, messy)


def test_history_applies_late_arriving_changes_after_failed_run(spark, messy, tmp_path):
    tables = generate_messy_tables(seed=1)
    job = warehouse.build_rental_history
    change_log = tables.pop("rental_change")
    first_source = write_tables(
        tmp_path / "first", **tables, rental_change=change_log[::2]
    )
    second_source = write_tables(
        tmp_path / "second", **tables, rental_change=change_log[1::2]
    )
    job(spark, first_source, tmp_path / "history")
    with failing_at(Location, "rename_to"):
        job(spark, second_source, tmp_path / "history")
    assert_matches_sql(job, job(spark, second_source, tmp_path / "history"), messy)


def test_history_timestamps_are_non_decreasing(spark, tmp_path):
    change_log = [
        (5, "update", "2024-07-03", 1, 8),
        (6, "delete", "2024-07-02", 1, 9),
    ] * 2
    source = write_tables(tmp_path, rental=[(1, 7)], rental_change=change_log)
    updated_at = datetime(2024, 7, 3)
    assert_rows_equal(
        [
            row[:7]
            for row in collect_rows(warehouse.build_rental_history(spark, source))
        ],
        [
            (1, 1, None, None, updated_at, False, 7),
            (1, 2, 5, updated_at, updated_at, False, 8),
            (1, 3, 6, updated_at, None, True, None),
        ],
    )
