import pytest

from reelstats.sources import store as store_module
from reelstats.sources.store import NULL_PARTITION, StoredTable, TableStore
from tests.support import assert_rows_equal, make_df

SCHEMA = "shelf bigint, title string"
SHELVES = StoredTable("shelves", SCHEMA, partition_by="shelf")
NOTES = StoredTable("notes", SCHEMA)
INITIAL_ROWS = [(1, "Amber"), (2, "Basalt"), (None, "Cobalt")]


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.transaction():
        store.replace(SHELVES, make_df(spark, SCHEMA, INITIAL_ROWS))
    return store


def test_unwritten_table_reads_as_empty(store):
    assert store.read(NOTES).dtypes == [("shelf", "bigint"), ("title", "string")]
    assert_rows_equal(store.read(NOTES), [])


def test_partitions_are_read_overwritten_and_cleared_independently(
    spark, store, tmp_path
):
    snapshot_df = store.read(SHELVES)
    with store.transaction():
        store.replace(SHELVES, make_df(spark, SCHEMA, [(1, "Dune")]), ["1", "2"])
    assert_rows_equal(
        TableStore(spark, tmp_path).read("shelves"), [(1, "Dune"), (None, "Cobalt")]
    )
    assert_rows_equal(store.read(SHELVES, [NULL_PARTITION]), [(None, "Cobalt")])
    assert_rows_equal(snapshot_df, INITIAL_ROWS)


def test_failed_transaction_rolls_back(spark, store, tmp_path):
    with pytest.raises(KeyboardInterrupt), store.transaction(batch_id=5):
        store.replace(SHELVES, make_df(spark, SCHEMA, []))
        store.replace(NOTES, make_df(spark, SCHEMA, INITIAL_ROWS))
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, tmp_path)):
        assert (reader.table_names, reader.last_batch_id) == (["shelves"], -1)
        assert_rows_equal(reader.read(SHELVES), INITIAL_ROWS)


def test_concurrent_writer_is_rejected(spark, store, tmp_path):
    concurrent_store = TableStore(spark, tmp_path)
    with store.transaction(batch_id=1):
        pass
    with pytest.raises(FileExistsError), concurrent_store.transaction(batch_id=2):
        pass
    assert TableStore(spark, tmp_path).last_batch_id == 1


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    new_rows = [(1, f"Sequel {i}") for i in range(4)]
    for row in new_rows:
        with store.transaction():
            store.append(SHELVES, make_df(spark, SCHEMA, [row]))
    assert_rows_equal(store.read(SHELVES), INITIAL_ROWS + new_rows)
    assert len(store.read(SHELVES, ["1"]).inputFiles()) <= 2


def test_superseded_paths_contain_exactly_the_stale_files(spark, store, tmp_path):
    for title in ("Dune", "Ember"):
        with store.transaction():
            store.replace(SHELVES, make_df(spark, SCHEMA, [(1, title)]), ["1"])
            store.replace(NOTES, make_df(spark, SCHEMA, [(1, title)]))
    superseded = tuple(f"{folder}/" for folder in store.superseded_paths())
    retained_files = [
        path
        for path in tmp_path.rglob("part-*")
        if not str(path).startswith(superseded)
    ]
    active_files = store.read(SHELVES).inputFiles() + store.read(NOTES).inputFiles()
    assert sorted(f"file://{path}" for path in retained_files) == sorted(active_files)


def test_uncommitted_writes_and_unmanaged_dirs_are_not_superseded(
    spark, store, tmp_path
):
    (tmp_path / "shelves" / "by-hand").mkdir()
    with store.transaction():
        store.replace(SHELVES, make_df(spark, SCHEMA, INITIAL_ROWS))
        assert TableStore(spark, tmp_path).superseded_paths() == []


def test_partial_aggregates_are_merged_in_reads_views_and_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    merge_sql = "SELECT shelf, max(title) AS title FROM {rows} GROUP BY shelf"
    last_titles = StoredTable(
        "last_titles", SCHEMA, partition_by="shelf", fold=merge_sql
    )
    expected = {}
    for rows in ([], [(1, "Amber"), (2, "Basalt")], [(1, "Cobalt")], [(1, "Dune")]):
        with store.transaction():
            store.append(last_titles, make_df(spark, SCHEMA, rows))
        expected |= dict(rows)
        store.create_views("default")
        assert_rows_equal(store.read("last_titles"), expected.items())
        assert_rows_equal(spark.table("last_titles"), expected.items())
    assert spark.read.parquet(*store.read(last_titles).inputFiles()).count() == 2
