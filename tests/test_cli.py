from pathlib import Path

import pytest

from reelstats import TableStore, cli
from reelstats.jobs import JOBS
from tests.support import assert_rows_equal, collect_rows


def test_list_shows_every_job_with_summary(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    summaries = dict(line for line in lines if len(line) == 2)
    assert summaries.keys() == JOBS.keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_describe_shows_job_parameters(capsys):
    cli.main(["describe", "top_actors_in_category"])
    assert "--set category=...  (default: 'Children')" in capsys.readouterr().out


def test_run_prints_and_writes_result(spark, shop, tmp_path, capsys):
    command = [
        "run",
        "top_actors_in_category",
        "--input",
        str(shop),
        "--output",
        str(tmp_path),
    ]
    cli.main(command)
    cli.main([*command, "--set", "category=children", "--set", "max_rank=1"])
    assert "Fox" in capsys.readouterr().out
    assert_rows_equal(
        TableStore(spark, tmp_path).read("top_actors_in_category"), [("Di", "Fox", 1)]
    )

    cli.main(["superseded", str(tmp_path)])
    superseded = [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    ]
    assert superseded == ["_commits", "top_actors_in_category"]


def test_streaming_job_writes_tables_to_output_dir(spark, shop, tmp_path):
    command = [
        "run",
        "stream_copy_status",
        "--input",
        str(shop),
        "--output",
        str(tmp_path),
    ]
    cli.main([*command, "--set", 'pace={"max_files_per_batch": 1}'])
    assert TableStore(spark, tmp_path).read("copy_status").count() == 5


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--set", "top=3"], "has no parameter 'top'"),
        (["--set", "n=three"], "bad value for 'n'"),
        (["--table", "actor=cast"], "table 'actor' is missing"),
    ],
)
def test_invalid_options_exit_with_error_message(spark, shop, capsys, options, message):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "top_actors_by_rentals", "--input", str(shop), *options])
    assert message in capsys.readouterr().err


def test_job_that_writes_tables_requires_output(shop, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "validate_rentals", "--input", str(shop)])
    assert "needs --output" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "sizes"),
    [
        ("validate_rentals", {"valid_rentals": 7, "quarantined_rentals": 0}),
        ("build_rental_facts", {"rental_facts": 7}),
        ("publish_reports", {"films_per_category": 4, "films_not_in_inventory": 3}),
        ("stream_copy_status", {"copy_status": 5}),
    ],
)
def test_sql_views_return_each_row_once_after_rerun(spark, shop, tmp_path, job, sizes):
    spark.sql(f"CREATE DATABASE {job}")
    for _ in range(2):
        cli.main(
            [
                "run",
                job,
                "--input",
                str(shop),
                "--output",
                str(tmp_path),
                "--views",
                job,
            ]
        )
    session = spark.newSession()
    store = TableStore(spark, tmp_path)
    rows_by_view = {
        name: collect_rows(session.sql(f"SELECT * FROM {job}.{name}"))
        for name in store.table_names
    }
    assert {name: len(rows_by_view[name]) for name in sizes} == sizes
    for name, rows in rows_by_view.items():
        assert_rows_equal(store.read(name), rows)
