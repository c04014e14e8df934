"""Compare each job's output with the result of its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import reelstats
from reelstats.jobs import JOBS
from reelstats.plain_sql import get_job_sql
from tests.support import CLUSTER_LIKE_SETTINGS, assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, messy, empty):
    """Run the selected comparisons concurrently, since each one barely uses a single core."""
    cluster_session = spark.newSession()
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample),
        "messy": (cluster_session, messy),
        "empty": (spark, empty),
    }

    def compare(name: str, data: str) -> int:
        session, folder = inputs[data]
        return assert_matches_sql(JOBS[name], JOBS[name](session, folder), folder)

    selected_cases = [
        t.callspec.params
        for t in request.session.items
        if "comparisons" in t.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(comparisons, name, data):
    num_rows = comparisons[name, data].result()
    assert num_rows > 0 or data != "sample"


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
def test_jobs_without_sql_run_on_empty_tables(spark, empty, name):
    rows = JOBS[name](spark, empty).collect()
    assert [row[1:] for row in rows] == (
        [(0, None)] * 7 if name == "publish_reports" else []
    )


def test_every_sql_file_belongs_to_a_job():
    sql_files = Path(reelstats.__file__).parent.rglob("*.sql")
    assert sorted(path.stem for path in sql_files) == sorted(JOBS_WITH_SQL)
