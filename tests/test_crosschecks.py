"""Verify that every job with a cross-check query matches its SQL on sample, messy and empty sources."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimtide.cli import get_all_jobs, discover_jobs
from claimtide.crosscheck import get_crosscheck_sql, has_crosscheck
from claimtide.operators.scans import HOT_KEY_THRESHOLD_CONF
from tests.support import Source, assert_same_rows, run_sql, session_conf

# Exclude build jobs: they replace the same views as the staging jobs, so the two cannot run concurrently.
JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if name not in discover_jobs("plans")
}
CROSSCHECKED_JOBS = [name for name in JOBS if has_crosscheck(name)]

# Force small groups through the hot-key code path, and use a time zone with daylight saving time.
EDGE_CASE_CONF = {
    HOT_KEY_THRESHOLD_CONF: "3",
    "spark.sql.session.timeZone": "America/New_York",
}


def run_jobs(spark, source_dir, job_names):
    """Run jobs concurrently and return the source directory and a dict of futures keyed by job name.

    Concurrency helps because query planning dominates small jobs. A job's exception is raised in its own test.
    """

    def run_job(name):
        result_df = JOBS[name](spark, source_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return source_dir, {
            name: pool.submit(run_job, name) for name in reversed(job_names)
        }


@pytest.fixture(scope="module")
def on_sample(spark, sample_data):
    return run_jobs(spark, str(sample_data / "sf0.01"), CROSSCHECKED_JOBS)


@pytest.fixture(scope="module")
def on_messy(spark, messy):
    with session_conf(spark, EDGE_CASE_CONF):
        return run_jobs(spark, messy, CROSSCHECKED_JOBS)


@pytest.fixture(scope="module")
def on_empty(spark, tmp_path_factory):
    return run_jobs(spark, Source(tmp_path_factory.mktemp("empty")).path, list(JOBS))


@pytest.mark.parametrize("name", CROSSCHECKED_JOBS)
@pytest.mark.parametrize("run", ["on_sample", "on_messy", "on_empty"])
def test_job_matches_crosscheck_sql(request, run, name):
    source_dir, futures = request.getfixturevalue(run)
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(source_dir, get_crosscheck_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or run == "on_empty", "the comparison proves nothing without rows"


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in CROSSCHECKED_JOBS]
)
def test_job_without_crosscheck_returns_no_rows_for_empty_source(on_empty, name):
    _, futures = on_empty
    _, rows = futures[name].result()
    assert rows == []
