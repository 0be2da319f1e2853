"""Test that every job with an exact result matches its reference SQL query."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from coverstar.catalog import Job, all_jobs
from coverstar.sql import has_sql
from tests.helpers import BATCH_TS, assert_matches_sql, setting, write_tables

JOBS = all_jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if has_sql(job)]

# Disable automatic broadcast joins and use a time zone where some edge-case timestamps fall in a DST gap.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def check_selected_jobs(
    request: pytest.FixtureRequest, check_job: Callable[[Job], None]
) -> dict[str, Future]:
    """Check the job of each selected test using the calling fixture. Checks mostly wait, so they run concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_job, JOBS[name]) for name in reversed(job_names)
        }


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    return check_selected_jobs(
        request, lambda job: assert_matches_sql(job, spark, sample_dir)
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with setting(spark, STRESS_CONF):
        return check_selected_jobs(
            request, lambda job: assert_matches_sql(job, spark, odd_dir)
        )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    landed_files = [
        (1, "raw/extract.csv", BATCH_TS),
        (2, "typed/data.parquet", BATCH_TS),
    ]
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), landed_files=landed_files
    )

    def check_job(job: Job) -> None:
        if has_sql(job):
            assert_matches_sql(job, spark, empty_dir)
        else:
            assert job(spark, empty_dir).dropna().count() == 0

    return check_selected_jobs(request, check_job)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_cases_without_auto_broadcast(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
