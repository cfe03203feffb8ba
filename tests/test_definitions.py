"""Verify that every job with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from wickworks.plans.catalog import JOBS
from wickworks.plans.sql import SQL_DIR, load_sql

JOBS_WITH_SQL = [name for name in JOBS if (SQL_DIR / f"{name}.sql").exists()]


@pytest.fixture(scope="module")
def job_results(spark, request):
    """Provide a result future for each selected case. Jobs run concurrently because one alone leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "job_results" in item.fixturenames
    ]
    cases = [(params["name"], params["market"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, market): pool.submit(run_job, name, request.getfixturevalue(market))
        for name, market in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(job_results, request, name, market):
    expected = run_sql(request.getfixturevalue(market), load_sql(name))
    assert len(expected), "the market gives this job nothing to find"
    assert_same_rows(job_results[name, market].result(), expected)
