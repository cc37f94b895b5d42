"""Tests that every job with reference SQL matches DuckDB's rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeworks.plans import catalog
from tests.comparison import assert_tables_equal, run_sql

JOBS_WITH_SQL = {
    name: job
    for name, job in catalog.get_jobs().items()
    if catalog.get_expected_sql(job)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str):
        return JOBS_WITH_SQL[name](spark.newSession(), data_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, data_dir, name):
    expected = run_sql(catalog.get_expected_sql(JOBS_WITH_SQL[name]), data_dir)
    assert_tables_equal(results[name].result(), expected)
