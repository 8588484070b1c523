"""Check that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spindlewatch.cli import JOBS
from spindlewatch.statements import sql_statements
from tests.support import assert_same_rows, run_sql

STATEMENTS = sql_statements()

# Maps each data directory fixture to the Spark session fixture that reads it.
SESSION_FIXTURES = {
    "small_dir": "spark",
    "odd_dir": "strained_spark",
    "empty_dir": "spark",
}


def run_job(job, spark, data_dir):
    return JOBS[job](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected test cases. Jobs on tiny tables mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:

        def submit_job(job, folder):
            return pool.submit(
                run_job,
                job,
                request.getfixturevalue(SESSION_FIXTURES[folder]),
                request.getfixturevalue(folder),
            )

        yield {(case["job"], case["folder"]): submit_job(**case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SESSION_FIXTURES)
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, results, job, folder):
    assert_same_rows(
        results[job, folder].result(),
        run_sql(request.getfixturevalue(folder), STATEMENTS[job]),
    )
