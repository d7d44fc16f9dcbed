"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.cli import discover_entry_points
from airledger.crosscheck import statements
from tests.support import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_entry_points().items() if name in statements()
}


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, sample):
    """Map each selected case to a future of (job rows, SQL rows). Small jobs mostly wait, so they run concurrently."""
    data_dirs = {"awkward": awkward, "sample": sample}

    def run_case(name, tables):
        return JOBS_WITH_REFERENCE_SQL[name](
            spark, data_dirs[tables]
        ).toArrow(), run_sql(data_dirs[tables], statements()[name])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
