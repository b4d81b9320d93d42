"""Test every job that has an exact result against its SQL or plain Python reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support.expected import assert_matches_reference, has_reference_result
from tillstream.catalog import JOBS


@pytest.fixture(scope="module")
def runs(spark, data_dir, request):
    """Run the selected jobs concurrently to save time and verify that they can share a SparkSession."""
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(inheritable_thread_target(spark)(JOBS[name]), spark, data_dir)
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if has_reference_result(job)]
)
def test_job_matches_reference_result(runs, data_dir, name):
    assert_matches_reference(JOBS[name], runs[name].result(), data_dir)
