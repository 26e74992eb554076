"""Tests for each job against its reference SQL and on empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clientlens.plans.catalog import JOBS
from clientlens.plans.statements import build_job_sql

JOBS_WITH_SQL = [name for name in JOBS if build_job_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def runs(spark, request):
    """Submit the jobs for this module's selected tests and yield futures keyed by (name, inputs).

    The jobs run concurrently because each spends most of its time waiting.
    """

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, inputs): pool.submit(run_job, name, request.getfixturevalue(inputs))
        for name, inputs in ((case["name"], case["inputs"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_inputs(runs, name, inputs):
    rows = runs[name, inputs].result().to_pylist()
    if name == "next_product_hit_rate":
        assert [(row["client_count"], row["hit_rate"]) for row in rows] == [
            (0, None)
        ] * 2
    else:
        assert rows == []
