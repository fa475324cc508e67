"""Tests that jobs handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from casewright.jobs import JOBS

EMPTY_INPUT_ROW_COUNTS = {
    "source_row_accounting": 7,
    "approx_dataset_profile": 1,
    "build_all_outputs": 24,
}
JOBS_REQUIRING_MODEL = ("collect_model_responses", "evaluate_fresh_build")
TABLE_INPUT_JOBS = [name for name in JOBS if not name.endswith("_landed_files")]


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' jobs concurrently, since one small job leaves most cores idle."""

    def run_job(job, data_dir):
        return JOBS[job](spark, data_dir).toArrow()

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, fixture_name): pool.submit(
            run_job, job, request.getfixturevalue(fixture_name)
        )
        for job, fixture_name in (
            (spec.params["job"], spec.params["tables"]) for spec in callspecs
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [name for name in TABLE_INPUT_JOBS if name not in JOBS_REQUIRING_MODEL]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_accepts_empty_tables(results, job, tables):
    assert results[job, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
