"""Test each exact-result job against its reference SQL on sample, edge-case and empty tables."""

import pytest

from closebook.jobs import discover_jobs
from closebook.session import map_concurrently
from tests.compare import assert_matches_sql, sql_file

EXACT_JOBS = {
    name: job for name, job in discover_jobs().items() if sql_file(job).exists()
}


@pytest.mark.parametrize("job", EXACT_JOBS.values(), ids=EXACT_JOBS)
def test_job_matches_reference_sql(spark, job, sample_dir, odd_dir, empty_dir):
    def check_dataset(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), job, data_dir)

    map_concurrently(spark, check_dataset, [sample_dir, odd_dir, empty_dir])
