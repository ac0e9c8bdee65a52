"""Test each job's output against its reference SQL query, where one is defined."""

import pytest

from shoptrail.plans import discover_jobs, get_expected_sql
from shoptrail.plans.counts.compaction import superseded_folders
from shoptrail.plans.streams.counting import recover_quarantined_batches
from tests.support import assert_matches_sql

JOBS = list(discover_jobs().values())
JOBS_WITH_EXPECTED_SQL = [job for job in JOBS if get_expected_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(spark, data, job):
    assert_matches_sql(job(spark, data), job, data)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_data, tmp_path, job):
    output_args = (
        [str(tmp_path)]
        if job in (recover_quarantined_batches, superseded_folders)
        else []
    )
    assert job(spark, empty_data, *output_args).collect() == []
