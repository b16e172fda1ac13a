"""Compare every deterministic job with a SQL or brute-force reference implementation on both test datasets."""

import pytest

from chartroom.jobs import JOBS
from chartroom.plans.statements import load_job_statements
from tests.expected import BRUTE_FORCE, expected_rows
from tests.support import assert_same_rows, sql_result


@pytest.fixture(scope="module")
def reports(spark, data_dir, in_background):
    return in_background(lambda job: JOBS[job](spark, data_dir).toArrow())


@pytest.mark.parametrize("job", load_job_statements())
def test_job_matches_sql(reports, data_dir, job):
    report = reports[job].result()
    expected = sql_result(data_dir, job)
    assert report.column_names == list(expected[0])
    assert_same_rows(report.to_pylist(), expected)


@pytest.mark.parametrize("job", BRUTE_FORCE)
def test_job_matches_brute_force(reports, data_dir, job):
    expected = expected_rows(data_dir, job)
    assert expected
    assert_same_rows(reports[job].result().to_pylist(), expected)
