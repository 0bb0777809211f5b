"""Check that every job with a reference SQL statement matches that statement's result in another engine."""

from functools import partial

import pytest

from daymark.catalog import discover_jobs
from daymark.plans.statements import has_statement, load_statement
from daymark.session import run_in_parallel
from tests.support import assert_table, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if has_statement(name)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_result_matches_reference_sql(spark, sample, awkward, name):
    def assert_matches_sql(source):
        expected = run_sql(source, load_statement(name))
        assert expected.num_rows > 0
        assert_table(JOBS_WITH_SQL[name](spark, source), expected)

    run_in_parallel(
        partial(assert_matches_sql, sample), partial(assert_matches_sql, awkward)
    )
