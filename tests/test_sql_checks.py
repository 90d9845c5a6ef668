"""Every job that has check SQL returns the same rows as DuckDB running it."""

import pytest

from comparing import assert_same_rows, duck, tables_dir
from immolens.plans import jobs, sql_checks

NAMES = sql_checks.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name):
    job = getattr(jobs, name)
    expected = duck().execute(sql_checks.check_sql(name)).df()
    assert_same_rows(job(spark, tables_dir()), expected)
