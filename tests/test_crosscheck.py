"""Test that each job's output matches its reference SQL query, where one exists."""

import pytest

from starloom import crosscheck
from starloom.jobs import JOBS
from tests.support import assert_matches_sql

CHECKED_JOBS = crosscheck.list_checked_jobs()


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_matches_sql_on_sample_data(spark, sample, job):
    assert_matches_sql(JOBS[job](spark, sample), job, sample)


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, spread_out, odd_source, job
):
    assert_matches_sql(JOBS[job](spark, odd_source), job, odd_source)


@pytest.mark.parametrize("job", JOBS)
def test_handles_empty_tables(spark, empty_source, job):
    result_df = JOBS[job](spark, empty_source)
    if job in CHECKED_JOBS:
        assert_matches_sql(result_df, job, empty_source)
    elif job in ("load_report", "load_mapped_exports"):
        assert {
            (row.rows_loaded, row.rows_rejected) for row in result_df.collect()
        } == {(0, 0)}
    elif job == "dashboard_refresh":
        assert result_df.filter("row_count > 0").collect() == [("month_spine", 36)]
    elif job == "star_integrity":
        assert {row.violations for row in result_df.collect()} == {0}
    else:
        assert result_df.collect() == []
