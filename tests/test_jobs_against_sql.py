"""Test that every built-in job with reference SQL matches DuckDB's result for that SQL."""

import pytest

from tests.comparing import assert_matches_sql, get_reference_sql
from thermotide.plans.catalog import JOBS

WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
WITHOUT_SQL = [name for name in JOBS if not get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), get_reference_sql(name), small_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_sliced_edge_case_data(spark, awkward_dir, as_if_huge, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), get_reference_sql(name), empty_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
