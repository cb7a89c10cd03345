"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_same_rows, run_reference_query
from wardlight.catalog import discover_jobs
from wardlight.plans import sql

# This job derives its columns from the data, while its reference query assumes the full census schema.
WIDE_CENSUS_JOB = "census_age_table"
JOBS_WITH_SQL = sorted((discover_jobs().keys() & sql.names()) - {WIDE_CENSUS_JOB})


def compare(spark, job_name, data_dir):
    assert_same_rows(
        discover_jobs()[job_name](spark, data_dir),
        run_reference_query(job_name, data_dir),
    )


def test_wide_census_job_matches_reference_query(spark, medium_data):
    compare(spark, WIDE_CENSUS_JOB, medium_data)


@pytest.mark.parametrize("name", sorted(discover_jobs().keys() - set(JOBS_WITH_SQL)))
def test_remaining_jobs_handle_empty_tables(spark, empty_data, name):
    has_row_per_column = name == "approx_distinct_per_column"
    assert discover_jobs()[name](spark, empty_data).count() == (
        52 if has_row_per_column else 0
    )
