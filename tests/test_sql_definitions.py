"""Test that each job with a SQL definition returns the same rows as that SQL."""

import pytest

from farelake.catalog import JOBS
from farelake.sql_definitions import sql_definitions
from tests.support.compare import assert_same_rows, run_sql

DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, any_dir, name):
    expected = run_sql(any_dir, DEFINITIONS[name])
    result_df = JOBS[name](spark, any_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in DEFINITIONS:
        assert_same_rows(result_df, run_sql(empty_dir, DEFINITIONS[name]))
    else:
        has_total_row = name in ("count_export_rows", "approx_price_quantiles")
        assert len(result_df.collect()) == has_total_row
