"""Each report with reference SQL gives the same rows as DuckDB running it."""

import pytest

from feedlens.plans import jobs, operator_jobs
from feedlens.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows, duckdb_rows


def _query(name):
    return operator_jobs.BY_NAME.get(name) or getattr(jobs, name, None)


NAMES = [n for n in available() if _query(n) is not None]


def test_every_sql_file_has_a_query():
    assert set(NAMES) == set(available())


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf001, name):
    cols, rows = duckdb_rows(sf001, reference_sql(name))
    assert_same_rows(_query(name)(spark, sf001), cols, rows)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql_on_odd_rows(spark, odd, name):
    cols, rows = duckdb_rows(odd, reference_sql(name))
    assert_same_rows(_query(name)(spark, odd), cols, rows)
