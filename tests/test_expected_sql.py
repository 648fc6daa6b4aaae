"""Every query with expected SQL returns the same rows as DuckDB on the small tables."""

import pytest

from popstrat.plans import jobs
from tests.compare import assert_same_rows, expected_names, expected_sql


@pytest.mark.parametrize("name", expected_names())
def test_matches_expected_sql(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_dir, expected_sql(name))
