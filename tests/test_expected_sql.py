"""Each query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib.resources

import pytest

from tests.compare import assert_same, duck
from verdure.plans import jobs, expected_sql

NAMES = sorted(
    p.name[:-4] for p in importlib.resources.files("verdure.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")
)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, mid_dir, name):
    fn = getattr(jobs, name)
    assert_same(fn(spark, mid_dir), duck(mid_dir), expected_sql(name), name)
