"""Every query that has a DuckDB statement returns the same rows as DuckDB."""

import os

import pytest

from basketwise import jobs
from tests.compare import assert_same_rows
from tests.reference_sql import compose, connect, sql_files

NAMES = sorted(sql_files())


@pytest.fixture(scope="module")
def duck(sf001):
    return connect(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck, name):
    want = duck.execute(compose(name)).fetchall()
    got = getattr(jobs, name)(spark, sf001).collect()
    assert_same_rows(got, want, label=name)
