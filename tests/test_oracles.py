"""Every query with reference SQL must return the same rows as that SQL."""

import pytest

from promptmeter import jobs
from promptmeter.plans import sql
from tests.compare import assert_same

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, sql.load(name))
