"""Physical plan properties of the batch jobs."""

import os

import pytest

from larkspur.plans import  text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_filters_reach_the_scan(spark, base):
    from larkspur.operators.sql import sql_over_views
    from larkspur.session import load_table

    high = sql_over_views(spark, "SELECT id, name, age, fv FROM people WHERE fv > 98",
                          people=load_table(spark, base, "people"))
    assert "PushedFilters: [IsNotNull(fv), GreaterThan(fv,98.0)]" in _plan(high)
