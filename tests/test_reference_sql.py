"""Every job that has reference SQL (a ``<JOB>_SQL`` constant beside it) must return the same rows."""

import importlib
import os
import pkgutil

import pytest

import larkspur.plans
from tests.reference import duckdb_rows, spark_rows


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(larkspur.plans.__path__):
        module = importlib.import_module(f"larkspur.plans.{mod.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    out.append((f"{mod.name}.{fn.__name__}", fn, getattr(module, name)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    table_dir = os.path.join(data_root, folder)
    s_cols, s_rows = spark_rows(fn(spark, table_dir))
    d_cols, d_rows = duckdb_rows(table_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols]
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows


def test_enough_jobs_have_reference_sql():
    assert len(PAIRS) >= 60
