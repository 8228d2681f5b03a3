"""Each job that carries reference SQL gives the same rows as that SQL run in DuckDB on sf0.01."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import fareline.plans
from tests.frames import assert_same_rows


def _pairs():
    out = []
    for info in pkgutil.iter_modules(fareline.plans.__path__):
        mod = importlib.import_module(f"fareline.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append(pytest.param(getattr(mod, attr[:-4].lower()), getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import duck_connection

    actual = job(spark, odd_dir).toPandas()
    expected = duck_connection(odd_dir).sql(sql).df()
    assert_same_rows(actual, expected)
