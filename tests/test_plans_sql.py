"""Every job that has reference SQL gives the same rows as DuckDB running it."""

import importlib
import pkgutil

import pytest

import docfold.plans
from tests.compare import assert_same_rows


def _cases():
    for info in pkgutil.iter_modules(docfold.plans.__path__):
        module = importlib.import_module(f"docfold.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL"):
                fn = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(module, name), id=fn.__name__)


@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
