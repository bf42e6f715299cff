"""Tests that every job with a SQL specification returns exactly the same rows as that query."""

import importlib
import pkgutil

import pytest

from gridcrest import plans, streaming
from tests.comparison import assert_same_rows, run_sql


def find_jobs_with_sql_specs():
    for package in (plans, streaming):
        constants = {}
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql"):
                constants.update(vars(importlib.import_module(module.name)))
        for name in package.__all__:
            if sql := constants.get(f"{name.upper()}_SQL"):
                yield pytest.param(getattr(package, name), sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql_specs()))
def test_job_matches_sql_specification(spark, messy_dir, job, sql):
    expected = run_sql(sql, messy_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, messy_dir).toArrow(), expected)
