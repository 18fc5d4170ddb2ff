"""Every query with an expected-result SQL file gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rivalry.jobs
from tests.sql_check import SQL_DIR, assert_same, duckdb_result, expected_sql


def _jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(rivalry.jobs.__path__):
        mod = importlib.import_module(f"rivalry.jobs.{info.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


JOBS = _jobs()
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in JOBS)


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    got = JOBS[name](spark, small_dir).toPandas()
    assert_same(got, duckdb_result(small_dir, expected_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).toPandas()
    assert_same(got, duckdb_result(odd_dir, expected_sql(name)))
