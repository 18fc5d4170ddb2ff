"""Compare a Spark result with a DuckDB query stating the expected rows over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "rivalry" / "jobs"
TABLES = ["replays", "releases", "fighters", "tiers", "feed_pages"]


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        if v.hour or v.minute or v.second or v.microsecond:
            return v.isoformat(sep=" ")
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        if hasattr(v, "hour"):
            v = v.replace(tzinfo=None)
            if v.hour or v.minute or v.second or v.microsecond:
                return v.isoformat(sep=" ")
            return v.date().isoformat()
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    def key(r):
        return tuple((x is not None, isinstance(x, str), x if x is not None else 0) for x in r)

    return sorted(out, key=key)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (a, b)
            else:
                assert x == y, (a, b)
