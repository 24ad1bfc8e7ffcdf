"""The test tables in SQL, and a comparer of DataFrames with SQL results.

The tables live under the folder named by the TEST_DATA_DIR environment
variable, which holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["requests", "endpoints", "call_log", "result_cache", "runs", "pages", "events", "price_list", "customer"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _rows_close(x: tuple, y: tuple) -> bool:
    """Rows agree exactly, floats within summation-order rounding."""
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif a != b:
            return False
    return True


def assert_matches_sql(df, sql: str, sf_dir: str) -> None:
    """The DataFrame has the SQL's columns and exactly its rows (any order)."""
    rel = duck(sf_dir).sql(sql)
    assert df.columns == rel.columns
    got, want = rows_of(df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if not _rows_close(g, w)]
    assert not mismatched, mismatched[:3]
