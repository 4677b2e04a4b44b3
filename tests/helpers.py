"""Comparison helpers: a Spark result against DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from stumpwise.sources.tables import SCHEMAS


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per project table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duckdb_over(tables_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(float(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9):
    """Same columns, same keys, and equal values (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    key = list(key)
    a = {tuple(r[:len(key)]): r for r in rows_of(actual, key + [c for c in actual.columns if c not in key])}
    e = {tuple(r[:len(key)]): r for r in rows_of(expected, key + [c for c in actual.columns if c not in key])}
    assert len(a) == len(actual), "key repeated in actual result"
    assert len(e) == len(expected), "key repeated in expected result"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    bad = []
    for k, ra in a.items():
        re_ = e[k]
        for x, y in zip(ra, re_):
            numeric = all(isinstance(z, (int, float)) and not isinstance(z, bool) for z in (x, y))
            if numeric and (isinstance(x, float) or isinstance(y, float)):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((k, ra, re_))
                break
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
