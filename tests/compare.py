"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql, columns):
    res = con.sql(sql)
    got = res.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"sql columns {got} != {columns}"
    return _rows(res.fetchall())


def assert_same(df, con, sql, abs_tol=1e-6):
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    assert len(a) == len(b), f"row count spark={len(a)} sql={len(b)}"
    bad = []
    for x, y in zip(a, b):
        if x == y:
            continue
        same = len(x) == len(y) and all(
            (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= abs_tol * max(1, abs(q)))
            for p, q in zip(x, y))
        if not same:
            bad.append((x, y))
    assert not bad, f"{len(bad)} differing rows, first: spark={bad[0][0]} sql={bad[0][1]}"
