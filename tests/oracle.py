"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

import datetime
import math
import os

import duckdb

TABLES = ["applications", "payloads", "credit_internal", "credit_bureau", "contacts", "daily_bars", "index_levels"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(root: str, sql: str, digits: int = 7):
    con = duck(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]
    return names, rows


def rows_of_df(df, digits: int = 7):
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return df.columns, rows


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5 * 10 ** -digits)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    return a == b


def _coarse(r, digits):
    return tuple(round(x, digits - 3) if isinstance(x, float) else x for x in r)


def assert_same(df, root: str, sql: str, digits: int = 7):
    """Same column names, same row count and, after sorting, equal rows; doubles
    agree to ``digits`` decimals (or 1e-9 relative)."""
    names_s, rows_s = rows_of_df(df, digits + 3)
    names_d, rows_d = rows_of_sql(root, sql, digits + 3)
    assert names_s == names_d, (names_s, names_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    rs = sorted(rows_s, key=lambda r: _key(_coarse(r, digits)))
    rd = sorted(rows_d, key=lambda r: _key(_coarse(r, digits)))
    bad = [(a, b) for a, b in zip(rs, rd) if not _close(a, b, digits)]
    assert not bad, bad[:5]
