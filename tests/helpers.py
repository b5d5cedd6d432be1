"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["listings", "bar_landing", "index_bars", "company_info", "news_feeds", "lexicon", "search_log", "memos"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return close(float(a), float(b), rel, abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return _norm(a) == _norm(b)


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def assert_same_rows(got: list[dict], want: list[dict], key: list[str] | None = None, cols: list[str] | None = None):
    """Compare two row lists as multisets (by key when given), floats with tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not got:
        return
    cols = cols or list(want[0].keys())
    missing = [c for c in cols if c not in got[0]]
    assert not missing, f"missing columns {missing}"
    if key:
        def k(r):
            return tuple(_norm(r[c]) for c in key)
    else:
        def k(r):
            return tuple((_norm(r[c]) if not isinstance(r[c], float) else 0) for c in cols)
    g = sorted(got, key=lambda r: repr(k(r)))
    w = sorted(want, key=lambda r: repr(k(r)))
    bad = []
    for a, b in zip(g, w):
        for c in cols:
            if not close(a[c], b[c]):
                bad.append((c, k(a), a[c], b[c]))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
