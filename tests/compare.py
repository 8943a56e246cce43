"""Compare a Spark result with a DuckDB result as multisets of rows, with a
small tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "game_files",
    "url_manifest",
    "ingest_log",
    "location_data",
    "players_data",
    "team_data",
)


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 3)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return _norm(a) == _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, root: str, sql: str) -> None:
    """Spark rows equal the SQL's rows, as multisets, columns in order."""
    cols, expected = duck(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_plain(x) for x in r) for r in spark_df.collect()]
    want = [tuple(_plain(x) for x in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: _key(tuple(_norm(x) for x in r)))
    want.sort(key=lambda r: _key(tuple(_norm(x) for x in r)))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
