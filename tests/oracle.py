"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_matches(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> int:
    cols, expected = duck(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
    return len(got)
