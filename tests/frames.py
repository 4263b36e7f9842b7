"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerline" / "plans" / "sql"
TABLES = ["transfers", "fx_quotes", "landing_objects", "metrics_mart"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "%.6e" % v))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_bags_equal(got_cols, got_rows, exp_cols, exp_rows, rel=1e-9, ignore=()):
    assert list(got_cols) == list(exp_cols), (got_cols, exp_cols)
    keep = [i for i, c in enumerate(got_cols) if c not in ignore]
    g = sorted(([_norm(r[i]) for i in keep] for r in got_rows), key=_sort_key)
    e = sorted(([_norm(r[i]) for i in keep] for r in exp_rows), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for a, b in zip(g, e):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
