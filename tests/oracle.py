"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, sf_dir: str, sql: str, drop: tuple[str, ...] = ()):
    keep = [c for c in df.columns if c not in drop]
    rows = df.select(*keep).collect()
    cols, expected = duck(sf_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in keep]
    got = Counter(tuple(norm(v) for v in r) for r in rows)
    want = Counter(tuple(norm(v) for v in r) for r in expected)
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    assert got == want, f"missing {missing} extra {extra}"
    return len(rows)
