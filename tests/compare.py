"""Result comparison for tests: bags of rows, exact decimals, close doubles."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "ue_daily", "pnl_cube", "ledger", "tpv_rows", "sheet_rows", "account_map", "slug_map",
    "rates", "overrides", "versions", "dimension_map",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def bag(rows, cols) -> Counter:
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[dict], list[str]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()], names


def _split(rows, cols, float_cols):
    """Group rows by their exact (non-double) columns; doubles are compared with tolerance."""
    out: dict[tuple, list[tuple]] = {}
    for r in rows:
        key = tuple(norm(r[c]) for c in cols if c not in float_cols)
        out.setdefault(key, []).append(tuple(r[c] for c in float_cols))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def assert_same(spark_df, con, sql: str) -> None:
    want, names = sql_rows(con, sql)
    got = [r.asDict() for r in spark_df.collect()]
    cols = spark_df.columns
    assert sorted(cols) == sorted(names), (cols, names)
    float_cols = [f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("double", "float")]
    g, w = _split(got, cols, float_cols), _split(want, cols, float_cols)
    missing = [k for k in w if k not in g]
    extra = [k for k in g if k not in w]
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
    for k, wv in w.items():
        gv = g[k]
        assert len(gv) == len(wv), (k, len(gv), len(wv))
        key = lambda t: tuple((x is None, x if x is not None else 0.0) for x in t)
        for a, b in zip(sorted(gv, key=key), sorted(wv, key=key)):
            assert all(_close(x, y) for x, y in zip(a, b)), (k, a, b)
