"""Compare a Spark job with an independent SQL statement run in DuckDB over the same tables.

Rows are compared as multisets after canonicalization: JSON text by value, timestamps as UTC,
decimals and floats to a tolerance, lists element by element.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("session_docs", "event_docs", "ticket_docs", "recommendation_docs", "review_docs", "export_lines",
          "market_recommendation_docs", "market_review_docs")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, json_col: bool, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, False, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, False, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _canon(x, False, digits)) for k, x in v.asDict().items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, str) and json_col:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    return v


def canonical_rows(rows, columns, json_cols=(), digits: int = 9) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_canon(r[i], columns[i] in json_cols, digits) for i in range(len(columns)))] += 1
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()], list(df.columns)


def sql_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def assert_same(df, sql: str, source_dir: str, json_cols=(), digits: int = 9) -> int:
    got, gcols = spark_rows(df)
    want, wcols = sql_rows(source_dir, sql)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    g = canonical_rows(got, gcols, json_cols, digits)
    w = canonical_rows(want, wcols, json_cols, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{sum(g.values())} rows vs {sum(w.values())} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
    return sum(g.values())
