"""Comparison of a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("raw_suppliers", "raw_franchises", "raw_customers", "raw_transactions")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(int(v)) if v == v.to_integral_value() else format(v.normalize(), "f")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark result and the SQL result as multisets (empty if equal)."""
    spark_cols = [c for c in df.columns if c not in ignore]
    spark_rows = [tuple(r[c] for c in spark_cols) for r in df.collect()]
    cols, rows = duckdb_rows(folder, sql)
    problems = []
    if [c for c in cols if c not in ignore] != spark_cols:
        problems.append(f"columns differ: spark {spark_cols} vs sql {cols}")
        return problems
    idx = [cols.index(c) for c in spark_cols]
    rows = [tuple(r[i] for i in idx) for r in rows]
    a, b = normalized(spark_rows), normalized(rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    if only_a:
        problems.append(f"only in spark: {only_a}")
    if only_b:
        problems.append(f"only in sql: {only_b}")
    if not problems and a != b:
        problems.append("multiplicities differ")
    return problems
