"""Run reference SQL on DuckDB over a data folder and compare with Spark rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("ad_impressions", "unscored_impressions", "sweep_runs", "sweep_space", "events")


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"SQL lacks columns {missing}"
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()]


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def assert_same(df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols = df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in df.collect()]
    ref = duck_rows(data_dir, sql, cols)
    a, b = as_multiset(spark_rows, digits), as_multiset(ref, digits)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_ref = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} ref={sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in reference: {only_ref}"
        )
