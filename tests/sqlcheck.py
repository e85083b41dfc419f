"""Run reference SQL with DuckDB over the Parquet tables and compare row multisets."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "circuits", "circuit_snapshots", "races", "drivers", "constructors", "results",
    "lap_times", "pit_stops", "qualifying",
]


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert list(df.columns) == cols
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    assert a == b, f"only spark: {list((a - b).elements())[:5]}; only sql: {list((b - a).elements())[:5]}"
