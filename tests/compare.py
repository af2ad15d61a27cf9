"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("cohort_ios", "cohort_android", "ad_spend", "country_map")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v + 1e-9, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, folder: str, sql: str, check_columns: bool = True) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    if check_columns:
        assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    else:
        idx = [d_cols.index(c) for c in s_cols]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_duck}"
    )
