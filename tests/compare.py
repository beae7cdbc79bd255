"""Helpers to compare a Spark result with DuckDB expected-result SQL over the same tables."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["usage_events", "country_indicator", "stores", "store_sales", "store_sales_future"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.date().isoformat()
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if pd.isna(v):
        return None
    return v


def rows(df: pd.DataFrame, columns, key=None):
    out = [tuple(_norm(x) for x in rec) for rec in df[columns].itertuples(index=False)]
    idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    def sort_key(r):
        return tuple("" if r[i] is None else (f"{r[i]:.4e}" if isinstance(r[i], float) else str(r[i]))
                     for i in idx)

    return sorted(out, key=sort_key)


def assert_same(spark_df, duck_df: pd.DataFrame, key=None, rel=1e-7):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    a, b = rows(got, cols, key), rows(duck_df, cols, key)
    for ra, rb in zip(a, b):
        for x, y, c in zip(ra, rb, cols):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, ra, rb)
            else:
                assert str(x) == str(y), (c, ra, rb)
