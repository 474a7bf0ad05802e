"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trips", "ride_messages", "ride_payloads", "trip_csv_lines", "trip_staging"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _key(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "~"
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        if v == int(v) and abs(v) < 1e15:
            return str(int(v))
        return f"{float(v):.9g}"
    if isinstance(v, (list, np.ndarray)):
        return str([_key(x) for x in v])
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        s = str(ts)
        return s[:-9] if s.endswith(" 00:00:00") else s
    return str(v)


def assert_same(spark_df, con, sql: str, approx_cols: tuple[str, ...] = ()):
    """The Spark result equals the SQL result as a multiset of rows (floats to 9
    significant digits).  Rows are compared as Python values, so null and NaN stay
    distinct."""
    got = spark_df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    assert list(spark_df.columns) == names
    a = sorted(tuple(_key(v) for v in r) for r in got)
    b = sorted(tuple(_key(v) for v in r) for r in want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
                             f"only in SQL: {list(sb - sa)[:3]}")
