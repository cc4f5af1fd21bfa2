"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal

import pandas as pd


def norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def same_result(df, con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    got = [tuple(r) for r in df.collect()]
    return cols == df.columns and canon(got) == canon(expected), (cols, df.columns)
