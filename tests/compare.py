"""Helpers to compare a Spark result with DuckDB rows as multisets of normalized values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        d = decimal.Decimal(str(v))
        return d.normalize() if d != 0 else decimal.Decimal(0)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def normalize_rows(rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def spark_rows(df):
    return normalize_rows([r.asDict() for r in df.collect()], df.columns)


def duckdb_rows(con, sql, columns):
    res = con.sql(sql)
    names = res.columns
    data = res.fetchall()
    return normalize_rows([dict(zip(names, r)) for r in data], columns)


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def multiset_diff(left, right, limit=5):
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return only_l, only_r
