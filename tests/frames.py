"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timedelta,)):
        return v.total_seconds()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, (bool, int)):
            out.append((1, f"{float(v):.6f}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-6):
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
