"""Tail probabilities of the chi-square and F distributions.

Spark has no built-in for these, and they are needed only on the one result row of each test,
so they run as Arrow-batched pandas UDFs over that small result. The regularised incomplete
gamma and beta functions use the classic series / continued-fraction expansions.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        # series for P(a, x)
        term = total = 1.0 / a
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    # continued fraction for Q(a, x) (modified Lentz)
    b = x + 1 - a
    c = 1 / _TINY
    d = 1 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return math.exp(log_front) * h


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1, a - 1
    c = 1.0
    d = 1 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return h


def beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_cf(a, b, x) / a
    return 1 - front * _beta_cf(b, a, 1 - x) / b


def chi2_survival(stat: float, dof: float) -> float:
    """P(X > stat) for a chi-square variable with ``dof`` degrees of freedom."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return None
    return gamma_q(dof / 2.0, max(stat, 0.0) / 2.0)


def f_survival(stat: float, d1: float, d2: float) -> float:
    """P(X > stat) for an F(d1, d2) variable."""
    if stat is None or d1 is None or d2 is None or math.isnan(stat) or d1 <= 0 or d2 <= 0:
        return None
    if stat <= 0:
        return 1.0
    return beta_i(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * stat))


def _apply(fn, *series: pd.Series) -> pd.Series:
    out = [None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else fn(*vals)
           for vals in zip(*series)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return _apply(chi2_survival, stat.astype("float64"), dof.astype("float64"))


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(stat: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _apply(f_survival, stat.astype("float64"), d1.astype("float64"), d2.astype("float64"))


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Column of chi-square upper-tail probabilities."""
    return _chi2_sf_udf(stat.cast("double"), dof.cast("double"))


def f_sf(stat: Column, d1: Column, d2: Column) -> Column:
    """Column of F-distribution upper-tail probabilities."""
    return _f_sf_udf(stat.cast("double"), d1.cast("double"), d2.cast("double"))
