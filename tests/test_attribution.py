"""The outlier attribution fit reaches the optimum of its stated objective, found here by Newton steps
over the individual trip rows; the tip table matches a per-row recomputation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fareline.plans import attribution


def _newton(X: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Minimiser of 0.5*|w|^2 + sum of logistic losses (every weight penalised)."""
    w = np.zeros(X.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-X @ w))
        grad = X.T @ (p - y) + w
        hess = (X * (p * (1 - p))[:, None]).T @ X + np.eye(X.shape[1])
        w -= np.linalg.solve(hess, grad)
    return w


def test_outlier_attribution_reaches_optimum(spark, sf_dir):
    rows = attribution.attribution_rows(spark, sf_dir).toPandas()
    out = attribution.outlier_attribution(spark, sf_dir).toPandas()
    X = pd.DataFrame({"is_bad_weather": rows["is_bad_weather"].astype(float)})
    for c in attribution.ATTRIBUTION_CATEGORICAL:
        for v in sorted(rows[c].unique()):
            X[f"{c}_{v}"] = (rows[c] == v).astype(float)
    X["_intercept"] = 1.0
    w = dict(zip(X.columns, _newton(X.values, rows["is_anomaly"].values.astype(float))))
    assert sorted(out["feature"]) == sorted(c for c in X.columns if c != "_intercept")
    for r in out.itertuples():
        assert r.coefficient == pytest.approx(w[r.feature], abs=1e-4)
        assert r.odds_ratio == pytest.approx(np.exp(r.coefficient))
    ranked = out.sort_values(["odds_ratio", "feature"], ascending=[False, True])
    assert list(ranked["rank"]) == list(range(1, len(out) + 1))


def test_outlier_attribution_single_class_gives_no_rows(spark, small_dir, monkeypatch):
    real = attribution.attribution_rows
    monkeypatch.setattr(attribution, "attribution_rows",
                        lambda s, d, service: real(s, d, service).withColumn("is_anomaly", F.lit(0)))
    assert attribution.outlier_attribution(spark, small_dir).count() == 0


@pytest.mark.parametrize("service", ["yellow", "fhv"])
def test_outlier_attribution_of_other_services(spark, small_dir, service):
    out = attribution.outlier_attribution(spark, small_dir, service).toPandas()
    assert "is_bad_weather" in set(out["feature"])
    assert sorted(out["rank"]) == list(range(1, len(out) + 1))


def test_tip_by_destination_weather_per_row(spark, sf_dir):
    from fareline.operators import spatial
    from fareline.plans.spatial import dominant
    from fareline.plans.weather import plausible_weather_rows

    rows = spatial.attach_categories(plausible_weather_rows(spark, sf_dir, services=("green",)),
                                     dominant(spark, sf_dir)).toPandas()
    got = attribution.tip_by_destination_weather(spark, sf_dir).toPandas().set_index(
        ["dropoff_category", "weather_binary"])
    g = rows.groupby(["dropoff_category", "weather_binary"])
    assert len(got) == g.ngroups
    for key, part in g:
        r = got.loc[key]
        assert r["trips"] == len(part)
        assert r["avg_tip"] == pytest.approx(part["tip_amount"].mean())
        assert r["avg_total"] == pytest.approx(part["total_amount"].mean())
        assert r["tip_share"] == pytest.approx(part["tip_amount"].sum() / part["total_amount"].sum())
