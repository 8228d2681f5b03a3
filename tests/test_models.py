"""Model jobs: repeatable split, report laws, save/load round trip and batch scoring shapes.

The ensembles here are small (a few shallow trees). What the reports and the scoring compute does
not depend on the ensemble size, and small ensembles keep these checks to seconds per fit.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.operators import features as fx
from fareline.operators import models as mx
from fareline.plans.cleaning import cleaned
from fareline.plans.outliers import outlier_rows
from fareline.plans.spatial import centroids, dominant
from fareline.plans.weather import weather_hours


@pytest.fixture(autouse=True)
def small_ensembles(monkeypatch):
    monkeypatch.setattr(mx, "FOREST", mx.TreeParams(8, 4))
    monkeypatch.setattr(mx, "BOOSTED_REGRESSION", mx.TreeParams(8, 3, 0.3))
    monkeypatch.setattr(mx, "BOOSTED_CLASSIFICATION", mx.TreeParams(8, 3, 0.3))


def test_outliers_are_searched_once_for_the_shared_rows(spark, small_dir):
    green = cleaned(spark, small_dir).where(F.col("service") == "green")
    rows = fx.base_rows(green, outlier_rows(spark, small_dir, green), weather_hours(spark, small_dir), dominant(spark, small_dir), centroids(spark, small_dir))
    assert rows.count() > 0
    assert not [f for f in rows.inputFiles() if "green_trips" in f]
