"""Zone values against a dense solution, and how well demand is forecast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.operators import demand
from fareline.plans import outlook
from fareline.plans.cleaning import cleaned


def test_zone_values_equal_a_dense_solution(spark, small_dir):
    got = outlook.driver_zone_value(spark, small_dir).toPandas()
    trips = demand.plausible(demand.with_trip_metrics(cleaned(spark, small_dir).where("service <> 'fhv'"))).select(
        "service", "pu_id", "do_id", "total_amount", "duration_min").toPandas()
    assert set(got["service"]) == {"yellow", "green"}
    for service, rows in trips.groupby("service"):
        zones = sorted(rows["pu_id"].unique())
        at = {z: k for k, z in enumerate(zones)}
        follow, income = np.zeros((len(zones), len(zones))), np.zeros(len(zones))
        count = rows.groupby("pu_id").size()
        for _, pu, do, total, minutes in rows.itertuples(index=False):
            income[at[pu]] += total / count[pu]
            if do in at:
                follow[at[pu], at[do]] += 0.5 ** (minutes / 60) / count[pu]
        values = np.linalg.solve(np.eye(len(zones)) - follow, income)
        own = got[got["service"] == service].sort_values("pu_id")
        assert own["pu_id"].tolist() == zones and own["trips"].tolist() == count.tolist()
        assert np.allclose(own["avg_total"], income) and np.allclose(own["zone_value"], values, rtol=1e-10)
        assert (own["zone_value"] >= own["avg_total"]).all()


@pytest.fixture(scope="module")
def forecast(spark, sf_dir):
    return outlook.zone_demand_forecast(spark, sf_dir).toPandas()


def test_forecast_covers_every_zone_and_hour(forecast):
    assert len(forecast) == forecast["service"].nunique() * forecast["LocationID"].nunique() * 168
    assert not forecast.duplicated(["service", "LocationID", "hour_start"]).any()
    assert np.isfinite(forecast["forecast"]).all() and (forecast["forecast"] >= 0).all()


def test_forecast_is_better_than_means(spark, sf_dir, forecast):
    zones = set(forecast["LocationID"])
    learning = cleaned(spark, sf_dir).where("pickup_ts < '2024-12-25'").groupBy("service", "pu_id").count().toPandas()
    learning = learning[learning["pu_id"].isin(zones)]
    tried = 0
    for service, rows in forecast.groupby("service"):
        own = learning[learning["service"] == service].set_index("pu_id")["count"]
        if own.sum() < 10_000:
            continue
        tried += 1
        mean = rows["LocationID"].map(own).fillna(0) / (24 * 24)
        assert ((rows["forecast"] - rows["actual"]) ** 2).mean() < ((mean - rows["actual"]) ** 2).mean()
        hours = rows.groupby("hour_start")[["forecast", "actual"]].sum()
        flat = own.sum() / (24 * 24)
        ratio = ((hours["forecast"] - hours["actual"]) ** 2).mean() / ((flat - hours["actual"]) ** 2).mean()
        print(service, ratio)
        assert ratio <= 0.6
    assert tried


def test_later_trips_do_not_change_the_forecast(spark, sf_dir, forecast, monkeypatch):
    early = cleaned(spark, sf_dir).where((F.col("pickup_ts") < "2024-12-25") | (F.col("pu_id") % 2 == 0))
    monkeypatch.setattr(outlook, "cleaned", lambda *_: early)
    keys = ["service", "LocationID", "hour_start"]
    again = outlook.zone_demand_forecast(spark, sf_dir).toPandas().sort_values(keys)
    assert np.allclose(again["forecast"], forecast.sort_values(keys)["forecast"])
    assert again["actual"].sum() < forecast["actual"].sum()
