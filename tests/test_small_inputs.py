"""Operators on small hand-made rows whose results are plain to see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareline.operators import features, outliers
from fareline.plans import extracts, weather
from fareline.sources import feeds


def test_exclusion_by_time_and_zone_or_by_pair(spark):
    noon, one = dt.datetime(2024, 12, 1, 12), dt.datetime(2024, 12, 1, 13)
    schema = "service string, trip_id int, pickup_ts timestamp_ntz, pu_id int"
    trips = spark.createDataFrame([("green", 1, noon, 7), ("green", 2, noon, 8), ("green", 3, one, 7), ("green", 4, one, 9),
                                   ("yellow", 5, noon, 7), ("green", 6, noon, None)], schema)
    found = spark.createDataFrame([("green", 1, noon, 7), ("green", 9, one, 8)], schema)
    left = {mode: sorted(r.trip_id for r in outliers.exclude_outliers(trips, found, mode).collect()) for mode in ("separate", "pair")}
    assert left == {"separate": [4, 5, 6], "pair": [2, 3, 4, 5, 6]}


def test_mean_fill_and_upper_trim(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, None), (None, None)], "a double, b double")
    assert sorted(tuple(r) for r in features.fill_with_means(rows, ["a", "b"]).collect()) == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]
    numbers = spark.range(101).select(F.col("id").cast("double").alias("v"))
    assert outliers.trim_upper(numbers, "v", 0.9).count() == 91
    assert outliers.trim_upper(numbers.where("v < 0"), "v", 0.9).count() == 0


def test_weather_reads_alike_from_csv(spark, small_dir, tmp_path):
    raw = feeds.read_weather_raw(spark, small_dir)
    raw.toPandas().to_csv(tmp_path / "weather_hourly.csv", index=False)
    both = [sorted(map(repr, weather.weather_clean(spark, d).drop("conditions").collect())) for d in (small_dir, str(tmp_path))]
    assert both[0] == both[1]


def test_day_extract_arcs_and_slice(spark, sf_dir):
    day = extracts.one_day_extract(spark, sf_dir).toPandas()
    arcs = extracts.od_arcs(spark, sf_dir).toPandas()
    assert len(day) and sorted(arcs["trip_id"]) == sorted(day["trip_id"])
    cuts = day["trip_distance"].quantile([0.25, 0.5, 0.75]).tolist()
    assert all(band == 1 + sum(distance > c for c in cuts) for distance, band in zip(arcs["trip_distance"], arcs["band"]))
    start = day["pickup_ts"].min()
    wanted = day[day["pickup_ts"] <= start + dt.timedelta(minutes=20)]
    assert sorted(extracts.time_slice(spark, sf_dir).toPandas()["trip_id"]) == sorted(wanted["trip_id"])
