"""CSV files: texts and times come back as they were written."""

from __future__ import annotations

import datetime as dt

from fareline.plans import extracts, weather
from fareline.sources import sinks
from tests.frames import assert_same_rows

# Made-up condition texts with all that a CSV file must quote.
TEXTS = ['Rain, "heavy"', "Snow\nat night", " Überwiegend bewölkt ", "", None, 'ends with "', "a\r\nb", "\\", '\\"x"', "Clear"]


def test_weather_from_csv_keeps_texts_and_measures(spark, tmp_path):
    rows = [(f"2024-12-01T{k:02d}:00:00", t, 0.1 + k / 3, None if k % 3 else 1e-17 * k) for k, t in enumerate(TEXTS)] + [("junk", "Rain", 1.0, 1.0), (None, "Rain", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "datetime string, conditions string, temp double, snow double").selectExpr(
        "conditions", "'x' AS further", "snow", "temp", "datetime", "temp * 7 AS precip", "temp / 7 AS visibility", "temp AS windspeed", "0D AS solarradiation")
    sinks.write_csv(table, str(tmp_path / "weather"))
    got = {r.obs_hour: r for r in weather.weather_from_csv(spark, str(tmp_path / "weather")).collect()}
    assert len(got) == len(TEXTS)
    for hour, (_, text, temp, snow) in enumerate(rows[:len(TEXTS)]):
        r = got[hour]
        assert r.conditions_norm == ((text or "").strip(" ").lower() or None)
        assert (r.temp, r.snow, r.precip, r.visibility) == (temp, snow, temp * 7, temp / 7)
        assert r.obs_ts == dt.datetime(2024, 12, 1, hour)


def test_weather_from_csv_equals_the_table(spark, odd_dir, tmp_path):
    sinks.write_csv(spark.read.parquet(f"{odd_dir}/weather_hourly.parquet"), str(tmp_path / "weather"))
    table = weather.weather_clean(spark, odd_dir).toPandas()
    table["conditions_norm"] = table["conditions_norm"].replace("", None)
    assert_same_rows(weather.weather_from_csv(spark, str(tmp_path / "weather")).toPandas(), table, rel=0, abs_=0)


def test_times_keep_their_microseconds(spark, tmp_path):
    times = [dt.datetime(2024, 12, 12, 1, 2, 3, 123456), dt.datetime(2024, 12, 12, 4, 5, 6)]
    rows = spark.createDataFrame([(1, *times, 3, 4, 0.1, 0.2, 0.3, 0.4, 5.5)], (
        "trip_id long, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_id int, do_id int, pickup_lon double, pickup_lat double, "
        "dropoff_lon double, dropoff_lat double, trip_distance double"))
    sinks.write_csv(rows, str(tmp_path / "day"))
    assert extracts.read_day_csv(spark, str(tmp_path / "day")).collect() == rows.collect()
