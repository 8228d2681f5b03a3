"""Incremental jobs give the batch results over the files they have seen, across stops and restarts.

Trip files arrive in a landing folder in three waves; the jobs run after each wave with the same
checkpoint, and once more with nothing new. The last wave holds rows delivered late and rows that
are copies of earlier ones.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fareline.operators import clean, demand
from fareline.operators import weather as wx
from fareline.sources.feeds import FEED_SCHEMAS, FEEDS, SERVICES
from fareline.streaming import ingest


def _late_yellow(spark):
    """Made-up yellow rows: a late December trip, a January trip, and two copies of one record."""
    names = [f.split()[0] for f in FEED_SCHEMAS["yellow"].split(", ")]
    def row(trip_id, pickup):
        vals = dict(trip_id=trip_id, VendorID=2, tpep_pickup_datetime=pickup,
                    tpep_dropoff_datetime=pickup + dt.timedelta(minutes=12), passenger_count=1.0,
                    trip_distance=2.5, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=132, DOLocationID=48,
                    payment_type=1, fare_amount=14.0, extra=1.0, mta_tax=0.5, tip_amount=3.0, tolls_amount=0.0,
                    improvement_surcharge=1.0, total_amount=21.0, congestion_surcharge=2.5, Airport_fee=1.75)
        return tuple(vals[n] for n in names)
    rows = [row(900_000_001, dt.datetime(2024, 12, 3, 8, 15)), row(900_000_002, dt.datetime(2025, 1, 1, 0, 5)),
            row(900_000_003, dt.datetime(2024, 12, 31, 23, 59)), row(900_000_003, dt.datetime(2024, 12, 31, 23, 59))]
    return spark.createDataFrame(rows, FEED_SCHEMAS["yellow"])


@pytest.fixture(scope="module")
def waves(spark, odd_dir):
    """Per service, the raw rows split into three waves (the last one with the made-up late rows)."""
    out = {}
    for s in SERVICES:
        raw = spark.read.schema(FEED_SCHEMAS[s]).parquet(f"{odd_dir}/{FEEDS[s].table}.parquet")
        bucket = F.abs(F.xxhash64("trip_id")) % 3
        parts = [raw.where(bucket == i) for i in range(3)]
        if s == "yellow":
            parts[2] = parts[2].unionByName(_late_yellow(spark))
        out[s] = parts
    return out


def _land(landing, waves, i):
    for s, parts in waves.items():
        parts[i].coalesce(1).write.mode("append").parquet(f"{landing}/{FEEDS[s].table}")


def _batch_clean(spark, landing):
    return clean.union_services([
        clean.clean_feed(spark.read.schema(FEED_SCHEMAS[s]).parquet(f"{landing}/{FEEDS[s].table}"), s)
        for s in SERVICES])


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _runs(spark, waves, start):
    """Land each wave and run the job after it, then run once more with nothing new."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sources = ingest.landing_sources(landing)
    for i in range(3):
        _land(landing, waves, i)
        start(sources).awaitTermination()
    start(sources).awaitTermination()
    return landing


def test_clean_ingest_resumes_exactly_once(spark, waves):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    ckpt = out + "_checkpoint"
    landing = _runs(spark, waves, lambda src: ingest.start_clean_ingest(spark, src, out, ckpt, max_files_per_trigger=2))
    got = spark.read.parquet(out).select(*ingest.INGEST_COLUMNS)
    _same(got, _batch_clean(spark, landing).select(*ingest.INGEST_COLUMNS))
    assert got.where(F.col("trip_id") == 900_000_003).count() == 2
    assert got.where(F.col("trip_id") == 900_000_002).count() == 0


def test_hourly_demand_counts_late_rows_once(spark, waves):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts, ckpt = f"{base}/counts", f"{base}/checkpoint"
    landing = _runs(spark, waves, lambda src: ingest.start_hourly_demand(spark, src, counts, ckpt))
    got = ingest.read_hourly_counts(spark, counts)
    _same(got, demand.date_hour_demand(_batch_clean(spark, landing)).select(*ingest.HOURLY_KEYS, "trips"))
    late = got.where((F.col("service") == "yellow") & (F.col("trip_date") == dt.date(2024, 12, 31))
                     & (F.col("trip_hour") == 23)).first()
    assert late is not None and late["trips"] >= 2


def test_weather_enrich_matches_batch_merge(spark, waves, odd_dir):
    from fareline.plans.weather import weather_hours

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/enriched"
    ckpt = out + "_checkpoint"
    weather = weather_hours(spark, odd_dir)
    landing = _runs(spark, waves, lambda src: ingest.start_weather_enrich(spark, src, weather, out, ckpt))
    got = spark.read.parquet(out).select(*ingest.ENRICHED_COLUMNS)
    _same(got, wx.join_weather(_batch_clean(spark, landing), weather).select(*ingest.ENRICHED_COLUMNS))


def test_registered_jobs_match_batch(spark, small_dir):
    from fareline.plans import cleaning
    from fareline.plans import demand as demand_jobs

    _same(ingest.incremental_clean_ingest(spark, small_dir),
          cleaning.cleaned(spark, small_dir).select(*ingest.INGEST_COLUMNS))
    _same(ingest.streaming_hourly_demand(spark, small_dir), demand_jobs.demand_by_date_hour(spark, small_dir))
