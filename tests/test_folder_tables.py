"""Feeds stored as folders of part files, and stored results when the input changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareline.plans import cleaning, demand, spatial
from fareline.sources.feeds import FEEDS, table_path
from fareline.streaming import ingest

OTHERS = ("weather_hourly", "taxi_zones", "poi_classes", "pois")


def copy_tables(spark, source: str, target: str, keep: float = 1.0) -> None:
    """Write the feeds as folders of three files each, with a share of the green trips, and the other tables beside them."""
    for table in [f.table for f in FEEDS.values()] + list(OTHERS):
        rows = spark.read.parquet(table_path(source, table))
        if table == "green_trips" and keep < 1:
            rows = rows.where(F.pmod(F.hash("PULocationID"), F.lit(100)) < int(100 * keep))
        rows.repartition(3).write.mode("overwrite").parquet(table_path(target, table))


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    copy_tables(spark, small_dir, path)
    return path


def rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_streams_read_folders_of_part_files(spark, folder):
    hourly = demand.demand_by_date_hour(spark, folder)
    assert hourly.count() > 0
    assert rows(ingest.streaming_hourly_demand(spark, folder), hourly.columns) == rows(hourly, hourly.columns)
    keys = ["service", "trip_id", "pu_id"]
    assert rows(ingest.incremental_clean_ingest(spark, folder), keys) == rows(cleaning.clean_trips(spark, folder), keys)
    assert ingest.streaming_weather_enrich(spark, folder).count() > 0


def test_a_missing_feed_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.streaming_hourly_demand(spark, str(tmp_path))


def test_stored_fusion_follows_its_input(spark, small_dir, folder, tmp_path):
    changing = str(tmp_path)
    copy_tables(spark, small_dir, changing, keep=0.1)
    few = spatial.poi_fusion_pickup(spark, changing).count()
    every = spatial.poi_fusion_pickup(spark, folder).count()
    assert few < every
    copy_tables(spark, small_dir, changing)
    assert spatial.poi_fusion_pickup(spark, changing).count() == every
