"""Cleaning: map each trip feed onto the unified schema, keep one month, drop incomplete rows.

All three services end up in one DataFrame with a ``service`` column, so every later operator
groups by service instead of running once per feed. The month filter is a half-open range on the
raw pickup column: Catalyst pushes it into the Parquet scan as a row-group filter.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.timecols import ts_ntz
from fareline.sources.feeds import FEEDS, SERVICES, TRIP_COLUMNS, read_feed

log = logging.getLogger(__name__)

# The analysed month: December 2024, as a half-open range of pickup times.
MONTH_START = "2024-12-01 00:00:00"
MONTH_END = "2025-01-01 00:00:00"


def in_range(col: Column, start: str = MONTH_START, end: str = MONTH_END) -> Column:
    """``start <= col < end`` on zone-less timestamps; NULL fails."""
    return (col >= ts_ntz(start)) & (col < ts_ntz(end))


def complete_rows(raw: DataFrame, service: str) -> Column:
    """Row completeness rule of a feed: yellow needs every raw column, the others the four core ones."""
    feed = FEEDS[service]
    cols = raw.columns if feed.drop_any_null else [feed.pickup, feed.dropoff, feed.pu, feed.do]
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def normalize_trips(raw: DataFrame, service: str) -> DataFrame:
    """Project a raw feed onto the unified trip schema; columns a feed lacks become typed NULLs."""
    feed = FEEDS[service]
    rename = {"pickup_ts": feed.pickup, "dropoff_ts": feed.dropoff, "pu_id": feed.pu, "do_id": feed.do}
    present = set(raw.columns)
    cols = []
    for name, dtype in TRIP_COLUMNS:
        if name == "service":
            cols.append(F.lit(service).alias(name))
            continue
        src = rename.get(name, name)
        cols.append((F.col(src) if src in present else F.lit(None)).cast(dtype).alias(name))
    return raw.select(*cols)


def clean_feed(raw: DataFrame, service: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Cleaned trips of one service: pickup in [start, end), complete rows, unified schema."""
    feed = FEEDS[service]
    kept = raw.where(in_range(F.col(feed.pickup), start, end) & complete_rows(raw, service))
    return normalize_trips(kept, service)


def union_services(frames: list[DataFrame]) -> DataFrame:
    """Stack per-service frames by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def clean_trips(spark: SparkSession, data_dir: str, services=SERVICES, start: str = MONTH_START,
                end: str = MONTH_END) -> DataFrame:
    """Cleaned trips of every delivered service, one DataFrame with a ``service`` column.

    A missing feed is skipped with a warning. Copies of a record stay (their count is data),
    as do negative amounts, zero distances and reversed times: later operators decide.
    """
    frames = []
    for service in services:
        raw = read_feed(spark, data_dir, service)
        if raw is None:
            log.warning("trip feed of %s is missing; skipped", service)
            continue
        frames.append(clean_feed(raw, service, start, end))
    if not frames:
        raise FileNotFoundError(f"no trip feed found in {data_dir}")
    return union_services(frames)


def clean_audit(spark: SparkSession, data_dir: str, services=SERVICES, start: str = MONTH_START,
                end: str = MONTH_END) -> DataFrame:
    """Rows in, rows in the month and rows kept, per service, from one aggregation pass per feed."""
    frames = []
    for service in services:
        raw = read_feed(spark, data_dir, service)
        if raw is None:
            continue
        in_month = in_range(F.col(FEEDS[service].pickup), start, end)
        frames.append(raw.agg(
            F.lit(service).alias("service"),
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(in_month).alias("rows_in_month"),
            F.count_if(in_month & complete_rows(raw, service)).alias("rows_out"),
        ))
    out = union_services(frames)
    return out.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


def write_cleaned(trips: DataFrame, path: str) -> None:
    """Store cleaned trips as Parquet partitioned by service; a rerun overwrites the previous output."""
    trips.write.mode("overwrite").partitionBy("service").parquet(path)
