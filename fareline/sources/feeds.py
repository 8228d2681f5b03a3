"""Readers for the trip, weather, zone and point-of-interest feeds.

Each feed keeps its own column spelling; :data:`FEEDS` records, per trip service, which raw column
holds the pickup time, dropoff time and the two zone ids, so the cleaning step can map all three
services onto one schema (:data:`TRIP_COLUMNS`).
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.sources.sinks import CSV_FORMAT

log = logging.getLogger(__name__)

SERVICES = ("yellow", "green", "fhv")


@dataclass(frozen=True)
class Feed:
    """Where a trip service keeps its core columns."""

    table: str
    pickup: str
    dropoff: str
    pu: str
    do: str
    drop_any_null: bool


# Column names of the three trip feeds (case matters: the for-hire feed spells them differently).
FEEDS = {
    "yellow": Feed("yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", True),
    "green": Feed("green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", False),
    "fhv": Feed("fhv_trips", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID", False),
}

# The unified trip schema every operator works on.
TRIP_COLUMNS = [
    ("service", T.StringType()),
    ("trip_id", T.LongType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("pu_id", T.IntegerType()),
    ("do_id", T.IntegerType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]


# Raw column layout of each trip feed, used to read arriving files as a stream (a file stream
# needs its schema up front; inferring it from whatever files happen to be there is not stable).
FEED_SCHEMAS = {
    "yellow": (
        "trip_id BIGINT, VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "passenger_count DOUBLE, trip_distance DOUBLE, RatecodeID DOUBLE, store_and_fwd_flag STRING, "
        "PULocationID INT, DOLocationID INT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
        "tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, total_amount DOUBLE, "
        "congestion_surcharge DOUBLE, Airport_fee DOUBLE"
    ),
    "green": (
        "trip_id BIGINT, VendorID INT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ, "
        "store_and_fwd_flag STRING, RatecodeID DOUBLE, PULocationID INT, DOLocationID INT, passenger_count DOUBLE, "
        "trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, "
        "tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, total_amount DOUBLE, "
        "payment_type DOUBLE, trip_type DOUBLE, congestion_surcharge DOUBLE"
    ),
    "fhv": (
        "trip_id BIGINT, dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropOff_datetime TIMESTAMP_NTZ, "
        "PUlocationID INT, DOlocationID INT, SR_Flag INT, Affiliated_base_number STRING"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Path of a feed table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads. A path that does not exist raises an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        raise FileNotFoundError(f"no such table: {path}")
    return store.getFileStatus(place).isDirectory()


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A short name for the present content of a folder of tables: it changes with any file's path, size or time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(data_dir)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((data_dir.rstrip("/"), row[0], str(row[1]))).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, path: str, fmt: str | None = None, schema: T.StructType | None = None,
               header: bool = True) -> DataFrame | None:
    """Read one table, choosing the format from ``fmt`` or the file extension.

    Parquet and ORC carry their schema; CSV and JSON take ``schema`` when given (no inference pass).
    An unsupported extension or a missing path gives ``None`` with a warning, so a job can skip
    a source that was not delivered.
    """
    if fmt is None:
        ext = path.rstrip("/").rsplit(".", 1)[-1].lower()
        fmt = {"parquet": "parquet", "pq": "parquet", "csv": "csv", "json": "json", "orc": "orc"}.get(ext)
        if fmt is None:
            log.warning("unsupported table format for %s", path)
            return None
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_FORMAT).option("header", header).option("mode", "PERMISSIVE")
    if schema is not None and fmt in ("csv", "json"):
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            log.warning("source %s is missing; skipped", path)
            return None
        raise


def read_feed(spark: SparkSession, data_dir: str, service: str) -> DataFrame | None:
    """The raw trip table of one service, or ``None`` when that feed is missing."""
    return read_table(spark, table_path(data_dir, FEEDS[service].table), "parquet")


#: Measures of the weather feed; its other columns are text.
WEATHER_MEASURES = ("temp", "feelslike", "humidity", "precip", "precipprob", "snow", "windspeed", "visibility", "solarradiation")


def read_weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly weather feed as delivered (datetime is text), from ``weather_hourly.parquet`` or else ``weather_hourly.csv``.

    The CSV file has a header line; its columns are found by name, in any order.
    """
    table = read_table(spark, table_path(data_dir, "weather_hourly"))
    if table is not None:
        return table
    return read_weather_csv(spark, f"{data_dir.rstrip('/')}/weather_hourly.csv")


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hourly weather feed from a CSV file with a header line, measures as numbers. Columns are found by name."""
    table = read_table(spark, path, "csv")
    if table is None:
        raise FileNotFoundError(f"no weather table at {path}")
    return table.select(*[F.col(c).try_cast("double").alias(c) if c in WEATHER_MEASURES else F.col(c) for c in table.columns])


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone polygons: one row per polygon, rings in state-plane feet."""
    return spark.read.parquet(table_path(data_dir, "taxi_zones"))


def read_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of interest with WGS84 longitude/latitude."""
    return spark.read.parquet(table_path(data_dir, "pois"))


def read_poi_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map feed's class-to-category dictionary."""
    return spark.read.parquet(table_path(data_dir, "poi_classes"))


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Batch scoring requests: ``kind`` is ``'passenger'`` or ``'driver'``."""
    return spark.read.parquet(table_path(data_dir, f"{kind}_requests"))
