"""Extract jobs: one day of green trips with coordinates, arcs, a time slice and hotspot samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.operators import clean, spatial
from fareline.operators.joins import bounded_broadcast
from fareline.operators.outliers import scalar_quantile
from fareline.operators.sampling import sample_per_group
from fareline.plans.cleaning import cleaned
from fareline.plans.spatial import centroids
from fareline.session import new_folder
from fareline.sources import sinks

EXTRACT_COLUMNS = ["trip_id", "pickup_ts", "dropoff_ts", "pu_id", "do_id", "pickup_lon", "pickup_lat",
                   "dropoff_lon", "dropoff_lat", "trip_distance"]


def _next_day(day: str) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def day_rows(spark: SparkSession, data_dir: str, day: str = "2024-12-12") -> DataFrame:
    """Cleaned green trips of one day with pickup and dropoff centroids (lazy)."""
    trips = cleaned(spark, data_dir).where(
        (F.col("service") == "green") & clean.in_range(F.col("pickup_ts"), f"{day} 00:00:00", f"{_next_day(day)} 00:00:00"))
    return spatial.attach_centroids(trips, centroids(spark, data_dir), how="inner").select(*EXTRACT_COLUMNS)


def one_day_extract(spark: SparkSession, data_dir: str, day: str = "2024-12-12", out_path: str | None = None) -> DataFrame:
    """One day of green trips with zone centroids in lon/lat, written as a CSV folder with header."""
    out_path = out_path or new_folder(spark, f"green_{day}_wgs84")
    sinks.write_csv(day_rows(spark, data_dir, day), out_path)
    return read_day_csv(spark, out_path)


def read_day_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-day extract back with its declared types (no inference pass)."""
    schema = ("trip_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_id int, do_id int, "
              "pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double, trip_distance double")
    return spark.read.schema(schema).options(**sinks.CSV_FORMAT).csv(path)


def od_arcs(spark: SparkSession, data_dir: str, day: str = "2024-12-12") -> DataFrame:
    """Origin-destination arcs of one day with a distance quartile band 1-4."""
    rows = day_rows(spark, data_dir, day).checkpoint()
    cuts = [scalar_quantile(rows, "trip_distance", q) for q in (0.25, 0.5, 0.75)]
    band = F.lit(1)
    for c in cuts:
        band = band + F.when(F.lit(c).cast("double") < F.col("trip_distance"), 1).otherwise(0)
    band = F.when(F.col("trip_distance").isNull(), F.lit(None)).otherwise(band).cast("int")
    return rows.select("trip_id", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "trip_distance",
                       band.alias("band"))


def time_slice(spark: SparkSession, data_dir: str, day: str = "2024-12-12", minutes: int = 20) -> DataFrame:
    """Trips of the one-day extract within ``minutes`` after its earliest pickup."""
    rows = day_rows(spark, data_dir, day)
    t0 = rows.agg(F.date_format(F.min("pickup_ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t0")).first()["t0"]
    if t0 is None:
        return rows.select("trip_id", "pickup_ts", F.lit(None).cast("bigint").alias("start_ms"),
                           F.lit(None).cast("bigint").alias("end_ms")).limit(0)
    start = F.lit(t0).cast("timestamp_ntz")
    end = start + F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return rows.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") <= end)).select(
        "trip_id", "pickup_ts", timecols.epoch_millis(start).alias("start_ms"), timecols.epoch_millis(end).alias("end_ms"))


def sample_per_service(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Seeded sample of at most ``n`` cleaned trips per service with pickup centroids."""
    trips = cleaned(spark, data_dir).select("service", "trip_id", "pu_id")
    sample = sample_per_group(trips, "service", n, seed, ["trip_id"])
    cents = centroids(spark, data_dir).select(F.col("LocationID").alias("pu_id"), "lon", "lat")
    return sample.join(bounded_broadcast(cents), "pu_id", "left").select("service", "trip_id", "pu_id", "lon", "lat")
