"""Outlier jobs: quantiles, IQR bounds, outlier rows and the trip filters built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.operators import outliers as ox
from fareline.operators import stats
from fareline.operators.outliers import long_metrics
from fareline.plans.cleaning import CLEAN_TRIPS_CTE, cleaned
from fareline.session import new_folder

OUTLIER_COLUMNS = ["service", "trip_id", "pickup_ts", "pu_id", "do_id", "trip_distance", "total_amount", "duration_min",
                   "hour", "weekday_name", "trip_date", "anomaly_type"]

QUANTILE_METRICS = ("fare_amount", "tip_amount", "total_amount", "trip_distance", "duration_min")
QUANTILE_PROBS = {"q25": 0.25, "q75": 0.75, "q80": 0.8, "q98": 0.98}


def with_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("duration_min", timecols.duration_min("pickup_ts", "dropoff_ts"))


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 + 1.5 IQR upper bounds per service for distance, duration and total."""
    return ox.iqr_bounds(with_duration(cleaned(spark, data_dir))).select("service", "metric", "q1", "q3", "upper")


def outlier_rows(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Outlier rows of the cleaned trips (lazy)."""
    trips = with_duration(cleaned(spark, data_dir) if trips is None else trips)
    return ox.detect_outliers(trips, ox.iqr_bounds(trips)).select(*OUTLIER_COLUMNS)


def outlier_detection(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Find trips above an IQR bound and store them per service (only services that have any)."""
    out_path = out_path or new_folder(spark, "outliers")
    rows = outlier_rows(spark, data_dir)
    rows.write.mode("overwrite").partitionBy("service").parquet(out_path)
    # With the schema given, a month without outliers reads as an empty table.
    return spark.read.schema(rows.schema).parquet(out_path).select(*OUTLIER_COLUMNS)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier rows per service and type."""
    return outlier_rows(spark, data_dir).groupBy("service", "anomaly_type").agg(F.count(F.lit(1)).alias("n"))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip row with is_anomaly 0/1."""
    trips = with_duration(cleaned(spark, data_dir))
    return ox.flag_outliers(trips, ox.iqr_bounds(trips)).select("service", "trip_id", "is_anomaly")


def exclude_outliers(spark: SparkSession, data_dir: str, mode: str = "separate") -> DataFrame:
    """Cleaned trips without those whose pickup time and zone occur among the outliers."""
    trips = cleaned(spark, data_dir)
    kept = ox.exclude_outliers(trips, outlier_rows(spark, data_dir, trips), mode)
    return kept.select(F.lit(mode).alias("mode"), "service", "trip_id", "pickup_ts", "pu_id")


def trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.25, 0.75, 0.8 and 0.98 quantiles of fare, tip, total, distance and duration."""
    long = long_metrics(with_duration(cleaned(spark, data_dir)), QUANTILE_METRICS)
    return stats.exact_quantiles(long, ["service", "metric"], "value", QUANTILE_PROBS).select(
        "service", "metric", "q25", "q75", "q80", "q98")


def approx_trip_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error below 1/accuracy of n) with one streaming sketch per group."""
    long = long_metrics(with_duration(cleaned(spark, data_dir)), QUANTILE_METRICS)
    q = long.groupBy("service", "metric").agg(F.percentile_approx(
        "value", F.array(*[F.lit(p) for p in QUANTILE_PROBS.values()]), accuracy).alias("qs"))
    return q.select("service", "metric", *[F.col("qs")[i].alias(name) for i, name in enumerate(QUANTILE_PROBS)])


_LONG_CTE = """long AS (
  SELECT service, 'trip_distance' AS metric, trip_distance AS value FROM trip_metrics WHERE trip_distance IS NOT NULL
  UNION ALL SELECT service, 'duration_min', duration_min FROM trip_metrics WHERE duration_min IS NOT NULL
  UNION ALL SELECT service, 'total_amount', total_amount FROM trip_metrics WHERE total_amount IS NOT NULL
)"""

_BOUNDS_CTE = f"""{_LONG_CTE},
bounds AS (SELECT service, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
                  quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper
           FROM long GROUP BY ALL),
outl AS (
  SELECT t.*, CASE b.metric WHEN 'trip_distance' THEN 'Long Distance Outlier'
                            WHEN 'duration_min' THEN 'Long Duration Outlier' ELSE 'High Cost Outlier' END AS anomaly_type
  FROM trip_metrics t JOIN bounds b ON t.service = b.service
  WHERE (b.metric = 'trip_distance' AND t.trip_distance > b.upper)
     OR (b.metric = 'duration_min' AND t.duration_min > b.upper)
     OR (b.metric = 'total_amount' AND t.total_amount > b.upper)
)"""

IQR_BOUNDS_SQL = f"WITH {CLEAN_TRIPS_CTE}, {_BOUNDS_CTE} SELECT * FROM bounds"

OUTLIER_DETECTION_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {_BOUNDS_CTE}
SELECT service, trip_id, pickup_ts, pu_id, do_id, trip_distance, total_amount, duration_min, hour,
       dayname(pickup_ts) AS weekday_name, trip_date, anomaly_type FROM outl"""

OUTLIER_COUNTS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {_BOUNDS_CTE}
SELECT service, anomaly_type, count(*) AS n FROM outl GROUP BY ALL"""

FLAG_OUTLIERS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {_BOUNDS_CTE}
SELECT service, trip_id, CASE WHEN EXISTS (SELECT 1 FROM outl o WHERE o.service = c.service AND o.trip_id = c.trip_id)
       THEN 1 ELSE 0 END AS is_anomaly FROM clean_trips c"""

EXCLUDE_OUTLIERS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {_BOUNDS_CTE}
SELECT 'separate' AS mode, service, trip_id, pickup_ts, pu_id FROM clean_trips c
WHERE NOT (EXISTS (SELECT 1 FROM outl o WHERE o.service = c.service AND o.pickup_ts = c.pickup_ts)
       AND EXISTS (SELECT 1 FROM outl o WHERE o.service = c.service AND o.pu_id = c.pu_id))"""

TRIP_QUANTILES_SQL = f"""WITH {CLEAN_TRIPS_CTE},
long AS (
  SELECT service, 'fare_amount' AS metric, fare_amount AS value FROM trip_metrics
  UNION ALL SELECT service, 'tip_amount', tip_amount FROM trip_metrics
  UNION ALL SELECT service, 'total_amount', total_amount FROM trip_metrics
  UNION ALL SELECT service, 'trip_distance', trip_distance FROM trip_metrics
  UNION ALL SELECT service, 'duration_min', duration_min FROM trip_metrics
)
SELECT service, metric, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
       quantile_cont(value, 0.8) AS q80, quantile_cont(value, 0.98) AS q98
FROM long WHERE value IS NOT NULL GROUP BY ALL"""
