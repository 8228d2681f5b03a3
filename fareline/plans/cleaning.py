"""Cleaning jobs: the cleaned trip table and its audit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fareline.operators import clean
from fareline.session import new_folder
from fareline.sources.feeds import TRIP_COLUMNS

log = logging.getLogger(__name__)

TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

_YELLOW_COLUMNS = (
    "trip_id VendorID tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance RatecodeID "
    "store_and_fwd_flag PULocationID DOLocationID payment_type fare_amount extra mta_tax tip_amount tolls_amount "
    "improvement_surcharge total_amount congestion_surcharge Airport_fee"
).split()

# Reference SQL (DuckDB dialect) for the cleaned trips of all three services; other reference
# queries start from this common table expression.
CLEAN_TRIPS_CTE = f"""
clean_trips AS (
  SELECT 'yellow' AS service, trip_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         PULocationID AS pu_id, DOLocationID AS do_id, passenger_count, trip_distance, RatecodeID,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, tip_amount, tolls_amount,
         improvement_surcharge, congestion_surcharge, total_amount
  FROM yellow_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
    AND {' AND '.join(f'{c} IS NOT NULL' for c in _YELLOW_COLUMNS)}
  UNION ALL
  SELECT 'green', trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
         trip_distance, RatecodeID, CAST(payment_type AS INTEGER), fare_amount, extra, tip_amount, tolls_amount,
         improvement_surcharge, congestion_surcharge, total_amount
  FROM green_trips
  WHERE lpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
    AND lpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  UNION ALL
  SELECT 'fhv', trip_id, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, NULL::DOUBLE, NULL::DOUBLE,
         NULL::DOUBLE, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
         NULL::DOUBLE, NULL::DOUBLE
  FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
    AND dropOff_datetime IS NOT NULL AND PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL
),
trip_metrics AS (
  SELECT *,
         (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0 AS duration_min,
         trip_distance / NULLIF((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0 / 60.0, 0) AS speed_mph,
         total_amount / NULLIF(trip_distance, 0) AS cost_per_mile,
         CAST(hour(pickup_ts) AS INTEGER) AS hour, CAST(isodow(pickup_ts) - 1 AS INTEGER) AS weekday,
         CAST(pickup_ts AS DATE) AS trip_date,
         CASE WHEN isodow(pickup_ts) <= 5 AND hour(pickup_ts) BETWEEN 7 AND 10 THEN 'Workday Morning Rush Hour'
              WHEN isodow(pickup_ts) <= 5 AND hour(pickup_ts) BETWEEN 16 AND 19 THEN 'Workday Evening Rush Hour'
              WHEN isodow(pickup_ts) <= 5 THEN 'Workday Other' ELSE 'Weekend' END AS time_period
  FROM clean_trips
)"""

CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT {', '.join(TRIP_COLUMN_NAMES)} FROM clean_trips"

CLEAN_AUDIT_SQL = f"""
WITH raw AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS p,
         ({' AND '.join(f'{c} IS NOT NULL' for c in _YELLOW_COLUMNS)}) AS complete FROM yellow_trips
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL
         AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL FROM green_trips
  UNION ALL
  SELECT 'fhv', pickup_datetime, pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL
         AND PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL FROM fhv_trips
), flagged AS (
  SELECT service, complete,
         coalesce(p >= TIMESTAMP '2024-12-01 00:00:00' AND p < TIMESTAMP '2025-01-01 00:00:00', false) AS in_month
  FROM raw
)
SELECT service, count(*) AS rows_in, count(*) FILTER (WHERE in_month) AS rows_in_month,
       count(*) FILTER (WHERE in_month AND complete) AS rows_out,
       count(*) - count(*) FILTER (WHERE in_month AND complete) AS removed
FROM flagged GROUP BY service
"""


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips of all services (lazy; nothing is written)."""
    return clean.clean_trips(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the three trip feeds and store them as Parquet partitioned by service.

    Returns the stored table, so callers continue from the written files instead of the
    raw-feed lineage. A rerun with the same ``out_path`` overwrites it.
    """
    out_path = out_path or new_folder(spark, "clean_trips")
    clean.write_cleaned(cleaned(spark, data_dir), out_path)
    return spark.read.parquet(out_path).select(*TRIP_COLUMN_NAMES)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning stage, per service."""
    return clean.clean_audit(spark, data_dir).select("service", "rows_in", "rows_in_month", "rows_out", "removed")
