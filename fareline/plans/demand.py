"""Demand jobs: trips by hour, weekday, date and service; service-level profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.timecols import ts_ntz
from fareline.operators import clean, demand
from fareline.operators.pairing import close_pairs
from fareline.plans.cleaning import CLEAN_TRIPS_CTE, cleaned
from fareline.sources.feeds import FEEDS, read_feed, read_zones

#: White space around a text, Unicode's included; Spark and DuckDB read the pattern alike.
OUTER_BLANKS = r"^[\s\x0B\x1C-\x1F\x{85}\p{Z}]+|[\s\x0B\x1C-\x1F\x{85}\p{Z}]+\z"


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per service and hour of day."""
    return demand.hourly_demand(cleaned(spark, data_dir)).select("service", "hour", "trips")


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per service and weekday (Monday 0), ranked busiest first."""
    return demand.weekday_demand(cleaned(spark, data_dir)).select("service", "weekday", "weekday_name", "trips", "rank")


def hour_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of day ordered by trip count per service, busiest first."""
    hourly = demand.hourly_demand(cleaned(spark, data_dir))
    return demand.hour_rank(hourly).select("service", "hour", "trips", "rank")


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per service and calendar date."""
    return demand.daily_demand(cleaned(spark, data_dir)).select("service", "trip_date", "trips")


def busiest_quietest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest and quietest day per service with their counts."""
    daily = demand.daily_demand(cleaned(spark, data_dir))
    return demand.day_extremes(daily).select("service", "kind", "trip_date", "trips")


def demand_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per service, pickup date and hour."""
    return demand.date_hour_demand(cleaned(spark, data_dir)).select("service", "trip_date", "trip_hour", "trips")


def zone_pair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service and (pickup zone, dropoff zone) pair, with the pair's typical duration and distance.

    avg_duration_min averages trips lasting more than 0 and less than 180 minutes; avg_distance averages
    positive distances (NULL for the for-hire feed, which has none). A hot pair costs one partial row per
    task: the counts combine map-side before the shuffle.
    """
    trips = demand.with_trip_metrics(cleaned(spark, data_dir))
    dur, dist = F.col("duration_min"), F.col("trip_distance")
    return trips.groupBy("service", "pu_id", "do_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when((dur > 0) & (dur < 180), dur)).alias("avg_duration_min"),
        F.avg(F.when(dist > 0, dist)).alias("avg_distance"),
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per base: those it dispatched and those of vehicles affiliated with it.

    Base numbers come in any case, padded, and sometimes several to a text with slashes between. A trip counts once for each
    base that a column names. Each trip's bases are combined before the one shuffle, which carries counts only.
    """
    raw = read_feed(spark, data_dir, "fhv")
    if raw is None:
        raise FileNotFoundError(f"no for-hire trip feed found in {data_dir}")

    def bases(column: str):
        pieces = F.transform(F.split(column, "/"), lambda piece: F.upper(F.regexp_replace(piece, OUTER_BLANKS, "")))
        return F.coalesce(F.filter(pieces, lambda piece: piece != ""), F.array().cast("array<string>"))

    kept = raw.where(clean.in_range(F.col(FEEDS["fhv"].pickup)) & clean.complete_rows(raw, "fhv"))
    named = kept.select(bases("dispatching_base_num").alias("dispatching"), bases("Affiliated_base_number").alias("affiliated"))
    return named.select("*", F.explode(F.array_union("dispatching", "affiliated")).alias("base")).groupBy("base").agg(
        F.count_if(F.array_contains("dispatching", F.col("base"))).alias("dispatched_trips"),
        F.count_if(F.array_contains("affiliated", F.col("base"))).alias("affiliated_trips"))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per service, weekday and hour."""
    return demand.weekday_hour_matrix(cleaned(spark, data_dir)).select("service", "weekday", "hour", "trips")


def service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, mean distance and mean duration per service."""
    return demand.service_profile(cleaned(spark, data_dir)).select("service", "trips", "avg_distance", "avg_duration_min")


def efficiency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of distance, duration, total, cost per mile and speed over positive trips."""
    return demand.efficiency_profile(cleaned(spark, data_dir)).select(
        "service", "trips", "avg_distance", "avg_duration_min", "avg_total", "avg_cost_per_mile", "avg_speed_mph")


def payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment type among yellow and green trips with a known type."""
    trips = cleaned(spark, data_dir).where(F.col("service").isin("yellow", "green"))
    return demand.payment_share(trips).select("service", "payment_type", "trips", "pct", "pct_text")


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned trip: duration, speed, cost per mile and time classes."""
    return demand.with_trip_metrics(cleaned(spark, data_dir)).select(
        "service", "trip_id", "duration_min", "speed_mph", "cost_per_mile", "hour", "weekday", "trip_date", "time_period")


def plausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with physically plausible duration, distance, speed and total."""
    return demand.plausible(demand.with_trip_metrics(cleaned(spark, data_dir))).select(
        "service", "trip_id", "duration_min", "speed_mph", "trip_distance", "total_amount", "cost_per_mile")


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of taxi trips between the same two zones, started within five minutes, that could have shared one taxi.

    As many pairs as possible, with the least waiting in all. Only plausible trips between known zones count, each trip once.
    """
    taxis = cleaned(spark, data_dir).where(F.col("service").isin("yellow", "green"))
    trips = demand.plausible(demand.with_trip_metrics(taxis)).groupBy("service", "trip_id").agg(
        F.min(F.struct("pickup_ts", "pu_id", "do_id")).alias("trip")).select("service", "trip_id", "trip.*")
    zones = read_zones(spark, data_dir).select("LocationID")
    known = trips.join(zones, trips["pu_id"] == zones["LocationID"], "left_semi").join(zones, trips["do_id"] == zones["LocationID"], "left_semi")
    rows = known.select("service", "pu_id", "do_id", F.col("trip_id").alias("id"), F.date_trunc("HOUR", "pickup_ts").alias("hour"),
                        F.timestamp_diff("MICROSECOND", ts_ntz("1970-01-01 00:00:00"), F.col("pickup_ts")).alias("at"))
    return close_pairs(rows, ["service", "pu_id", "do_id"], 300_000_000).select(
        "service", "pu_id", "do_id", F.col("first_id").alias("first_trip_id"), F.col("second_id").alias("second_trip_id"),
        (F.col("wait") / 1_000_000).alias("wait_s"))


def period_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, duration and cost per mile of plausible trips by time period and service."""
    rows = demand.plausible(demand.with_trip_metrics(cleaned(spark, data_dir)))
    return demand.period_speed_profile(rows).select(
        "service", "time_period", "trips", "avg_speed_mph", "avg_duration_min", "avg_cost_per_mile")


HOURLY_DEMAND_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT service, hour, count(*) AS trips FROM trip_metrics GROUP BY ALL"

WEEKDAY_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_CTE}, c AS (
  SELECT service, weekday, dayname(pickup_ts) AS weekday_name, count(*) AS trips FROM trip_metrics GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY trips DESC, weekday) AS INTEGER) AS rank FROM c"""

HOUR_RANK_SQL = f"""WITH {CLEAN_TRIPS_CTE}, c AS (SELECT service, hour, count(*) AS trips FROM trip_metrics GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY trips DESC, hour) AS INTEGER) AS rank FROM c"""

DAILY_DEMAND_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT service, trip_date, count(*) AS trips FROM trip_metrics GROUP BY ALL"

BUSIEST_QUIETEST_DAY_SQL = f"""WITH {CLEAN_TRIPS_CTE}, d AS (
  SELECT service, trip_date, count(*) AS trips FROM trip_metrics GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY trips DESC, trip_date) AS rb,
             row_number() OVER (PARTITION BY service ORDER BY trips, trip_date) AS rq FROM d)
SELECT service, 'busiest' AS kind, trip_date, trips FROM r WHERE rb = 1
UNION ALL SELECT service, 'quietest', trip_date, trips FROM r WHERE rq = 1"""

DEMAND_BY_DATE_HOUR_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, trip_date, hour AS trip_hour, count(*) AS trips FROM trip_metrics GROUP BY ALL"""

ZONE_PAIR_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, pu_id, do_id, count(*) AS trips,
       avg(CASE WHEN duration_min > 0 AND duration_min < 180 THEN duration_min END) AS avg_duration_min,
       avg(CASE WHEN trip_distance > 0 THEN trip_distance END) AS avg_distance
FROM trip_metrics GROUP BY ALL"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, weekday, hour, count(*) AS trips FROM trip_metrics GROUP BY ALL"""

SERVICE_PROFILE_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, count(*) AS trips, avg(trip_distance) AS avg_distance, avg(duration_min) AS avg_duration_min
FROM trip_metrics GROUP BY service"""

EFFICIENCY_PROFILE_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, count(*) AS trips, avg(trip_distance) AS avg_distance, avg(duration_min) AS avg_duration_min,
       avg(total_amount) AS avg_total, avg(cost_per_mile) AS avg_cost_per_mile, avg(speed_mph) AS avg_speed_mph
FROM trip_metrics WHERE trip_distance > 0 AND total_amount > 0 AND duration_min > 0 GROUP BY service"""

PAYMENT_SHARE_SQL = f"""WITH {CLEAN_TRIPS_CTE}, c AS (
  SELECT service, payment_type, count(*) AS trips FROM clean_trips
  WHERE service IN ('yellow', 'green') AND payment_type IS NOT NULL GROUP BY ALL)
SELECT service, payment_type, trips, 100.0 * trips / sum(trips) OVER (PARTITION BY service) AS pct,
       printf('%.2f%%', round(100.0 * trips / sum(trips) OVER (PARTITION BY service), 2)) AS pct_text FROM c"""

TRIP_METRICS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT service, trip_id, duration_min, speed_mph, cost_per_mile, hour, weekday, trip_date, time_period FROM trip_metrics"""

PLAUSIBLE_CTE = """plausible AS (
  SELECT * FROM trip_metrics WHERE duration_min > 1 AND duration_min < 180 AND trip_distance > 0
     AND speed_mph > 0 AND speed_mph < 60 AND total_amount > 0)"""

PLAUSIBLE_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {PLAUSIBLE_CTE}
SELECT service, trip_id, duration_min, speed_mph, trip_distance, total_amount, cost_per_mile FROM plausible"""

PERIOD_SPEED_PROFILE_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {PLAUSIBLE_CTE}
SELECT service, time_period, count(*) AS trips, avg(speed_mph) AS avg_speed_mph, avg(duration_min) AS avg_duration_min,
       avg(cost_per_mile) AS avg_cost_per_mile FROM plausible GROUP BY ALL"""

FHV_BASE_ACTIVITY_SQL = f"""WITH kept AS (
  SELECT row_number() OVER () AS row, dispatching_base_num, Affiliated_base_number FROM fhv_trips
  WHERE pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'
    AND dropOff_datetime IS NOT NULL AND PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL
), pieces AS (
  SELECT row, 'dispatched' AS role, unnest(string_split(dispatching_base_num, '/')) AS piece FROM kept
  UNION ALL
  SELECT row, 'affiliated', unnest(string_split(Affiliated_base_number, '/')) FROM kept
), named AS (
  SELECT DISTINCT row, role, upper(regexp_replace(piece, '{OUTER_BLANKS}', '', 'g')) AS base FROM pieces
)
SELECT base, count(*) FILTER (WHERE role = 'dispatched') AS dispatched_trips,
       count(*) FILTER (WHERE role = 'affiliated') AS affiliated_trips
FROM named WHERE base <> '' GROUP BY base"""
