"""Jobs that look ahead for drivers: where demand will be, and what a zone is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import demand
from fareline.operators.forecast import hourly_rates
from fareline.operators.joins import bounded_broadcast
from fareline.operators.zonevalue import zone_values
from fareline.plans.cleaning import cleaned
from fareline.sources.feeds import read_zones

LEARNING_DAYS = ("2024-12-01", "2024-12-24")
FORECAST_HOURS = ("2024-12-25 00:00:00", "2024-12-31 23:00:00")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual pickups per service, zone and hour of the last week of December.

    Only trips before that week are learned from. Every zone of the zone table has all hours, also where no trip starts.
    """
    trips = cleaned(spark, data_dir).select("service", "pu_id", "pickup_ts")
    first, last = (F.lit(t).cast("timestamp_ntz") for t in FORECAST_HOURS)
    rates = hourly_rates(trips.where(F.col("pickup_ts") < first), *LEARNING_DAYS)
    services = [r["service"] for r in rates.select("service").distinct().collect()]
    hours = F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))
    grid = read_zones(spark, data_dir).select("LocationID").distinct().select(
        "LocationID", F.explode(F.array(*map(F.lit, services)).cast("array<string>")).alias("service")).select("*", F.explode(hours).alias("hour_start"))
    actual = trips.where(F.col("pickup_ts") >= first).groupBy(
        "service", F.col("pu_id").alias("LocationID"), F.date_trunc("HOUR", "pickup_ts").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("actual"))
    keyed = grid.withColumn("weekday", F.weekday("hour_start")).withColumn("hour", F.hour("hour_start"))
    return keyed.join(rates.withColumnRenamed("pu_id", "LocationID"), ["service", "LocationID", "weekday", "hour"], "left").join(
        bounded_broadcast(actual), ["service", "LocationID", "hour_start"], "left").select(
        "service", "LocationID", "hour_start", F.coalesce("rate", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))


def driver_zone_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and zone, the income of a trip that starts there plus that of the trips that follow; an hour later it counts half."""
    trips = demand.with_trip_metrics(cleaned(spark, data_dir).where(F.col("service").isin("yellow", "green")))
    return zone_values(demand.plausible(trips), half_life=60.0)
