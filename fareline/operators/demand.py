"""Per-trip metrics and demand counts by time, service and place.

Every count here is a ``groupBy`` with map-side partial aggregation, so a hot key (one zone
holding a large share of pickups) costs one partial row per task, not a skewed shuffle.
Rankings are windows over the already-aggregated (small) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import money, timecols


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add duration_min, speed_mph, cost_per_mile, hour, weekday, trip_date and time_period."""
    dur = timecols.duration_min("pickup_ts", "dropoff_ts")
    return (
        trips.withColumn("duration_min", dur)
        .withColumn("speed_mph", money.speed_mph(F.col("trip_distance"), F.col("duration_min")))
        .withColumn("cost_per_mile", money.cost_per_mile(F.col("total_amount"), F.col("trip_distance")))
        .withColumn("hour", F.hour("pickup_ts"))
        .withColumn("weekday", timecols.weekday(F.col("pickup_ts")))
        .withColumn("trip_date", F.to_date("pickup_ts"))
        .withColumn("time_period", timecols.time_period(F.col("weekday"), F.col("hour")))
    )


def plausible(trips_with_metrics: DataFrame) -> DataFrame:
    """Trips with 1 < duration < 180 min, distance > 0, 0 < speed < 60 mph and total > 0."""
    c = F.col
    return trips_with_metrics.where(
        (c("duration_min") > 1) & (c("duration_min") < 180) & (c("trip_distance") > 0)
        & (c("speed_mph") > 0) & (c("speed_mph") < 60) & (c("total_amount") > 0)
    )


def positive(trips_with_metrics: DataFrame) -> DataFrame:
    """Trips with positive distance, total and duration."""
    c = F.col
    return trips_with_metrics.where((c("trip_distance") > 0) & (c("total_amount") > 0) & (c("duration_min") > 0))


def count_by(trips: DataFrame, *keys, name: str = "trips") -> DataFrame:
    """Trip count per key combination (only combinations that occur)."""
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_within(df: DataFrame, part: str, order: list) -> DataFrame:
    """1-based rank (row_number) within ``part`` by ``order``; used on small aggregated tables."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy(*order)))


def hourly_demand(trips: DataFrame) -> DataFrame:
    return count_by(trips.select("service", F.hour("pickup_ts").alias("hour")), "service", "hour")


def weekday_demand(trips: DataFrame) -> DataFrame:
    counted = count_by(
        trips.select("service", timecols.weekday(F.col("pickup_ts")).alias("weekday"),
                     timecols.weekday_name(F.col("pickup_ts")).alias("weekday_name")),
        "service", "weekday", "weekday_name",
    )
    return rank_within(counted, "service", [F.desc("trips"), F.asc("weekday")])


def hour_rank(hourly: DataFrame) -> DataFrame:
    return rank_within(hourly, "service", [F.desc("trips"), F.asc("hour")])


def daily_demand(trips: DataFrame) -> DataFrame:
    return count_by(trips.select("service", F.to_date("pickup_ts").alias("trip_date")), "service", "trip_date")


def day_extremes(daily: DataFrame) -> DataFrame:
    """Busiest and quietest date per service; ties go to the earliest date."""
    busiest = daily.groupBy("service").agg(
        F.max_by(F.struct("trip_date", "trips"), F.struct(F.col("trips"), -F.unix_date("trip_date"))).alias("d"))
    quietest = daily.groupBy("service").agg(
        F.min_by(F.struct("trip_date", "trips"), F.struct(F.col("trips"), F.unix_date("trip_date"))).alias("d"))
    return (
        busiest.select("service", F.lit("busiest").alias("kind"), "d.trip_date", "d.trips")
        .unionByName(quietest.select("service", F.lit("quietest").alias("kind"), "d.trip_date", "d.trips"))
    )


def date_hour_demand(trips: DataFrame) -> DataFrame:
    return count_by(
        trips.select("service", F.to_date("pickup_ts").alias("trip_date"), F.hour("pickup_ts").alias("trip_hour")),
        "service", "trip_date", "trip_hour",
    )


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    return count_by(
        trips.select("service", timecols.weekday(F.col("pickup_ts")).alias("weekday"), F.hour("pickup_ts").alias("hour")),
        "service", "weekday", "hour",
    )


def service_profile(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg(timecols.duration_min("pickup_ts", "dropoff_ts")).alias("avg_duration_min"),
    )


def efficiency_profile(trips: DataFrame) -> DataFrame:
    rows = positive(with_trip_metrics(trips))
    return rows.groupBy("service").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("cost_per_mile").alias("avg_cost_per_mile"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )


def payment_share(trips: DataFrame) -> DataFrame:
    """Share of each known payment type per service (denominator: rows with a known type)."""
    counted = count_by(trips.where(F.col("payment_type").isNotNull()), "service", "payment_type")
    pct = F.lit(100.0) * F.col("trips") / F.sum("trips").over(Window.partitionBy("service"))
    return counted.withColumn("pct", pct).withColumn("pct_text", money.pct_text(F.col("pct")))


def period_speed_profile(plausible_trips: DataFrame) -> DataFrame:
    return plausible_trips.groupBy("service", "time_period").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("cost_per_mile").alias("avg_cost_per_mile"),
    )
