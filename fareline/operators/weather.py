"""Weather: parse the hourly feed, label hours, and attach weather to trips and to hourly demand.

Weather has one row per hour (a month is ~740 rows), so it is joined by broadcast after a size
check; trips never shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import weathercols as W
from fareline.operators.joins import bounded_broadcast

# Hour-start text as delivered, e.g. 2024-12-01T05:00:00.
WEATHER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

WEATHER_COLUMNS = ("temp", "precip", "snow", "visibility", "windspeed", "solarradiation")


def parse_weather(raw: DataFrame) -> DataFrame:
    """Typed weather hours: rows whose datetime text does not parse are dropped.

    Keeps the raw ``conditions`` text next to ``conditions_norm``; hours delivered twice stay twice.
    """
    text = F.col("datetime")
    obs_ts = F.when(text.rlike(WEATHER_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return (
        raw.withColumn("obs_ts", obs_ts)
        .where(F.col("obs_ts").isNotNull())
        .select(
            "obs_ts",
            F.to_date("obs_ts").alias("obs_date"),
            F.hour("obs_ts").alias("obs_hour"),
            *[F.col(c).cast("double").alias(c) for c in WEATHER_COLUMNS],
            "conditions",
            W.norm_conditions(F.col("conditions")).alias("conditions_norm"),
        )
    )


def label_weather(weather: DataFrame) -> DataFrame:
    """The three bad-weather rules and the visibility class of each weather row."""
    cond, vis = F.col("conditions"), F.col("visibility")
    return weather.select(
        "obs_ts",
        W.weather_binary(cond).alias("weather_binary"),
        W.weather_class(cond).alias("weather_class"),
        W.bad_flag(cond).alias("bad_flag"),
        W.visibility_rank(vis).alias("visibility_rank"),
        W.visibility_class(vis).alias("visibility_class"),
    )


def join_weather(trips: DataFrame, weather: DataFrame,
                 columns=("temp", "precip", "snow", "visibility", "conditions")) -> DataFrame:
    """Left join of trips with the weather of their pickup date and hour.

    Every trip is kept; an hour without weather gives NULLs; an hour delivered k times gives k rows.
    """
    hours = weather.select(F.col("obs_date").alias("trip_date"), F.col("obs_hour").alias("trip_hour"), *columns)
    keyed = trips.withColumn("trip_date", F.to_date("pickup_ts")).withColumn("trip_hour", F.hour("pickup_ts"))
    return keyed.join(bounded_broadcast(hours), ["trip_date", "trip_hour"], "left")


def hourly_weather_tuples(weather: DataFrame) -> DataFrame:
    """Distinct (date, hour, temp, visibility, conditions) tuples of the weather hours."""
    return weather.select(F.col("obs_date").alias("trip_date"), F.col("obs_hour").alias("trip_hour"),
                          "temp", "visibility", "conditions").distinct()


def demand_with_weather(hourly_counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of (service, date, hour) trip counts with the distinct weather tuples of that hour."""
    return hourly_counts.join(bounded_broadcast(hourly_weather_tuples(weather)), ["trip_date", "trip_hour"], "left")


def efficiency_by_weather(rows: DataFrame, keys=("service", "weather_binary")) -> DataFrame:
    """Trips and mean duration, speed, total and cost per mile per weather label."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("speed_mph").alias("avg_speed_mph"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("cost_per_mile").alias("avg_cost_per_mile"),
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Per date: sums of precipitation and snow, mean temperature (NULL when no values)."""
    return weather.groupBy(F.col("obs_date").alias("trip_date")).agg(
        F.sum("precip").alias("precip_sum"), F.sum("snow").alias("snow_sum"), F.avg("temp").alias("temp_mean"))
