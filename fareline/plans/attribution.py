"""Jobs that relate trip outcomes (tips, outlier status) to weather, time and destination."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.functions import weathercols as W
from fareline.operators import spatial
from fareline.operators import models as mx
from fareline.operators import outliers as ox
from fareline.operators import weather as wx
from fareline.plans.cleaning import cleaned
from fareline.plans.outliers import with_duration
from fareline.plans.spatial import dominant
from fareline.plans.weather import plausible_weather_rows, weather_hours
from fareline.sources.feeds import SERVICES

ATTRIBUTION_CATEGORICAL = ["time_period", "pickup_category", "dropoff_category"]


def tip_by_destination_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average tip, total and tip share of plausible green trips by dropoff category and weather."""
    rows = plausible_weather_rows(spark, data_dir, services=("green",))
    rows = spatial.attach_categories(rows, dominant(spark, data_dir))
    return rows.groupBy("dropoff_category", "weather_binary").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg("total_amount").alias("avg_total"),
        F.try_divide(F.sum("tip_amount"), F.sum("total_amount")).alias("tip_share"),
    )


def attribution_rows(spark: SparkSession, data_dir: str, service: str = "green") -> DataFrame:
    """Trips of one service with their weather, outlier flag, time period and zone categories."""
    trips = with_duration(cleaned(spark, data_dir).where(F.col("service") == service))
    flagged = ox.flag_outliers(trips, ox.iqr_bounds(trips))
    merged = wx.join_weather(flagged, weather_hours(spark, data_dir), columns=("conditions",))
    rows = spatial.attach_categories(merged, dominant(spark, data_dir))
    return rows.select(
        "trip_id", "is_anomaly",
        W.bad_flag(F.col("conditions")).alias("is_bad_weather"),
        timecols.time_period(timecols.weekday(F.col("pickup_ts")), F.hour("pickup_ts")).alias("time_period"),
        "pickup_category", "dropoff_category",
    )


def outlier_attribution(spark: SparkSession, data_dir: str, service: str = "green") -> DataFrame:
    """Coefficients and odds ratios of a penalised logistic regression of outlier status, ranked.

    Rank 1 is the largest odds ratio (ties by feature name). No rows when every trip has the same
    outlier status.
    """
    rows = attribution_rows(spark, data_dir, service)
    coef = mx.penalised_logistic(rows, "is_anomaly", ["is_bad_weather"], ATTRIBUTION_CATEGORICAL)
    if coef is None:
        return spark.createDataFrame([], "feature string, coefficient double, odds_ratio double, rank int")
    ranked = coef.withColumn("odds_ratio", F.exp("coefficient")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("odds_ratio").desc(), F.col("feature").asc())))
    return ranked.select("feature", "coefficient", "odds_ratio", F.col("rank").cast("int").alias("rank"))


def outlier_attribution_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribution of each service by itself; one whose trips all have the same outlier status has no rows."""
    parts = [outlier_attribution(spark, data_dir, service).select(F.lit(service).alias("service"), "*") for service in SERVICES]
    return reduce(DataFrame.unionByName, parts)
