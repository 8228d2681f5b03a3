"""Feature and label rows for the trip-time, fare and high-value models of green trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import money
from fareline.operators import demand, spatial
from fareline.operators import outliers as ox
from fareline.operators import weather as wx

# Weather inputs of the models and the weather column each one is read from.
WEATHER_FEATURES = {
    "precipitation": "precip",
    "thermal_comfort": "temp",
    "solar_radiation": "solarradiation",
    "wind_dynamics": "windspeed",
    "snow_accumulation": "snow",
}
ZERO_FILLED = ("precipitation", "snow_accumulation")
MEAN_FILLED = ("thermal_comfort", "solar_radiation", "wind_dynamics")

# Defaults for missing trip fields once the model rows are built.
TRIP_FILLS = {"trip_distance": 0.0, "passenger_count": 1.0, "payment_type": 2, "RatecodeID": 1.0}

PASSENGER_FEATURES = ["time_period", *WEATHER_FEATURES, "pickup_category", "dropoff_category", "trip_distance",
                      "passenger_count", "payment_type", "RatecodeID", "approx_distance", "hour"]
DRIVER_FEATURES = ["time_period", *WEATHER_FEATURES, "dropoff_category", "trip_distance", "passenger_count",
                   "payment_type", "RatecodeID", "approx_distance"]
CATEGORICAL = ("time_period", "pickup_category", "dropoff_category", "payment_type", "RatecodeID")


def fill_with_means(df: DataFrame, cols) -> DataFrame:
    """Replace NULLs of ``cols`` by the mean over the current rows (0 when a column is all NULL)."""
    cols = list(cols)
    if not cols:
        return df
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.fillna({c: float(means[c]) if means[c] is not None else 0.0 for c in cols})


def base_rows(green: DataFrame, outliers: DataFrame, weather: DataFrame, dominant: DataFrame,
              centroids: DataFrame) -> DataFrame:
    """Steps shared by both model families, in order: drop outlier-time/zone trips, attach weather
    (fills), time classes, zone categories and the centroid distance (NULL to the mean).

    Finding the outliers takes several shuffles, so the rows left are stored once and the means and the result start from there."""
    kept = ox.exclude_outliers(green, outliers, "separate").checkpoint()
    merged = wx.join_weather(kept, weather, columns=tuple(sorted(set(WEATHER_FEATURES.values()))))
    for feat, src in WEATHER_FEATURES.items():
        merged = merged.withColumn(feat, F.col(src))
    merged = merged.drop(*set(WEATHER_FEATURES.values()))
    merged = merged.fillna({c: 0.0 for c in ZERO_FILLED})
    merged = fill_with_means(merged, MEAN_FILLED)
    rows = demand.with_trip_metrics(merged.drop("trip_date", "trip_hour"))
    rows = spatial.attach_categories(rows, dominant)
    rows = spatial.od_distance(rows, centroids).withColumnRenamed("approx_km", "approx_distance")
    rows = rows.drop("approx_km_filled", "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat")
    return fill_with_means(rows, ["approx_distance"])


def passenger_rows(base: DataFrame, fare_q: float = 0.98) -> DataFrame:
    """Rows of the duration and fare models: trip_duration target, fare trimmed at its 0.98 quantile."""
    rows = base.withColumn("trip_duration", F.col("duration_min"))
    rows = ox.trim_upper(rows, "fare_amount", fare_q)
    rows = rows.fillna(TRIP_FILLS)
    return rows.select("trip_id", *PASSENGER_FEATURES[:-1], "hour", "trip_duration", "fare_amount")


def driver_rows(base: DataFrame, trim_q: float = 0.98, high_q: float = 0.8) -> DataFrame:
    """Rows of the high-tip / high-total classifiers with their 0/1 labels."""
    rows = base.withColumn("trip_total", money.trip_total())
    rows = rows.where(F.col("trip_total").isNotNull() & F.col("tip_amount").isNotNull()).checkpoint()
    rows = ox.trim_upper(rows, "trip_total", trim_q).checkpoint()
    rows = ox.trim_upper(rows, "tip_amount", trim_q).checkpoint()
    tip_cut = ox.scalar_quantile(rows, "tip_amount", high_q)
    total_cut = ox.scalar_quantile(rows, "trip_total", high_q)
    rows = rows.withColumn("high_tip", (F.col("tip_amount") >= F.lit(tip_cut)).cast("int")).withColumn(
        "high_total", (F.col("trip_total") >= F.lit(total_cut)).cast("int"))
    rows = rows.fillna(TRIP_FILLS)
    return rows.select("trip_id", *DRIVER_FEATURES, "trip_total", "tip_amount", "high_tip", "high_total")
