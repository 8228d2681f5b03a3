"""IQR outliers, percentile trims and the outlier-based trip filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.operators import stats

# Metric columns tested for IQR outliers and the label of each.
OUTLIER_LABELS = {
    "trip_distance": "Long Distance Outlier",
    "duration_min": "Long Duration Outlier",
    "total_amount": "High Cost Outlier",
}


def long_metrics(trips: DataFrame, metrics, keys=("service",)) -> DataFrame:
    """One row per trip row and metric: keys, metric, value (NULL values dropped)."""
    long = trips.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("m")).select(*keys, "m.metric", "m.value")
    return long.where(F.col("value").isNotNull())


def iqr_bounds(trips_with_duration: DataFrame, k: float = 1.5) -> DataFrame:
    """q1, q3 and upper = q3 + k*(q3 - q1) per service and metric (exact, linear interpolation)."""
    long = long_metrics(trips_with_duration, list(OUTLIER_LABELS))
    q = stats.exact_quantiles(long, ["service", "metric"], "value", {"q1": 0.25, "q3": 0.75})
    return q.withColumn("upper", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))


def _outlier_types(trips_with_duration: DataFrame, bounds: DataFrame, how: str) -> DataFrame:
    """Add ``_types``, the labels of the bounds that a trip lies strictly above.

    The bounds are broadcast unchecked: there is one row per service.
    """
    wide = bounds.groupBy("service").pivot("metric", list(OUTLIER_LABELS)).agg(F.first("upper"))
    joined = trips_with_duration.join(F.broadcast(wide.select(
        "service", *[F.col(m).alias(f"_ub_{m}") for m in OUTLIER_LABELS])), "service", how)
    return joined.withColumn("_types", F.filter(F.array(*[
        F.when(F.col(m) > F.col(f"_ub_{m}"), F.lit(label)) for m, label in OUTLIER_LABELS.items()
    ]), lambda x: x.isNotNull())).drop(*[f"_ub_{m}" for m in OUTLIER_LABELS])


def detect_outliers(trips_with_duration: DataFrame, bounds: DataFrame) -> DataFrame:
    """Trip rows strictly above a bound, one row per trip row and outlier type (single scan)."""
    return (
        _outlier_types(trips_with_duration, bounds, "inner")
        .withColumn("anomaly_type", F.explode("_types"))
        .drop("_types")
        .withColumn("hour", F.hour("pickup_ts"))
        .withColumn("weekday_name", timecols.weekday_name(F.col("pickup_ts")))
        .withColumn("trip_date", F.to_date("pickup_ts"))
    )


def flag_outliers(trips_with_duration: DataFrame, bounds: DataFrame) -> DataFrame:
    """is_anomaly = 1 when the trip lies above any bound of its service, else 0.

    Each row is judged by itself, without a shuffle. Copies of a trip have equal values, so they get the same flag.
    """
    return _outlier_types(trips_with_duration, bounds, "left").withColumn(
        "is_anomaly", (F.size("_types") > 0).cast("int")).drop("_types")


def exclude_outliers(trips: DataFrame, outliers: DataFrame, mode: str = "separate") -> DataFrame:
    """Drop trips whose pickup time and pickup zone occur among the service's outlier rows.

    ``separate``: time among the outlier times AND zone among the outlier zones, tested apart.
    ``pair``: the (time, zone) pair occurs in one outlier row. Spark picks each join from the size the
    sets turn out to have: few zones, but times that grow with the data.
    """
    if mode == "pair":
        pairs = outliers.select("service", "pickup_ts", "pu_id").distinct()
        return trips.join(pairs, ["service", "pickup_ts", "pu_id"], "left_anti")
    if mode != "separate":
        raise ValueError(f"unknown mode {mode!r}")
    times = outliers.select("service", "pickup_ts").distinct().withColumn("_t", F.lit(True))
    zones = outliers.select("service", "pu_id").distinct().withColumn("_z", F.lit(True))
    marked = trips.join(times, ["service", "pickup_ts"], "left").join(
        zones, ["service", "pu_id"], "left")
    keep = ~(F.coalesce(F.col("_t"), F.lit(False)) & F.coalesce(F.col("_z"), F.lit(False)))
    return marked.where(keep).drop("_t", "_z")


def scalar_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact linear-interpolation quantile of one column over all rows (NULLs skipped)."""
    keyed = df.select(F.lit(1).alias("_k"), F.col(col).cast("double").alias("value"))
    rows = stats.exact_quantiles(keyed, ["_k"], "value", {"q": q}).collect()
    return rows[0]["q"] if rows else None


def trim_upper(df: DataFrame, col: str, q: float = 0.98) -> DataFrame:
    """Keep rows with ``col <= quantile(q)`` of the current rows; NULL values are dropped."""
    cut = scalar_quantile(df, col, q)
    if cut is None:
        return df.limit(0)
    return df.where(F.col(col) <= F.lit(cut))
