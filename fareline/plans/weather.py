"""Weather jobs: typed hours and labels, trip-weather merge, weather effects on demand and efficiency."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.functions import weathercols as W
from fareline.operators import demand, stats
from fareline.operators import weather as wx
from fareline.operators.joins import bounded_broadcast
from fareline.plans.cleaning import CLEAN_TRIPS_CTE, TRIP_COLUMN_NAMES, cleaned
from fareline.plans.demand import PLAUSIBLE_CTE
from fareline.session import new_folder
from fareline.sources.feeds import read_weather_csv, read_weather_raw, read_zones
from fareline.sources.sinks import staged

log = logging.getLogger(__name__)

MERGE_COLUMNS = ["service", "trip_id", "pickup_ts", "dropoff_ts", "pu_id", "do_id", "trip_distance", "total_amount",
                 "trip_date", "trip_hour", "temp", "precip", "snow", "visibility", "conditions"]


def weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed weather hours (lazy)."""
    return wx.parse_weather(read_weather_raw(spark, data_dir))


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed weather hours with normalised condition text."""
    return weather_hours(spark, data_dir).select(
        "obs_ts", "obs_date", "obs_hour", "temp", "precip", "snow", "visibility", "windspeed", "solarradiation",
        "conditions_norm")


def weather_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed weather hours from a CSV file. A file cannot tell an empty text from a missing one, so both are NULL."""
    rows = wx.parse_weather(read_weather_csv(spark, path))
    return rows.select("obs_ts", "obs_date", "obs_hour", "temp", "precip", "snow", "visibility", "windspeed", "solarradiation",
                       F.nullif("conditions_norm", F.lit("")).alias("conditions_norm"))


def weather_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather hour: binary rule, six-way class, rain/snow flag and visibility class."""
    return wx.label_weather(weather_hours(spark, data_dir))


def merged_trips(spark: SparkSession, data_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Cleaned trips (all columns) with their pickup hour's weather (lazy)."""
    trips = cleaned(spark, data_dir) if trips is None else trips
    return wx.join_weather(trips, weather_hours(spark, data_dir))


def trip_weather_merge(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Attach weather to every cleaned trip, store per service, and log trips without weather."""
    out_path = out_path or new_folder(spark, "trip_weather_merge")
    merged_trips(spark, data_dir).write.mode("overwrite").partitionBy("service").parquet(out_path)
    stored = spark.read.parquet(out_path)
    for row in stored.where(F.col("conditions").isNull() & F.col("temp").isNull()).groupBy("service").count().collect():
        log.warning("%s: %d trips have no weather for their pickup hour", row["service"], row["count"])
    return stored.select(*MERGE_COLUMNS)


def hourly_demand_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = demand.date_hour_demand(cleaned(spark, data_dir))
    return wx.demand_with_weather(counts, weather_hours(spark, data_dir))


def hourly_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip counts per service with the weather tuples of that hour."""
    return hourly_demand_weather_rows(spark, data_dir).select(
        "service", "trip_date", "trip_hour", "trips", "temp", "visibility", "conditions")


def hourly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each service in every hour of the month, 0 included, with the precipitation of that hour and of the one before."""
    hour_no = F.datediff(F.to_date("ts"), F.lit("2024-12-01").cast("date")) * 24 + F.hour("ts")
    counts = cleaned(spark, data_dir).select("service", F.col("pickup_ts").alias("ts")).groupBy(
        "service", hour_no.alias("hour_no")).agg(F.count(F.lit(1)).alias("trips"))
    # A service has at most 744 counts, so its month fits one row.
    months = counts.groupBy("service").agg(F.map_from_entries(F.collect_list(F.struct("hour_no", "trips"))).alias("month"))
    hours = months.select("service", "month", F.explode(F.sequence(F.lit(0), F.lit(31 * 24 - 1))).alias("hour_no")).select(
        "service", "hour_no", F.coalesce(F.try_element_at("month", F.col("hour_no")), F.lit(0)).alias("trips"))
    rain = weather_hours(spark, data_dir).select("precip", F.col("obs_ts").alias("ts")).groupBy(
        hour_no.alias("hour_no")).agg(F.avg("precip").alias("precip"))
    before = rain.select((F.col("hour_no") + 1).alias("hour_no"), F.col("precip").alias("prev_precip"))
    return hours.join(rain, "hour_no", "left").join(before, "hour_no", "left").select(
        "service", F.expr("TIMESTAMP_NTZ'2024-12-01 00:00:00' + make_dt_interval(0, hour_no)").alias("hour"),
        "trips", "precip", "prev_precip")


def weather_lag_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hourly trips go with the precipitation of the same hour (lag 0) and of the hour before (lag 1).

    Both lags compare the same hours, those for which both are known. The hourly table is stored.
    """
    hourly = staged(hourly_precipitation(spark, data_dir), "hourly-precipitation")
    known = F.col("precip").isNotNull() & F.col("prev_precip").isNotNull()
    rows = hourly.select("service", F.when(known, F.col("trips")).alias("trips"), F.posexplode(F.array(
        F.when(known, F.col("precip")), F.when(known, F.col("prev_precip")))).alias("lag_hours", "rain"))
    varies = (F.min("rain") < F.max("rain")) & (F.min("trips") < F.max("trips"))
    return rows.groupBy("service", "lag_hours").agg(
        F.count("rain").alias("hours"), F.when(varies, F.corr("trips", "rain")).alias("correlation"),
        F.avg(F.when(F.col("rain") > 0, F.col("trips"))).alias("avg_trips_wet"),
        F.avg(F.when(F.col("rain") <= 0, F.col("trips"))).alias("avg_trips_dry"))


def avg_demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trips per six-way weather class, ranked per service."""
    rows = hourly_demand_weather_rows(spark, data_dir).withColumn("weather_class", W.weather_class(F.col("conditions")))
    agg = rows.groupBy("service", "weather_class").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("trips").alias("avg_trips"))
    return demand.rank_within(agg, "service", [F.desc("avg_trips"), F.asc("weather_class")]).select(
        "service", "weather_class", "hours", "avg_trips", "rank")


def avg_demand_by_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trips per visibility class."""
    rows = hourly_demand_weather_rows(spark, data_dir)
    rows = rows.withColumn("visibility_rank", W.visibility_rank(F.col("visibility"))).withColumn(
        "visibility_class", W.visibility_class(F.col("visibility")))
    return rows.groupBy("service", "visibility_rank", "visibility_class").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("trips").alias("avg_trips"))


def anova_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of hourly trip counts across weather classes, per service."""
    rows = hourly_demand_weather_rows(spark, data_dir).withColumn("weather_class", W.weather_class(F.col("conditions")))
    return stats.anova_oneway(rows, ["service"], "weather_class", "trips").select(
        "service", "k", "n", "f_stat", "p_value", "significant")


def kruskal_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of hourly trip counts across weather classes, per service."""
    rows = hourly_demand_weather_rows(spark, data_dir).withColumn("weather_class", W.weather_class(F.col("conditions")))
    return stats.kruskal_wallis(rows, ["service"], "weather_class", "trips").select(
        "service", "n", "h", "p_value", "significant")


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of hourly trips on temperature, per service."""
    rows = hourly_demand_weather_rows(spark, data_dir)
    return stats.least_squares(rows, ["service"], "temp", "trips").select("service", "n", "slope", "intercept", "r2")


def _period_rows(spark: SparkSession, data_dir: str, midnight: bool) -> DataFrame:
    rows = hourly_demand_weather_rows(spark, data_dir)
    hour = F.lit(0) if midnight else F.col("trip_hour")
    return rows.withColumn("time_period", timecols.time_period(timecols.weekday(F.col("trip_date")), hour)).withColumn(
        "weather_binary", W.weather_binary(F.col("conditions")))


def _pivot(rows: DataFrame) -> DataFrame:
    return rows.groupBy("service", "time_period").agg(
        F.avg(F.when(F.col("weather_binary") == W.BAD, F.col("trips"))).alias("avg_bad"),
        F.avg(F.when(F.col("weather_binary") == W.NORMAL, F.col("trips"))).alias("avg_normal"),
    )


def period_weather_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trips by time period (rows) and bad/normal weather (columns), per service."""
    return _pivot(_period_rows(spark, data_dir, midnight=False)).select("service", "time_period", "avg_bad", "avg_normal")


def period_weather_pivot_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period pivot with the period taken from the date alone (hour 0)."""
    return _pivot(_period_rows(spark, data_dir, midnight=True)).select("service", "time_period", "avg_bad", "avg_normal")


def kruskal_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each time period, Kruskal-Wallis of hourly counts between bad and normal weather."""
    rows = _period_rows(spark, data_dir, midnight=False)
    return stats.kruskal_wallis(rows, ["service", "time_period"], "weather_binary", "trips").select(
        "service", "time_period", "n", "h", "p_value", "significant")


def zone_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly pickups per known zone in bad versus normal weather."""
    trips = cleaned(spark, data_dir)
    known = read_zones(spark, data_dir).select(F.col("LocationID").alias("pu_id")).distinct()
    counts = demand.count_by(
        trips.join(bounded_broadcast(known), "pu_id", "left_semi").select(
            "service", "pu_id", F.to_date("pickup_ts").alias("trip_date"), F.hour("pickup_ts").alias("trip_hour")),
        "service", "pu_id", "trip_date", "trip_hour")
    labels = weather_hours(spark, data_dir).select(
        F.col("obs_date").alias("trip_date"), F.col("obs_hour").alias("trip_hour"),
        W.weather_binary(F.col("conditions")).alias("weather_binary")).distinct()
    rows = counts.join(bounded_broadcast(labels), ["trip_date", "trip_hour"], "left").withColumn(
        "weather_binary", F.coalesce("weather_binary", F.lit(W.NORMAL)))
    return rows.groupBy("service", "pu_id", "weather_binary").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("trips").alias("avg_trips"))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per service next to the day's precipitation, snow and mean temperature."""
    daily = demand.daily_demand(cleaned(spark, data_dir))
    day_weather = wx.daily_weather(weather_hours(spark, data_dir))
    return daily.join(bounded_broadcast(day_weather), "trip_date", "left").select(
        "service", "trip_date", "trips", "precip_sum", "snow_sum", "temp_mean")


def plausible_weather_rows(spark: SparkSession, data_dir: str, services=("yellow", "green")) -> DataFrame:
    """Plausible trips of the given services with their weather label (no weather: normal)."""
    trips = cleaned(spark, data_dir).where(F.col("service").isin(*services))
    rows = demand.plausible(demand.with_trip_metrics(trips))
    merged = wx.join_weather(rows.drop("trip_date"), weather_hours(spark, data_dir), columns=("conditions",))
    return merged.withColumn("weather_binary", W.weather_binary(F.col("conditions")))


def weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration, speed, total and cost per mile of plausible trips by weather, per service."""
    return wx.efficiency_by_weather(plausible_weather_rows(spark, data_dir)).select(
        "service", "weather_binary", "trips", "avg_duration_min", "avg_speed_mph", "avg_total", "avg_cost_per_mile")


def airport_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """LocationIDs whose zone name mentions JFK, LaGuardia or Newark (any case)."""
    zones = read_zones(spark, data_dir)
    return zones.where(F.coalesce(F.col("zone").rlike("(?i)(jfk|laguardia|newark)"), F.lit(False))).select(
        F.col("LocationID").alias("pu_id")).distinct()


def airport_weather_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`weather_metrics` restricted to trips that start at an airport."""
    rows = plausible_weather_rows(spark, data_dir).join(
        bounded_broadcast(airport_zone_ids(spark, data_dir)), "pu_id", "left_semi")
    return wx.efficiency_by_weather(rows).select(
        "service", "weather_binary", "trips", "avg_duration_min", "avg_speed_mph", "avg_total", "avg_cost_per_mile")


EFFICIENCY_METRICS = ("duration_min", "speed_mph", "total_amount", "cost_per_mile")


def kruskal_weather_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis of duration, speed, total and cost per mile between bad and normal weather."""
    rows = plausible_weather_rows(spark, data_dir)
    long = rows.select("service", "weather_binary", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in EFFICIENCY_METRICS
    ])).alias("m")).select("service", "weather_binary", "m.metric", "m.value")
    return stats.kruskal_wallis(long, ["service", "metric"], "weather_binary", "value").select(
        "service", "metric", "n", "h", "p_value", "significant")


# ---- reference SQL -------------------------------------------------------------------------------

WEATHER_CTE = r"""weather_clean AS (
  SELECT strptime(datetime, '%Y-%m-%dT%H:%M:%S') AS obs_ts,
         CAST(strptime(datetime, '%Y-%m-%dT%H:%M:%S') AS DATE) AS obs_date,
         CAST(hour(strptime(datetime, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS obs_hour,
         temp, precip, snow, visibility, windspeed, solarradiation, conditions,
         lower(trim(conditions)) AS conditions_norm
  FROM weather_hourly
  WHERE regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
    AND try_strptime(datetime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
)"""

BINARY_SQL = ("CASE WHEN lower(trim({c})) IN ('rain, overcast', 'snow, rain, overcast', 'rain, partially cloudy') "
              "THEN 'Bad Weather' ELSE 'Normal Weather' END")
CLASS_SQL = ("CASE WHEN lower(trim({c})) IN ('rain, overcast', 'rain, partially cloudy') THEN 'Rain, Overcast' "
             "WHEN lower(trim({c})) = 'snow, rain, overcast' THEN 'Snow, Rain, Overcast' "
             "WHEN lower(trim({c})) = 'clear' THEN 'Clear' WHEN lower(trim({c})) = 'overcast' THEN 'Overcast' "
             "WHEN lower(trim({c})) = 'partially cloudy' THEN 'Partially Cloudy' ELSE 'Other' END")
VIS_RANK_SQL = ("CAST(CASE WHEN {v} IS NULL THEN 0 WHEN {v} < 0.05 THEN 1 WHEN {v} < 0.2 THEN 2 WHEN {v} < 0.5 THEN 3 "
                "WHEN {v} < 1 THEN 4 WHEN {v} < 10 THEN 5 ELSE 6 END AS INTEGER)")
VIS_CLASS_SQL = ("CASE WHEN {v} IS NULL THEN 'Unknown' WHEN {v} < 0.05 THEN 'dense fog' WHEN {v} < 0.2 THEN 'thick fog' "
                 "WHEN {v} < 0.5 THEN 'heavy fog' WHEN {v} < 1 THEN 'fog' WHEN {v} < 10 THEN 'mist' ELSE 'good' END")

WEATHER_CLEAN_SQL = f"""WITH {WEATHER_CTE}
SELECT obs_ts, obs_date, obs_hour, temp, precip, snow, visibility, windspeed, solarradiation, conditions_norm
FROM weather_clean"""

WEATHER_LABELS_SQL = f"""WITH {WEATHER_CTE}
SELECT obs_ts, {BINARY_SQL.format(c='conditions')} AS weather_binary, {CLASS_SQL.format(c='conditions')} AS weather_class,
       CAST(coalesce(contains(lower(trim(conditions)), 'rain') OR contains(lower(trim(conditions)), 'snow'), false) AS INTEGER)
         AS bad_flag,
       {VIS_RANK_SQL.format(v='visibility')} AS visibility_rank, {VIS_CLASS_SQL.format(v='visibility')} AS visibility_class
FROM weather_clean"""

MERGE_CTE = f"""{WEATHER_CTE},
merged AS (
  SELECT t.*, w.temp, w.precip, w.snow, w.visibility, w.conditions
  FROM (SELECT *, CAST(pickup_ts AS DATE) AS trip_date, CAST(hour(pickup_ts) AS INTEGER) AS trip_hour FROM clean_trips) t
  LEFT JOIN weather_clean w ON t.trip_date = w.obs_date AND t.trip_hour = w.obs_hour
)"""

TRIP_WEATHER_MERGE_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {MERGE_CTE}
SELECT {', '.join(MERGE_COLUMNS)} FROM merged"""

HDW_CTE = f"""{WEATHER_CTE},
dh AS (SELECT service, trip_date, hour AS trip_hour, count(*) AS trips FROM trip_metrics GROUP BY ALL),
wt AS (SELECT DISTINCT obs_date, obs_hour, temp, visibility, conditions FROM weather_clean),
hdw AS (SELECT dh.*, wt.temp, wt.visibility, wt.conditions FROM dh
        LEFT JOIN wt ON dh.trip_date = wt.obs_date AND dh.trip_hour = wt.obs_hour)"""

HOURLY_DEMAND_WEATHER_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE}
SELECT service, trip_date, trip_hour, trips, temp, visibility, conditions FROM hdw"""

WEATHER_LAG_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {WEATHER_CTE},
rain AS (SELECT date_trunc('hour', obs_ts) AS hour, avg(precip) AS precip FROM weather_clean GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-01', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
counts AS (SELECT service, date_trunc('hour', pickup_ts) AS hour, count(*) AS trips FROM clean_trips GROUP BY ALL),
hourly AS (
  SELECT s.service, h.hour, coalesce(c.trips, 0) AS trips, r.precip, b.precip AS prev_precip
  FROM (SELECT DISTINCT service FROM clean_trips) s CROSS JOIN hours h
  LEFT JOIN counts c ON c.service = s.service AND c.hour = h.hour
  LEFT JOIN rain r ON r.hour = h.hour LEFT JOIN rain b ON b.hour = h.hour - INTERVAL 1 HOUR),
lags AS (
  SELECT service, 0 AS lag_hours, trips, precip AS rain, precip IS NOT NULL AND prev_precip IS NOT NULL AS known FROM hourly
  UNION ALL SELECT service, 1, trips, prev_precip, precip IS NOT NULL AND prev_precip IS NOT NULL FROM hourly)
SELECT service, lag_hours, count(*) FILTER (known) AS hours,
       CASE WHEN min(rain) FILTER (known) < max(rain) FILTER (known) AND min(trips) FILTER (known) < max(trips) FILTER (known)
            THEN corr(trips, rain) FILTER (known) END AS correlation,
       avg(trips) FILTER (known AND rain > 0) AS avg_trips_wet, avg(trips) FILTER (known AND rain <= 0) AS avg_trips_dry
FROM lags GROUP BY ALL"""

AVG_DEMAND_BY_WEATHER_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE},
c AS (SELECT service, {CLASS_SQL.format(c='conditions')} AS weather_class, count(*) AS hours, avg(trips) AS avg_trips
      FROM hdw GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY service ORDER BY avg_trips DESC, weather_class) AS INTEGER) AS rank FROM c"""

AVG_DEMAND_BY_VISIBILITY_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE}
SELECT service, {VIS_RANK_SQL.format(v='visibility')} AS visibility_rank, {VIS_CLASS_SQL.format(v='visibility')} AS visibility_class,
       count(*) AS hours, avg(trips) AS avg_trips FROM hdw GROUP BY ALL"""

TEMPERATURE_TREND_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE}
SELECT service, count(*) AS n,
       CASE WHEN min(temp) < max(temp) THEN regr_slope(trips, temp) END AS slope,
       CASE WHEN min(temp) < max(temp) THEN regr_intercept(trips, temp) END AS intercept,
       CASE WHEN min(temp) < max(temp) THEN regr_r2(trips, temp) END AS r2
FROM hdw WHERE temp IS NOT NULL GROUP BY service"""

_PERIOD = ("CASE WHEN isodow(trip_date) <= 5 AND {h} BETWEEN 7 AND 10 THEN 'Workday Morning Rush Hour' "
           "WHEN isodow(trip_date) <= 5 AND {h} BETWEEN 16 AND 19 THEN 'Workday Evening Rush Hour' "
           "WHEN isodow(trip_date) <= 5 THEN 'Workday Other' ELSE 'Weekend' END")

PERIOD_WEATHER_PIVOT_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE},
r AS (SELECT *, {_PERIOD.format(h='trip_hour')} AS time_period, {BINARY_SQL.format(c='conditions')} AS wb FROM hdw)
SELECT service, time_period, avg(trips) FILTER (WHERE wb = 'Bad Weather') AS avg_bad,
       avg(trips) FILTER (WHERE wb = 'Normal Weather') AS avg_normal FROM r GROUP BY ALL"""

PERIOD_WEATHER_PIVOT_COMPAT_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {HDW_CTE},
r AS (SELECT *, {_PERIOD.format(h='0')} AS time_period, {BINARY_SQL.format(c='conditions')} AS wb FROM hdw)
SELECT service, time_period, avg(trips) FILTER (WHERE wb = 'Bad Weather') AS avg_bad,
       avg(trips) FILTER (WHERE wb = 'Normal Weather') AS avg_normal FROM r GROUP BY ALL"""

ZONE_WEATHER_DEMAND_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {WEATHER_CTE},
c AS (SELECT service, pu_id, trip_date, hour AS trip_hour, count(*) AS trips FROM trip_metrics
      WHERE pu_id IN (SELECT LocationID FROM taxi_zones) GROUP BY ALL),
l AS (SELECT DISTINCT obs_date, obs_hour, {BINARY_SQL.format(c='conditions')} AS wb FROM weather_clean)
SELECT service, pu_id, coalesce(l.wb, 'Normal Weather') AS weather_binary, count(*) AS hours, avg(trips) AS avg_trips
FROM c LEFT JOIN l ON c.trip_date = l.obs_date AND c.trip_hour = l.obs_hour GROUP BY ALL"""

DAILY_WEATHER_SUMMARY_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {WEATHER_CTE},
d AS (SELECT service, trip_date, count(*) AS trips FROM trip_metrics GROUP BY ALL),
w AS (SELECT obs_date, sum(precip) AS precip_sum, sum(snow) AS snow_sum, avg(temp) AS temp_mean FROM weather_clean GROUP BY 1)
SELECT d.service, d.trip_date, d.trips, w.precip_sum, w.snow_sum, w.temp_mean FROM d LEFT JOIN w ON d.trip_date = w.obs_date"""

PLAUSIBLE_WEATHER_CTE = f"""{WEATHER_CTE}, {PLAUSIBLE_CTE},
pw AS (SELECT p.*, {BINARY_SQL.format(c='w.conditions')} AS weather_binary FROM plausible p
       LEFT JOIN weather_clean w ON p.trip_date = w.obs_date AND p.hour = w.obs_hour
       WHERE p.service IN ('yellow', 'green'))"""

WEATHER_METRICS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {PLAUSIBLE_WEATHER_CTE}
SELECT service, weather_binary, count(*) AS trips, avg(duration_min) AS avg_duration_min, avg(speed_mph) AS avg_speed_mph,
       avg(total_amount) AS avg_total, avg(cost_per_mile) AS avg_cost_per_mile FROM pw GROUP BY ALL"""

AIRPORT_WEATHER_METRICS_SQL = f"""WITH {CLEAN_TRIPS_CTE}, {PLAUSIBLE_WEATHER_CTE}
SELECT service, weather_binary, count(*) AS trips, avg(duration_min) AS avg_duration_min, avg(speed_mph) AS avg_speed_mph,
       avg(total_amount) AS avg_total, avg(cost_per_mile) AS avg_cost_per_mile FROM pw
WHERE pu_id IN (SELECT LocationID FROM taxi_zones WHERE regexp_matches(zone, '(?i)(jfk|laguardia|newark)'))
GROUP BY ALL"""
