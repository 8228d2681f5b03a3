"""Spatial jobs: zone centroids and names, point-in-polygon, POI fusion and map layers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import demand, nearest, places, spatial
from fareline.operators.joins import bounded_broadcast
from fareline.plans.cleaning import CLEAN_TRIPS_CTE, cleaned
from fareline.plans.weather import airport_zone_ids
from fareline.session import new_folder, shared_folder
from fareline.sources import sinks
from fareline.sources.feeds import SERVICES, input_version, read_poi_classes, read_pois, read_requests, read_zones

FUSED_COLUMNS = ["osm_id", "LocationID", "zone", "category", "fclass", "name", "longitude", "latitude"]

# Fallback driver position (lat, lon) when a request has none.
DEFAULT_POSITION = (40.7128, -74.0060)


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.zone_centroids(read_zones(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of every zone id in feet and WGS84 degrees."""
    return centroids(spark, data_dir).select("LocationID", "x_ft", "y_ft", "lon", "lat")


def zone_trip_join(spark: SparkSession, data_dir: str, side: str | None = None) -> DataFrame:
    """Cleaned trips with the name and borough of their pickup and/or dropoff zone (inner join)."""
    trips = cleaned(spark, data_dir)
    names = bounded_broadcast(read_zones(spark, data_dir).select("LocationID", "zone", "borough").distinct())
    parts = []
    for s, col in (("pickup", "pu_id"), ("dropoff", "do_id")):
        if side in (None, s):
            parts.append(trips.join(names, trips[col] == names["LocationID"]).select(
                F.lit(s).alias("side"), "service", "trip_id", F.col("LocationID").alias("zone_id"), "zone", "borough"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def od_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between pickup and dropoff zone centroids of each cleaned trip."""
    return spatial.od_distance(cleaned(spark, data_dir), centroids(spark, data_dir)).select(
        "service", "trip_id", "pu_id", "do_id", "approx_km", "approx_km_filled")


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport pickups and their mean distance per service (every service listed)."""
    trips = cleaned(spark, data_dir).join(bounded_broadcast(airport_zone_ids(spark, data_dir)), "pu_id", "left_semi")
    agg = trips.groupBy("service").agg(F.count(F.lit(1)).alias("airport_trips"), F.avg("trip_distance").alias("avg_distance"))
    services = spark.createDataFrame([(s,) for s in SERVICES], "service string")
    return services.join(F.broadcast(agg), "service", "left").select(
        "service", F.coalesce("airport_trips", F.lit(0)).cast("bigint").alias("airport_trips"), "avg_distance")


def airport_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips that start in an airport zone, with the zone name."""
    zones = read_zones(spark, data_dir)
    names = spatial.zone_names(zones).select(F.col("LocationID").alias("pu_id"), "zone")
    ids = airport_zone_ids(spark, data_dir).join(names, "pu_id")
    return cleaned(spark, data_dir).join(bounded_broadcast(ids), "pu_id").select(
        "service", "trip_id", "pu_id", "zone", "trip_distance")


def categorised(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.categorise_pois(read_pois(spark, data_dir), read_poi_classes(spark, data_dir))


def poi_categorised(spark: SparkSession, data_dir: str) -> DataFrame:
    """POIs with their category from the class dictionary."""
    return categorised(spark, data_dir).select("osm_id", "fclass", "category", "name", "longitude", "latitude")


def pois_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.points_in_zones(read_pois(spark, data_dir), read_zones(spark, data_dir))


def poi_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone containing each POI, by strict point-in-polygon."""
    return pois_in_zones(spark, data_dir).select("osm_id", "LocationID", "x_ft", "y_ft")


def _fusion(spark: SparkSession, data_dir: str, service: str, zone_col: str) -> DataFrame:
    ids = cleaned(spark, data_dir, ).where(F.col("service") == service).select(
        F.col(zone_col).alias("LocationID")).where(F.col("LocationID").isNotNull()).distinct()
    return spatial.fuse_pois(ids, read_zones(spark, data_dir), pois_in_zones(spark, data_dir),
                             categorised(spark, data_dir)).select(*FUSED_COLUMNS)


def _fusion_store(spark: SparkSession, data_dir: str, side: str, service: str, store_path: str | None) -> DataFrame:
    path = store_path or f"{shared_folder(spark).rstrip('/')}/fused_{side}_{service}-{input_version(spark, data_dir)}"
    zone_col = "pu_id" if side == "pickup" else "do_id"
    stored = sinks.materialize(spark, path, ["category", "longitude"],
                               lambda: _fusion(spark, data_dir, service, zone_col))
    return stored.select(*FUSED_COLUMNS)


def poi_fusion_pickup(spark: SparkSession, data_dir: str, service: str = "green",
                      store_path: str | None = None) -> DataFrame:
    """Categorised POIs in zones where the service has pickups; stored and reused when valid."""
    return _fusion_store(spark, data_dir, "pickup", service, store_path)


def poi_fusion_dropoff(spark: SparkSession, data_dir: str, service: str = "green",
                       store_path: str | None = None) -> DataFrame:
    """Categorised POIs in zones where the service has dropoffs; stored and reused when valid."""
    return _fusion_store(spark, data_dir, "dropoff", service, store_path)


def _category_counts(spark: SparkSession, data_dir: str, side: str | None) -> DataFrame:
    parts = []
    for s, job in (("pickup", poi_fusion_pickup), ("dropoff", poi_fusion_dropoff)):
        if side in (None, s):
            parts.append(job(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("n")).withColumn(
                "side", F.lit(s)))
    counts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return demand.rank_within(counts, "side", [F.desc("n"), F.asc("category")])


def poi_category_counts(spark: SparkSession, data_dir: str, side: str | None = None) -> DataFrame:
    """Fused POIs per category and side, largest first."""
    return _category_counts(spark, data_dir, side).select("side", "category", "n", "rank")


def poi_category_share(spark: SparkSession, data_dir: str, side: str | None = None) -> DataFrame:
    """Percentage of fused POIs per category and side."""
    from pyspark.sql import Window

    counts = _category_counts(spark, data_dir, side)
    pct = F.round(F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("side")), 2)
    return counts.select("side", "category", "n", pct.alias("pct"))


def dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.dominant_category(pois_in_zones(spark, data_dir), categorised(spark, data_dir))


def zone_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent POI category in each zone."""
    return dominant(spark, data_dir).select("LocationID", "category", "n", "total")


def trip_poi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff POI category of each cleaned trip."""
    return spatial.attach_categories(cleaned(spark, data_dir), dominant(spark, data_dir)).select(
        "service", "trip_id", "pickup_category", "dropoff_category")


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of zone ids used by trips that the zone table knows, per service."""
    known = read_zones(spark, data_dir).select("LocationID").distinct().withColumn("_k", F.lit(1))
    trips = cleaned(spark, data_dir).select("service", "pu_id", "do_id")
    kb = bounded_broadcast(known)
    flagged = (
        trips.join(kb.select(F.col("LocationID").alias("pu_id"), F.col("_k").alias("pu_known")), "pu_id", "left")
        .join(kb.select(F.col("LocationID").alias("do_id"), F.col("_k").alias("do_known")), "do_id", "left")
    )
    out = flagged.groupBy("service").agg(
        F.count_distinct("do_id").alias("distinct_do"),
        F.count_distinct(F.when(F.col("do_known") == 1, F.col("do_id"))).alias("known_do"),
        F.avg(F.coalesce("pu_known", F.lit(0))).alias("pu_row_share"),
        F.avg(F.coalesce("do_known", F.lit(0))).alias("do_row_share"),
    )
    return out.select("service", "distinct_do", "known_do", F.try_divide(F.col("known_do"), F.col("distinct_do")).alias(
        "do_share"), "pu_row_share", "do_row_share")


def poi_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layers: distinct fused pickup POIs per category, numbered in name order."""
    from fareline.operators.ordering import positions_within

    pois = poi_fusion_pickup(spark, data_dir).dropDuplicates(["osm_id"]).select(
        "category", "osm_id", "name", "fclass", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    ranked = positions_within(pois, ["category"], [F.col("name").asc_nulls_last(), F.col("osm_id").asc()])
    return ranked.select("category", F.col("ord").cast("int").alias("ord"), "osm_id", "name", "fclass", "lat", "lon")


def nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each driver request and category with POIs, the closest POI of that category."""
    pois = categorised(spark, data_dir).select(
        "osm_id", "category", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    cats = [r["category"] for r in pois.select("category").distinct().collect()]
    requests = read_requests(spark, data_dir, "driver")
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    queries = requests.select(
        "request_id",
        F.when(missing, F.lit(DEFAULT_POSITION[0])).otherwise(F.col("latitude")).alias("q_lat"),
        F.when(missing, F.lit(DEFAULT_POSITION[1])).otherwise(F.col("longitude")).alias("q_lon"),
        F.explode(F.array(*[F.lit(c) for c in sorted(cats)])).alias("category"))
    return nearest.nearest_by_category(queries, pois).select(
        "request_id", "category", "osm_id", "lat", "lon", "distance_km")


def heat(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = cleaned(spark, data_dir).where(F.col("service").isin("yellow", "green"))
    counts = demand.count_by(trips.select("service", F.hour("pickup_ts").alias("hour"), "pu_id"), "service", "hour", "pu_id")
    cents = bounded_broadcast(centroids(spark, data_dir).select(F.col("LocationID").alias("pu_id"), "lon", "lat"))
    return counts.join(cents, "pu_id")


def zone_hour_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per service, hour and zone with the zone centroid (heat-map weights)."""
    return heat(spark, data_dir).select("service", "hour", "pu_id", "trips", "lon", "lat")


def avg_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and per-day mean pickups per zone and hour."""
    days = cleaned(spark, data_dir).where(F.col("service").isin("yellow", "green")).groupBy("service").agg(
        F.count_distinct(F.to_date("pickup_ts")).alias("days"))
    return heat(spark, data_dir).join(F.broadcast(days), "service").select(
        "service", "hour", "pu_id", F.col("trips").alias("total_trips"), (F.col("trips") / F.col("days")).alias("avg_per_day"))


def poi_class_listing(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Sorted distinct POI classes, numbered, and written one per line."""
    from fareline.operators.ordering import positions_within
    from fareline.session import new_folder

    classes = read_pois(spark, data_dir).select("fclass").where(F.col("fclass").isNotNull()).distinct()
    sinks.write_lines(classes.orderBy("fclass"), "fclass", out_path or new_folder(spark, "poi_classes"))
    return positions_within(classes, [], [F.col("fclass").asc()]).select(F.col("ord").cast("int").alias("ord"), "fclass")


POI_CATEGORISED_SQL = """SELECT p.osm_id, p.fclass, c.category, p.name, p.longitude, p.latitude
FROM pois p JOIN poi_classes c ON p.fclass = c.fclass"""

AIRPORT_SUMMARY_SQL = f"""WITH {CLEAN_TRIPS_CTE},
ap AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE regexp_matches(zone, '(?i)(jfk|laguardia|newark)')),
s AS (SELECT unnest(['yellow', 'green', 'fhv']) AS service),
a AS (SELECT service, count(*) AS airport_trips, avg(trip_distance) AS avg_distance FROM clean_trips
      WHERE pu_id IN (SELECT LocationID FROM ap) GROUP BY service)
SELECT s.service, coalesce(a.airport_trips, 0) AS airport_trips, a.avg_distance FROM s LEFT JOIN a USING (service)"""

AIRPORT_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTE},
ap AS (SELECT LocationID, arg_min(zone, objectid) AS zone FROM taxi_zones
       WHERE regexp_matches(zone, '(?i)(jfk|laguardia|newark)') GROUP BY LocationID)
SELECT c.service, c.trip_id, c.pu_id, ap.zone, c.trip_distance FROM clean_trips c JOIN ap ON c.pu_id = ap.LocationID"""

ZONE_TRIP_JOIN_SQL = f"""WITH {CLEAN_TRIPS_CTE},
z AS (SELECT DISTINCT LocationID, zone, borough FROM taxi_zones)
SELECT 'pickup' AS side, c.service, c.trip_id, z.LocationID AS zone_id, z.zone, z.borough
FROM clean_trips c JOIN z ON c.pu_id = z.LocationID
UNION ALL
SELECT 'dropoff', c.service, c.trip_id, z.LocationID, z.zone, z.borough FROM clean_trips c JOIN z ON c.do_id = z.LocationID"""

AVG_HOURLY_TRAFFIC_SQL = f"""WITH {CLEAN_TRIPS_CTE},
days AS (SELECT service, count(DISTINCT pickup_ts::DATE) AS days FROM clean_trips GROUP BY service)
SELECT service, hour(pickup_ts)::INT AS hour, pu_id, count(*) AS total_trips, count(*) / any_value(days) AS avg_per_day
FROM clean_trips JOIN days USING (service)
WHERE service IN ('yellow', 'green') AND pu_id IN (SELECT LocationID FROM taxi_zones)
GROUP BY service, hour(pickup_ts), pu_id"""

KEY_COVERAGE_SQL = f"""WITH {CLEAN_TRIPS_CTE},
z AS (SELECT DISTINCT LocationID FROM taxi_zones)
SELECT service, count(DISTINCT do_id) AS distinct_do,
       count(DISTINCT do_id) FILTER (WHERE do_id IN (SELECT LocationID FROM z)) AS known_do,
       count(DISTINCT do_id) FILTER (WHERE do_id IN (SELECT LocationID FROM z)) / count(DISTINCT do_id) AS do_share,
       avg(CASE WHEN pu_id IN (SELECT LocationID FROM z) THEN 1 ELSE 0 END) AS pu_row_share,
       avg(CASE WHEN do_id IN (SELECT LocationID FROM z) THEN 1 ELSE 0 END) AS do_row_share
FROM clean_trips GROUP BY service"""

POI_CLASS_LISTING_SQL = """SELECT CAST(row_number() OVER (ORDER BY fclass) AS INTEGER) AS ord, fclass
FROM (SELECT DISTINCT fclass FROM pois WHERE fclass IS NOT NULL)"""


def poi_places(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The place that each point of interest belongs to; the distinct places are written as a table, one row each."""
    pois = read_pois(spark, data_dir)
    found = sinks.staged(places.place_ids(pois), "poi-places")
    first = found.where("osm_id = place_id").select("place_id", "copies")
    sinks.write_parquet(pois.join(first, pois["osm_id"] == first["place_id"]).select("place_id", "copies", "fclass", "name", "longitude", "latitude"),
                        out_path or new_folder(spark, "distinct-places"))
    return found


def pickup_hotspots(spark: SparkSession, data_dir: str, zooms: tuple[int, int] = (10, 14)) -> DataFrame:
    """Pickups per service and square map tile, for each zoom level: the hotspots merge as the map zooms out.

    Trips are counted per zone first; zones without a centroid have no place on the map.
    """
    counts = demand.count_by(cleaned(spark, data_dir).select("service", "pu_id"), "service", "pu_id")
    points = counts.join(bounded_broadcast(centroids(spark, data_dir).select(F.col("LocationID").alias("pu_id"), "lon", "lat")), "pu_id")
    tiles = points.withColumn("zoom", F.explode(F.sequence(*map(F.lit, zooms)))).withColumn("_side", F.pow(F.lit(2.0), "zoom"))
    return tiles.groupBy(
        "service", "zoom", F.floor((F.col("lon") + 180) / 360 * F.col("_side")).cast("int").alias("tile_x"),
        F.floor((1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2 * F.col("_side")).cast("int").alias("tile_y"),
    ).agg(F.sum("trips").alias("trips"), (F.sum(F.col("lon") * F.col("trips")) / F.sum("trips")).alias("lon"),
          (F.sum(F.col("lat") * F.col("trips")) / F.sum("trips")).alias("lat"))
