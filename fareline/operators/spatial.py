"""Zones and points of interest: centroids, point-in-polygon, fusion with trip zones.

Zones are a fixed, small table (a few hundred polygons), so every join against zones broadcasts
the zone side after a size check; trips and POIs never shuffle for it. Point-in-polygon covers each
zone with grid cells: a point in a cell that lies wholly inside the zone is settled by the cell, and
only points in cells on the zone's edge need an exact even-odd ray cast over the rings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import geo
from fareline.operators.joins import bounded_broadcast

DEFAULT_CELL_FT = 5000.0


def zone_centroids(zones: DataFrame) -> DataFrame:
    """Centroid per LocationID in feet and WGS84 degrees (mean of the row centroids of an id)."""
    rows = zones.select("LocationID", geo.rings_centroid("rings").alias("c"))
    per_id = rows.groupBy("LocationID").agg(F.avg("c.x").alias("x_ft"), F.avg("c.y").alias("y_ft"))
    lon, lat = geo.ft_to_lonlat(F.col("x_ft"), F.col("y_ft"))
    return per_id.select("LocationID", "x_ft", "y_ft", lon.alias("lon"), lat.alias("lat"))


def zone_names(zones: DataFrame) -> DataFrame:
    """One name per LocationID: the zone and borough of its row with the smallest objectid."""
    return zones.groupBy("LocationID").agg(
        F.min_by(F.struct("zone", "borough"), "objectid").alias("n")).select("LocationID", "n.zone", "n.borough")


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Each distinct zone row once: shape (a number of its own), LocationID, rings."""
    return zones.select(F.xxhash64("LocationID", "rings").alias("shape"), "LocationID", "rings").dropDuplicates(["shape"])


def zone_cells(zones: DataFrame, cell_ft: float = DEFAULT_CELL_FT) -> DataFrame:
    """The grid cells that each zone row covers: shape, LocationID, cx, cy, and whether the cell lies wholly inside.

    ``shape`` tells rows apart by their id and rings; see :func:`zone_shapes`.
    A cell that a ring edge may touch, by the edge's box and by the side of its line on which the cell's corners lie, isn't wholly
    inside. All points of any other cell share the answer of its centre, and cells outside the zone are left out.
    """
    def spread(df: DataFrame, box: str) -> DataFrame:
        for cell, low, high in (("cx", "min_x", "max_x"), ("cy", "min_y", "max_y")):
            df = df.withColumn(cell, F.explode(F.sequence(F.floor(F.col(f"{box}.{low}") / cell_ft), F.floor(F.col(f"{box}.{high}") / cell_ft))))
        return df

    row = ["shape", "LocationID"]
    zones = zone_shapes(zones)
    edges = zones.select(*row, F.explode("rings").alias("r")).select(*row, F.explode(F.expr(
        "transform(sequence(0, size(r) - 2), k -> named_struct('x', r[k].x, 'y', r[k].y, 'dx', r[k + 1].x - r[k].x, 'dy', r[k + 1].y - r[k].y, "
        "'min_x', least(r[k].x, r[k + 1].x), 'max_x', greatest(r[k].x, r[k + 1].x), "
        "'min_y', least(r[k].y, r[k + 1].y), 'max_y', greatest(r[k].y, r[k + 1].y)))")).alias("e"))
    corners = [F.col("e.dx") * ((F.col("cy") + j) * cell_ft - F.col("e.y")) - F.col("e.dy") * ((F.col("cx") + i) * cell_ft - F.col("e.x"))
               for i in (0, 1) for j in (0, 1)]
    # Rounding must not hide a touch, so a corner counts as apart from the line by a hundredth of a foot or more.
    apart = F.lit(0.01) * (F.abs("e.dx") + F.abs("e.dy"))
    touched = spread(edges, "e").where((F.least(*corners) <= apart) & (F.greatest(*corners) >= -apart)).select(
        "shape", "cx", "cy", F.lit(True).alias("edge")).distinct()
    around = spread(zones.select(*row, geo.rings_bbox("rings").alias("b")), "b").drop("b")
    marked = around.join(touched, ["shape", "cx", "cy"], "left").join(zones.select("shape", "rings"), "shape").withColumns(
        {"_x": (F.col("cx") + 0.5) * cell_ft, "_y": (F.col("cy") + 0.5) * cell_ft})
    whole = F.col("edge").isNull()
    return marked.where(F.when(whole, geo.strictly_inside("_x", "_y", "rings")).otherwise(True)).select(*row, "cx", "cy", whole.alias("whole"))


def project_points(points: DataFrame, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Add x_ft, y_ft: the point in EPSG:2263 feet."""
    x, y = geo.lonlat_to_ft(F.col(lon), F.col(lat))
    return points.withColumn("x_ft", x).withColumn("y_ft", y)


def points_in_zones(points: DataFrame, zones: DataFrame, id_col: str = "osm_id",
                    cell_ft: float = DEFAULT_CELL_FT) -> DataFrame:
    """(id, LocationID, x_ft, y_ft) for each point strictly inside a zone; a point counts once per id."""
    pts = project_points(points.select(id_col, "longitude", "latitude")).withColumn(
        "cx", F.floor(F.col("x_ft") / cell_ft)).withColumn("cy", F.floor(F.col("y_ft") / cell_ft))
    cells = bounded_broadcast(zone_cells(zones, cell_ft).checkpoint())
    # The rings are there once per zone row, and only points near an edge look at them.
    rings = bounded_broadcast(zone_shapes(zones).select(F.col("shape").alias("edge_of"), "rings"))
    near = pts.join(cells, ["cx", "cy"]).withColumn("edge_of", F.when(~F.col("whole"), F.col("shape")))
    hits = near.join(rings, "edge_of", "left").where(F.when(F.col("whole"), True).otherwise(geo.strictly_inside("x_ft", "y_ft", "rings")))
    return hits.select(id_col, "LocationID", "x_ft", "y_ft").dropDuplicates([id_col, "LocationID"])


def categorise_pois(pois: DataFrame, classes: DataFrame) -> DataFrame:
    """POIs whose class is in the class dictionary, with its category (exact text match)."""
    return pois.join(bounded_broadcast(classes.select("fclass", "category")), "fclass").select(
        "osm_id", "fclass", "category", "name", "longitude", "latitude")


def fuse_pois(trip_zone_ids: DataFrame, zones: DataFrame, pois_in_zones: DataFrame,
              categorised: DataFrame) -> DataFrame:
    """Categorised POIs inside the zones that occur in ``trip_zone_ids`` (column LocationID)."""
    known = trip_zone_ids.join(zones.select("LocationID").distinct(), "LocationID", "left_semi")
    inside = pois_in_zones.join(bounded_broadcast(known.checkpoint()), "LocationID", "left_semi")
    named = inside.join(bounded_broadcast(zone_names(zones).select("LocationID", "zone")), "LocationID")
    return named.join(categorised, "osm_id").select(
        "osm_id", "LocationID", "zone", "category", "fclass", "name", "longitude", "latitude")


def dominant_category(pois_in_zones: DataFrame, categorised: DataFrame) -> DataFrame:
    """Per zone: the most frequent POI category (ties to the smallest name), its count and the total."""
    counts = pois_in_zones.join(categorised.select("osm_id", "category"), "osm_id").groupBy(
        "LocationID", "category").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("LocationID").agg(
        F.min_by(F.struct("category", "n"), F.struct(-F.col("n"), F.col("category"))).alias("top"),
        F.sum("n").alias("total"),
    ).select("LocationID", "top.category", "top.n", "total")


def attach_categories(trips: DataFrame, dominant: DataFrame) -> DataFrame:
    """pickup_category and dropoff_category of each trip by zone; unknown gives 'Unknown'."""
    dom = bounded_broadcast(dominant.select("LocationID", "category").checkpoint())
    pu = dom.select(F.col("LocationID").alias("pu_id"), F.col("category").alias("pickup_category"))
    do = dom.select(F.col("LocationID").alias("do_id"), F.col("category").alias("dropoff_category"))
    return (
        trips.join(pu, "pu_id", "left").join(do, "do_id", "left")
        .withColumn("pickup_category", F.coalesce("pickup_category", F.lit("Unknown")))
        .withColumn("dropoff_category", F.coalesce("dropoff_category", F.lit("Unknown")))
    )


def attach_centroids(trips: DataFrame, centroids: DataFrame, how: str = "left") -> DataFrame:
    """pickup_lon/lat and dropoff_lon/lat of each trip from its zone centroids."""
    c = bounded_broadcast(centroids.select("LocationID", "lon", "lat"))
    pu = c.select(F.col("LocationID").alias("pu_id"), F.col("lon").alias("pickup_lon"), F.col("lat").alias("pickup_lat"))
    do = c.select(F.col("LocationID").alias("do_id"), F.col("lon").alias("dropoff_lon"), F.col("lat").alias("dropoff_lat"))
    return trips.join(pu, "pu_id", how).join(do, "do_id", how)


def od_distance(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """approx_km between zone centroids; approx_km_filled replaces NULL by the service mean (or 0)."""
    with_c = attach_centroids(trips, centroids)
    km = geo.haversine_km(F.col("pickup_lat"), F.col("pickup_lon"), F.col("dropoff_lat"), F.col("dropoff_lon"))
    rows = with_c.withColumn("approx_km", km)
    means = rows.groupBy("service").agg(F.avg("approx_km").alias("_mean_km"))
    return rows.join(F.broadcast(means), "service", "left").withColumn(
        "approx_km_filled", F.coalesce("approx_km", "_mean_km", F.lit(0.0))).drop("_mean_km")
