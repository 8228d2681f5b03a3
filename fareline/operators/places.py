"""Places that a map holds more than once: rows of one class and name, a few metres apart."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.geo import EARTH_RADIUS_KM, haversine_km
from fareline.operators.components import components
from fareline.sources.sinks import staged

#: A name counts if it has a character besides white space.
NOT_BLANK = r"[^\s\x0B\x1C-\x1F\x{85}\p{Z}]"

SPOT = ["fclass", "name", "latitude", "longitude"]


def _cube(edge: float) -> list:
    """Cube of space that holds a position. Unlike degrees, cubes are equally large everywhere, with no seam at a pole or meridian."""
    lat, lon, radius = F.radians("latitude"), F.radians("longitude"), 1000 * EARTH_RADIUS_KM / edge
    return [F.floor(radius * F.cos(lat) * F.cos(lon)), F.floor(radius * F.cos(lat) * F.sin(lon)), F.floor(radius * F.sin(lat))]


def _near_spots(spots: DataFrame, metres: float) -> DataFrame:
    """a, b: ids of spots of equal class and name that are at most ``metres`` apart. Only neighbouring cubes are compared."""
    # The straight line is no longer than the way over the surface; the margin covers rounding.
    cubes = spots.select("*", F.array(*_cube(metres * 1.001)).alias("cube"))
    steps = [s for s in product((-1, 0, 1), repeat=3) if s >= (0, 0, 0)]  # one of each two opposite steps
    visits = cubes.select("*", F.explode(F.array(*(F.array(*(F.lit(k).cast("long") for k in s)) for s in steps))).alias("step")).select(
        "fclass", "name", F.zip_with("cube", "step", lambda c, k: c + k).alias("cube"), F.col("id").alias("a"), F.col("latitude").alias("a_lat"),
        F.col("longitude").alias("a_lon"), F.forall("step", lambda k: k == 0).alias("same_cube"))
    met = visits.join(cubes, ["fclass", "name", "cube"]).where(~F.col("same_cube") | (F.col("a") < F.col("id")))
    apart = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    return met.where(1000 * apart <= metres).select("a", F.col("id").alias("b"))


def place_ids(pois: DataFrame, metres: float = 10.0) -> DataFrame:
    """One row per row of ``pois``: osm_id, place_id, copies.

    Rows match if class and name are the same text, the name is not blank, and they are at most ``metres`` apart; matches
    carry on from row to row. ``place_id`` is the smallest osm_id of a place and ``copies`` its number of rows. Unnamed rows
    are places of their own. Rows at exactly one position are compared as one.
    """
    named = pois.where(F.col("name").rlike(NOT_BLANK))
    spots = staged(named.groupBy(*SPOT).agg(F.min("osm_id").alias("id")), "spots")
    roots = components(_near_spots(spots, metres))
    placed = spots.join(roots, spots["id"] == roots["node"], "left").select(*SPOT, F.coalesce("root", "id").alias("place_id"))
    rows = staged(pois.join(placed, SPOT, "left").select("osm_id", F.coalesce("place_id", "osm_id").alias("place_id")), "places")
    return rows.join(rows.groupBy("place_id").agg(F.count(F.lit(1)).alias("copies")), "place_id").select("osm_id", "place_id", "copies")
