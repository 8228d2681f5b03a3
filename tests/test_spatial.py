"""Spatial operators on small hand-made zones and points, against brute-force versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fareline.functions import geo
from fareline.operators import ordering, spatial

RINGS = "array<array<struct<x:double,y:double>>>"


def square(x0, y0, x1, y1):
    return [{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def l_shape(x0, y0):
    pts = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (0, 3), (0, 0)]
    return [{"x": float(x0 + 1000 * x), "y": float(y0 + 1000 * y)} for x, y in pts]


def test_projection_round_trip_and_known_point(spark):
    df = spark.createDataFrame([(-73.9857, 40.7484), (-74.25, 40.5), (-73.7, 40.95)], "lon double, lat double")
    x, y = geo.lonlat_to_ft(F.col("lon"), F.col("lat"))
    p = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lo, la = geo.ft_to_lonlat(F.col("x"), F.col("y"))
    rows = p.select("lon", "lat", "x", "y", lo.alias("lo"), la.alias("la")).collect()
    assert math.isclose(rows[0].x, 988212.2372, abs_tol=1e-3) and math.isclose(rows[0].y, 211939.2786, abs_tol=1e-3)
    for r in rows:
        assert abs(r.lo - r.lon) < 1e-10 and abs(r.la - r.lat) < 1e-10


def _inside_brute(px, py, rings):
    count = 0
    for ring in rings:
        inside = False
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > py) != (b["y"] > py):
                xc = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
                if px < xc:
                    inside = not inside
        count += inside
    return count % 2 == 1


def test_centroid_of_region_with_hole_and_island_matches_sampling(spark):
    # outer square with a hole, an island ring and an L-shaped extra part
    rings = [square(0, 0, 10000, 10000), square(2000, 2000, 5000, 4000), square(3000, 2500, 4000, 3500),
             l_shape(20000, 0)]
    df = spark.createDataFrame([(1, 1, rings)], f"objectid int, LocationID int, rings {RINGS}")
    c = spatial.zone_centroids(df).collect()[0]
    n, sx, sy, hits = 400, 0.0, 0.0, 0
    for i in range(n):
        for j in range(n):
            px, py = 24000 * (i + 0.5) / n, 10000 * (j + 0.5) / n
            if _inside_brute(px, py, rings):
                sx, sy, hits = sx + px, sy + py, hits + 1
    assert abs(c.x_ft - sx / hits) < 30 and abs(c.y_ft - sy / hits) < 30


def test_centroid_mean_over_rows_of_one_id(spark):
    rows = [(1, 7, [square(0, 0, 10, 10)]), (2, 7, [square(100, 0, 102, 2)])]
    df = spark.createDataFrame(rows, f"objectid int, LocationID int, rings {RINGS}")
    c = spatial.zone_centroids(df).collect()[0]
    assert math.isclose(c.x_ft, (5 + 101) / 2) and math.isclose(c.y_ft, (5 + 1) / 2)


def test_strictly_inside_holes_islands_edges(spark):
    rings = [square(0, 0, 10, 10), square(2, 2, 6, 6), square(3, 3, 4, 4)]
    pts = [(1.0, 1.0, True), (2.5, 2.5, False), (3.5, 3.5, True), (10.0, 5.0, False), (2.0, 4.0, False),
           (0.0, 0.0, False), (11.0, 5.0, False), (5.0, 10.0, False), (9.999, 9.999, True)]
    df = spark.createDataFrame([(x, y, rings) for x, y, _ in pts], f"px double, py double, rings {RINGS}")
    got = [r.inside for r in df.select(geo.strictly_inside("px", "py", "rings").alias("inside")).collect()]
    assert got == [e for _, _, e in pts]


def test_points_in_zones_counts_once_per_id_and_skips_outside(spark):
    # two rows of one id (separate parts) and one other zone; coordinates are in feet
    zones = [(1, 5, [square(0, 0, 20000, 20000)]), (2, 5, [square(30000, 0, 40000, 10000)]),
             (3, 6, [square(10000, 10000, 50000, 50000)])]
    zdf = spark.createDataFrame(zones, f"objectid int, LocationID int, rings {RINGS}")
    base_x, base_y = 990000.0, 200000.0
    shifted = [(o, i, [[{"x": p["x"] + base_x, "y": p["y"] + base_y} for p in ring] for ring in rs]) for o, i, rs in zones]
    zdf = spark.createDataFrame(shifted, f"objectid int, LocationID int, rings {RINGS}")
    feet = [("a", 5000.0, 5000.0), ("b", 35000.0, 5000.0), ("c", 15000.0, 15000.0), ("d", 60000.0, 60000.0)]
    pts = spark.createDataFrame([(k, x + base_x, y + base_y) for k, x, y in feet], "osm_id string, x double, y double")
    lon, lat = geo.ft_to_lonlat(F.col("x"), F.col("y"))
    pts = pts.select("osm_id", lon.alias("longitude"), lat.alias("latitude"))
    got = sorted((r.osm_id, r.LocationID) for r in spatial.points_in_zones(pts, zdf, cell_ft=7000).collect())
    assert got == [("a", 5), ("b", 5), ("c", 5), ("c", 6)]


@pytest.mark.parametrize("cell_ft", [300.0, 1000.0, 7000.0])
def test_covered_cells_give_the_same_zones_as_the_rings(spark, cell_ft):
    rnd = random.Random(int(cell_ft))
    star = [(4000 * (1 + 0.6 * (k % 2)) * math.cos(k * math.pi / 9), 4000 * (1 + 0.6 * (k % 2)) * math.sin(k * math.pi / 9)) for k in range(18)]
    ring = [{"x": 995000 + x, "y": 205000 + y} for x, y in [*star, star[0]]]
    zones = [(1, 5, [ring, square(994000, 204000, 996000, 206000)]), (2, 6, [square(990000, 200000, 996000, 206000)]), (3, 6, [l_shape(992000, 203000)])]
    zdf = spark.createDataFrame(zones, f"objectid int, LocationID int, rings {RINGS}")
    lon, lat = geo.ft_to_lonlat(F.col("x"), F.col("y"))
    spots = spark.createDataFrame([(f"p{i}", 985000 + rnd.random() * 20000, 195000 + rnd.random() * 20000) for i in range(2000)], "osm_id string, x double, y double")
    points = spots.select("osm_id", lon.alias("longitude"), lat.alias("latitude"))
    got = {(r.osm_id, r.LocationID) for r in spatial.points_in_zones(points, zdf, cell_ft=cell_ft).collect()}
    assert got == {(p.osm_id, z[1]) for p in spots.collect() for z in zones if _inside_brute(p.x, p.y, z[2])}
    whole = spatial.zone_cells(zdf, cell_ft).where("whole").count()
    assert (whole > 0) == (cell_ft < 7000)


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_distance_between_zones_fills_gaps_with_the_service_mean(spark):
    spots = {1: (-74.0, 40.7), 2: (-73.9, 40.8), 3: (-73.78, 40.64)}
    centroids = spark.createDataFrame([(k, *v) for k, v in spots.items()], "LocationID int, lon double, lat double")
    trips = [("green", 1, 1, 2), ("green", 2, 2, 3), ("green", 3, 1, 99), ("green", 4, None, 2), ("fhv", 5, 99, 1), ("yellow", 6, 3, 3)]
    got = {r.trip_id: r for r in spatial.od_distance(spark.createDataFrame(trips, "service string, trip_id int, pu_id int, do_id int"), centroids).collect()}
    km = {t: _hav(*spots[a][::-1], *spots[b][::-1]) if a in spots and b in spots else None for _, t, a, b in trips}
    filled = {**km, 3: (km[1] + km[2]) / 2, 4: (km[1] + km[2]) / 2, 5: 0.0}
    assert len(got) == len(trips)
    for t, r in got.items():
        assert (r.approx_km is None) == (km[t] is None) and math.isclose(r.approx_km_filled, filled[t], abs_tol=1e-9)
        assert km[t] is None or math.isclose(r.approx_km, km[t], abs_tol=1e-9)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_within_matches_sort(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, "x", "y", "Y", "é", "z" * 5]), f"id{i:04d}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, name string, oid string")
    out = ordering.positions_within(df, ["g"], [F.col("name").asc_nulls_last(), F.col("oid").asc()],
                                    num_partitions=parts).collect()
    got = {r.oid: r.ord for r in out}
    for g in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == g),
                      key=lambda r: (r[1] is None, (r[1] or "").encode("utf-8"), r[2]))
        for pos, r in enumerate(mine, start=1):
            assert got[r[2]] == pos
