"""Geodesy as column expressions: great-circle distance, the state-plane projection, and
polygon measures over ring arrays.

Zone polygons arrive as ``rings ARRAY<ARRAY<STRUCT<x, y>>>`` of closed rings in
EPSG:2263 feet; a point belongs to the polygon when it lies inside an odd number of rings.
Everything here is built from Spark SQL built-ins and higher-order functions, so it stays in
whole-stage code generation without Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# EPSG:2263, NAD83 / New York Long Island (US survey feet): Lambert conformal conic, two standard
# parallels, GRS80 ellipsoid. NAD83 is taken equal to WGS84.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAT_1 = 41.0 + 2.0 / 60.0          # first standard parallel 41°02'N
LAT_2 = 40.0 + 40.0 / 60.0         # second standard parallel 40°40'N
LAT_0 = 40.0 + 10.0 / 60.0         # latitude of false origin 40°10'N
LON_0 = -74.0                      # longitude of false origin 74°W
FALSE_EASTING_M = 300000.0
FALSE_NORTHING_M = 0.0
US_FOOT_M = 1200.0 / 3937.0


def _lcc_constants():
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    r0 = GRS80_A * big_f * t(p0) ** n
    return e, n, big_f, r0


_E, _N, _F, _R0 = _lcc_constants()


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def lonlat_to_ft(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project WGS84 degrees to EPSG:2263 feet (x, y)."""
    phi = F.radians(lat)
    es = F.lit(_E) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(_E / 2))
    r = F.lit(GRS80_A * _F) * F.pow(t, F.lit(_N))
    theta = F.lit(_N) * (F.radians(lon) - F.lit(math.radians(LON_0)))
    x_m = F.lit(FALSE_EASTING_M) + r * F.sin(theta)
    y_m = F.lit(FALSE_NORTHING_M + _R0) - r * F.cos(theta)
    return x_m / F.lit(US_FOOT_M), y_m / F.lit(US_FOOT_M)


def ft_to_lonlat(x_ft: Column, y_ft: Column, iterations: int = 8) -> tuple[Column, Column]:
    """Inverse of :func:`lonlat_to_ft`: EPSG:2263 feet to WGS84 (lon, lat) degrees.

    Latitude comes from the usual fixed-point iteration on the conformal latitude, run as a
    higher-order ``aggregate`` so the expression stays linear in the number of steps (8 steps
    converge far below 1e-12 degrees here).
    """
    dx = x_ft * F.lit(US_FOOT_M) - F.lit(FALSE_EASTING_M)
    dy = F.lit(_R0) - (y_ft * F.lit(US_FOOT_M) - F.lit(FALSE_NORTHING_M))
    r = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    t = F.pow(r / F.lit(GRS80_A * _F), F.lit(1.0 / _N))
    phi0 = F.lit(math.pi / 2) - 2 * F.atan(t)

    def step(phi, _):
        es = F.lit(_E) * F.sin(phi)
        return F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(_E / 2)))

    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), phi0, step)
    lon = theta / F.lit(_N) + F.lit(math.radians(LON_0))
    return F.degrees(lon), F.degrees(phi)


# --- ring arrays -------------------------------------------------------------------------------

def _crossings_sql(px: str, py: str, ring: str) -> str:
    """Number of ring edges a ray from (px, py) towards +x crosses (half-open rule on y)."""
    return (
        f"size(filter(sequence(0, size({ring}) - 2), k -> "
        f"(({ring}[k].y > {py}) != ({ring}[k + 1].y > {py})) AND "
        f"({px} < try_divide(({ring}[k + 1].x - {ring}[k].x) * ({py} - {ring}[k].y), "
        f"({ring}[k + 1].y - {ring}[k].y)) + {ring}[k].x)))"
    )


def _on_edge_sql(px: str, py: str, ring: str) -> str:
    """True when (px, py) lies on one of the ring's edges (collinear and within the segment box)."""
    return (
        f"exists(sequence(0, size({ring}) - 2), k -> "
        f"(({ring}[k + 1].x - {ring}[k].x) * ({py} - {ring}[k].y) - "
        f"({ring}[k + 1].y - {ring}[k].y) * ({px} - {ring}[k].x)) = 0 AND "
        f"{px} BETWEEN least({ring}[k].x, {ring}[k + 1].x) AND greatest({ring}[k].x, {ring}[k + 1].x) AND "
        f"{py} BETWEEN least({ring}[k].y, {ring}[k + 1].y) AND greatest({ring}[k].y, {ring}[k + 1].y))"
    )


def strictly_inside(px: str, py: str, rings: str = "rings") -> Column:
    """True when (px, py) is strictly inside an odd number of ``rings``; a point on any edge is outside."""
    return F.expr(
        f"NOT exists({rings}, rr -> {_on_edge_sql(px, py, 'rr')}) AND "
        f"aggregate({rings}, 0, (acc, rr) -> acc + {_crossings_sql(px, py, 'rr')}) % 2 = 1"
    )


def rings_centroid(rings: str = "rings") -> Column:
    """Area-weighted centroid ``struct(x, y, area)`` of the region inside an odd number of rings.

    Each ring contributes its shoelace area and centroid with sign (-1)^depth, where depth is the
    number of other rings containing its first vertex: holes subtract, islands add.
    """
    ring_terms = (
        f"transform(sequence(0, size({rings}) - 1), i -> named_struct("
        f"'sgn', CASE WHEN size(filter(sequence(0, size({rings}) - 1), j -> j != i AND "
        f"{_crossings_sql(f'{rings}[i][0].x', f'{rings}[i][0].y', f'{rings}[j]')} % 2 = 1)) % 2 = 0 "
        f"THEN 1D ELSE -1D END, "
        f"'a2', aggregate(sequence(0, size({rings}[i]) - 2), 0D, (acc, k) -> acc + "
        f"{rings}[i][k].x * {rings}[i][k + 1].y - {rings}[i][k + 1].x * {rings}[i][k].y), "
        f"'cx6', aggregate(sequence(0, size({rings}[i]) - 2), 0D, (acc, k) -> acc + "
        f"({rings}[i][k].x + {rings}[i][k + 1].x) * "
        f"({rings}[i][k].x * {rings}[i][k + 1].y - {rings}[i][k + 1].x * {rings}[i][k].y)), "
        f"'cy6', aggregate(sequence(0, size({rings}[i]) - 2), 0D, (acc, k) -> acc + "
        f"({rings}[i][k].y + {rings}[i][k + 1].y) * "
        f"({rings}[i][k].x * {rings}[i][k + 1].y - {rings}[i][k + 1].x * {rings}[i][k].y))))"
    )
    sums = (
        f"aggregate({ring_terms}, named_struct('area', 0D, 'mx', 0D, 'my', 0D), (acc, r) -> named_struct("
        f"'area', acc.area + r.sgn * abs(r.a2) / 2, "
        f"'mx', acc.mx + r.sgn * signum(r.a2) * r.cx6 / 6, "
        f"'my', acc.my + r.sgn * signum(r.a2) * r.cy6 / 6))"
    )
    return F.expr(
        f"transform(array({sums}), s -> named_struct('x', try_divide(s.mx, s.area), "
        f"'y', try_divide(s.my, s.area), 'area', s.area))[0]"
    )


def rings_bbox(rings: str = "rings") -> Column:
    """Bounding box ``struct(min_x, min_y, max_x, max_y)`` of all ring vertices."""
    return F.expr(
        f"named_struct('min_x', array_min(transform(flatten({rings}), p -> p.x)), "
        f"'min_y', array_min(transform(flatten({rings}), p -> p.y)), "
        f"'max_x', array_max(transform(flatten({rings}), p -> p.x)), "
        f"'max_y', array_max(transform(flatten({rings}), p -> p.y)))"
    )
