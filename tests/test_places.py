"""Places mapped more than once, and hotspots of pickups, against plain recomputations."""

from __future__ import annotations

import math
import random

import pytest

from fareline.operators.places import place_ids
from fareline.plans import cleaning, spatial

SCHEMA = "osm_id string, code int, fclass string, name string, longitude double, latitude double"


def metres(a: tuple, b: tuple) -> float:
    (lon1, lat1), (lon2, lat2) = ((math.radians(v) for v in p[4:6]) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def expected_places(rows: list[tuple]) -> set[tuple]:
    """Groups found by comparing all pairs."""
    place = {r[0]: r[0] for r in rows}
    changed = True
    linked = [(a, b) for a in rows for b in rows if a[0] < b[0] and a[2:4] == b[2:4] and (a[3] or "").strip() and metres(a, b) <= 10]
    while changed:
        changed = False
        for a, b in linked:
            low = min(place[a[0]], place[b[0]])
            changed |= place[a[0]] != low or place[b[0]] != low
            place[a[0]] = place[b[0]] = low
    sizes = list(place.values())
    return {(i, p, sizes.count(p)) for i, p in place.items()}


def made_up_pois() -> list[tuple]:
    """Invented places around four points, two of them a pole and the date line, in chains of steps of about 9 metres."""
    rng = random.Random(4)
    rows = []
    for start_lon, start_lat in ((-74.0, 40.7), (180.0, 10.0), (12.0, 89.99999), (0.0, 0.0)):
        lon, lat = start_lon, start_lat
        for _ in range(60):
            name = rng.choice(["Café", "Café", "Café", "café", " Café", "", " ", None])
            rows.append((str(rng.randrange(10 ** 9)), 1, rng.choice(["cafe", "cafe", "bar"]), name, lon, lat))
            lat = min(90.0, lat + rng.choice([0, 1, -1]) * 8e-5)
            lon += rng.choice([0, 1, -1]) * 8e-5 / max(math.cos(math.radians(lat)), 1e-6)
            lon = (lon + 180) % 360 - 180
    return rows


def test_places_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_pois()
    got = {(r.osm_id, r.place_id, r.copies) for r in place_ids(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert got == expected_places(rows)
    assert max(c for _, _, c in got) > 5


def test_every_place_is_written_once(spark, small_dir, tmp_path):
    found = spatial.poi_places(spark, small_dir, str(tmp_path / "places")).toPandas()
    written = spark.read.parquet(str(tmp_path / "places")).toPandas()
    pois = spatial.read_pois(spark, small_dir).collect()
    assert {tuple(r) for r in found.itertuples(index=False)} == expected_places([(r.osm_id, r.code, r.fclass, r.name, r.longitude, r.latitude) for r in pois])
    assert sorted(written["place_id"]) == sorted(set(found["place_id"]))
    assert written["copies"].sum() == len(found)


def test_hotspots_merge_as_the_map_zooms_out(spark, small_dir):
    got = spatial.pickup_hotspots(spark, small_dir).toPandas()
    places = spatial.zone_centroids(spark, small_dir).toPandas().set_index("LocationID")
    trips = cleaning.cleaned(spark, small_dir).select("service", "pu_id").toPandas()
    trips = trips[trips["pu_id"].isin(places.index)]
    for zoom, tiles in got.groupby("zoom"):
        expected: dict = {}
        for service, zone in trips.itertuples(index=False):
            lon, lat = places.loc[zone, ["lon", "lat"]]
            x = math.floor((lon + 180) / 360 * 2 ** zoom)
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2 ** zoom)
            n, a, b = expected.get((service, x, y), (0, 0.0, 0.0))
            expected[service, x, y] = n + 1, a + lon, b + lat
        assert {(r.service, r.tile_x, r.tile_y): (r.trips, pytest.approx(r.lon * r.trips), pytest.approx(r.lat * r.trips)) for r in tiles.itertuples()} == expected
    for zoom in range(10, 14):
        below = got[got["zoom"] == zoom + 1]
        merged = below.groupby(["service", below["tile_x"] // 2, below["tile_y"] // 2])["trips"].sum()
        assert merged.to_dict() == got[got["zoom"] == zoom].set_index(["service", "tile_x", "tile_y"])["trips"].to_dict()
