"""Pairs of close rows against the best choice among all, on made-up times, and on the trips of a folder."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

from fareline.operators.pairing import close_pairs
from fareline.plans.demand import shared_rides

LIMIT = 5


def best_choice(times: list[int]) -> tuple[int, int]:
    """Most pairs and, with these, the least sum of waits, by trying every partner of every row."""

    @cache
    def best(left: tuple[int, ...]) -> tuple[int, int]:
        if len(left) < 2:
            return 0, 0
        first, rest = left[0], left[1:]
        found = [best(rest)]
        for k, other in enumerate(rest):
            if other - first <= LIMIT:
                pairs, wait = best(rest[:k] + rest[k + 1:])
                found.append((pairs - 1, wait + other - first))
        return min(found)

    pairs, wait = best(tuple(sorted(times)))
    return -pairs, wait


def test_pairs_are_as_many_and_as_close_as_possible(spark):
    rng = random.Random(2)
    rows = []
    for key in range(120):
        span = rng.choice([8, 25, 60])
        rows += [(key, rng.randrange(span)) for _ in range(rng.randint(1, 11))]
    # An hour of 10 units: runs cross several hours, and some hours are empty.
    table = [(key, n, at // 10, at) for n, (key, at) in enumerate(rows)]
    times, of_key = {n: at for _, n, _, at in table}, defaultdict(list)
    for key, n, _, at in table:
        of_key[key].append(at)
    schema = "key int, id long, hour long, at long"
    got, used = defaultdict(lambda: (0, 0)), []
    for r in close_pairs(spark.createDataFrame(table, schema).repartition(5), ["key"], LIMIT).collect():
        assert r.wait == times[r.second_id] - times[r.first_id] and 0 <= r.wait <= LIMIT
        assert (times[r.first_id], r.first_id) < (times[r.second_id], r.second_id)
        got[r.key] = (got[r.key][0] + 1, got[r.key][1] + r.wait)
        used += [r.first_id, r.second_id]
    assert len(used) == len(set(used))
    assert {key: got[key] for key in of_key} == {key: best_choice(of_key[key]) for key in of_key}
    assert close_pairs(spark.createDataFrame([], schema), ["key"], LIMIT).count() == 0


def test_shared_rides_use_each_trip_once(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rides = shared_rides(spark, folder).toPandas()
        assert rides["wait_s"].between(0, 300).all()
        for _, part in rides.groupby("service"):
            trips = [*part["first_trip_id"], *part["second_trip_id"]]
            assert len(trips) == len(set(trips))
    assert shared_rides(spark, sf_dir).columns == ["service", "pu_id", "do_id", "first_trip_id", "second_trip_id", "wait_s"]
