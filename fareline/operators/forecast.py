"""Expected hourly pickups per zone, from counts of the weeks before.

All zones of a service share how demand runs over the week. How far a zone follows its own hours instead depends on how much
it differs from the shared pattern beyond chance, so busy zones keep their character and quiet ones lean on all others.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import timecols
from fareline.operators.joins import bounded_broadcast
from fareline.sources.sinks import staged


def _day_kind(weekday):
    return F.when(weekday >= 5, "weekend").otherwise("workday")


def hourly_rates(trips: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """service, pu_id, weekday, hour, rate: expected pickups in such an hour, from trips between two days (both included).

    A zone's hour has a Poisson count whose rate is the zone's mean times the shared pattern times a factor of its own. The
    factors follow a gamma distribution of mean 1; its spread is what the counts of a service vary beyond chance.
    """
    first, length = dt.date.fromisoformat(first_day), (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    days = Counter((first + dt.timedelta(days=k)).weekday() for k in range(length))
    week = F.explode(F.array(*(F.struct(F.lit(d).alias("weekday"), F.lit(days[d]).alias("days")) for d in range(7)))).alias("day")

    counts = staged(trips.where("pu_id IS NOT NULL").groupBy(
        "service", "pu_id", timecols.weekday(F.col("pickup_ts")).alias("weekday"), F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")), "week-counts")
    zones = counts.groupBy("service", "pu_id").agg((F.sum("n") / (24 * length)).alias("zone_mean"))
    services = zones.groupBy("service").agg(F.sum("zone_mean").alias("service_mean"))
    grid = services.select("*", week).select("service", "service_mean", "day.*", F.explode(F.expr("sequence(0, 23)")).alias("hour"))
    grid = grid.withColumn("kind", _day_kind(F.col("weekday")))
    summed = counts.groupBy("service", "weekday", "hour").agg(F.sum("n").alias("n"))
    # The shared pattern, 1 on average. Its hours lean a little on the same hour of like days.
    pattern = grid.join(summed, ["service", "weekday", "hour"], "left").fillna({"n": 0})
    like = pattern.groupBy("service", "kind", "hour").agg((F.sum("n") / F.sum("days")).alias("kind_n"), F.max("service_mean").alias("mean"), F.sum("days").alias("kind_days"))
    pattern = pattern.join(like, ["service", "kind", "hour"]).select(
        "service", "kind", "weekday", "hour", ((F.col("n") + F.col("kind_n")) / (F.col("days") + 1) / F.col("mean")).alias("of_week"),
        (F.col("kind_n") / F.col("mean")).alias("of_kind"), "kind_days")
    pattern = bounded_broadcast(staged(pattern, "week-pattern"))

    own = counts.groupBy("service", "pu_id", _day_kind(F.col("weekday")).alias("kind"), "hour").agg(F.sum("n").alias("n"))
    hours = pattern.select("service", "kind", "hour", "of_kind", "kind_days").distinct()
    expected = zones.join(hours, "service").join(own, ["service", "pu_id", "kind", "hour"], "left").select(
        "service", "pu_id", "kind", "hour", "zone_mean", F.coalesce("n", F.lit(0)).alias("n"),
        (F.col("zone_mean") * F.col("of_kind") * F.col("kind_days")).alias("expected"))
    expected = staged(expected, "zone-hours")
    beyond_chance = F.sum(F.pow(F.col("n") - F.col("expected"), 2) - F.col("expected")) / F.sum(F.pow("expected", F.lit(2)))
    spread = expected.groupBy("service").agg(F.greatest(beyond_chance, F.lit(1e-6)).alias("spread"))
    factor = (F.col("n") + 1 / F.col("spread")) / (F.col("expected") + 1 / F.col("spread"))
    return expected.join(F.broadcast(spread), "service").select("service", "pu_id", "kind", "hour", "zone_mean", factor.alias("factor")).join(
        pattern, ["service", "kind", "hour"]).select("service", "pu_id", "weekday", "hour", (F.col("zone_mean") * F.col("of_week") * F.col("factor")).alias("rate"))
