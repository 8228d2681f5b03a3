"""Pairs of rows that follow each other within a time limit, as many as possible and as close as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources.sinks import staged


def _sign(n: Column) -> Column:
    return F.when(n % 2 == 0, 1).otherwise(-1)


def close_pairs(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Pair rows (``keys``, id, hour, at: a bigint time) of equal keys whose times differ by at most ``limit``.

    Returns ``keys``, first_id, second_id, wait. Each row is in at most one pair. There are as many pairs as possible and,
    among all such choices, the sum of the waits is the least.

    In a run of rows without a gap beyond the limit, neighbours can be paired from the start. Only a run of odd length leaves one
    row over, at an odd place; the sums of the waits before and after each place tell which one. These sums are alternating sums of
    times. They are taken within each hour and carried on from hour to hour, so that no task needs all rows of a busy key.
    """
    order = Window.partitionBy(*keys, "hour").orderBy("at", "id")
    place = F.row_number().over(order)
    rows = staged(rows.select(
        *keys, "hour", "id", "at", place.alias("place"), F.lag("at").over(order).alias("last"),
        F.lead(F.struct("at", "id")).over(order).alias("next")), "rows-by-hour")
    rows = rows.withColumn("gap", F.when(F.col("at") - F.col("last") > limit, F.col("place")))

    # One row per key and hour.
    hours = Window.partitionBy(*keys).orderBy("hour")
    before = hours.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys, "hour").agg(
            F.count(F.lit(1)).alias("size"), F.sum(_sign(F.col("place")) * F.col("at")).alias("sum"), F.max("gap").alias("last_gap"),
            F.min(F.struct("at", "id")).alias("head"), F.max("at").alias("tail"))
        .withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("opens", F.coalesce(F.col("head.at") - F.lag("tail").over(hours) > limit, F.lit(True)))
        .withColumn("sum_before", F.coalesce(F.sum(_sign(F.col("offset")) * F.col("sum")).over(before), F.lit(0)))
        .withColumn("start", F.col("offset") + F.coalesce("last_gap", F.when(F.col("opens"), 1)))
        .select(*keys, "hour", "offset", "opens", "sum_before", F.max("start").over(before).alias("open_run"),
                F.lead("head").over(hours).alias("next_head")))

    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    own_start = F.col("offset") + F.coalesce(F.max("gap").over(so_far), F.when(F.col("opens"), 1))
    total = F.col("sum_before") + _sign(F.col("offset")) * F.sum(_sign(F.col("place")) * F.col("at")).over(so_far)
    placed = staged(
        rows.join(offsets, [*keys, "hour"])
        .withColumn("run", F.coalesce(own_start, "open_run")).withColumn("total", total)
        .withColumn("n", F.col("offset") + F.col("place"))
        .select(*keys, "id", "at", "run", "n", F.coalesce("next", "next_head").alias("next"),
                (-_sign(F.col("run")) * (2 * F.col("total") - _sign(F.col("n")) * F.col("at"))).alias("cost")), "rows-in-runs")

    odd = (F.col("n") - F.col("run")) % 2 == 0
    runs = placed.groupBy(*keys, "run").agg(
        F.count(F.lit(1)).alias("length"), F.min(F.when(odd, F.struct("cost", "n"))).alias("least")).where("length > 1").select(
        *keys, "run", (F.col("run") + F.col("length") - 1).alias("end"), F.when(F.col("length") % 2 == 1, F.col("least.n")).alias("left_over"))
    leads = F.when(F.col("n") > F.col("left_over"), ~odd).otherwise(odd) & ~F.col("n").eqNullSafe(F.col("left_over"))
    return placed.join(runs, [*keys, "run"]).where(leads & (F.col("n") < F.col("end"))).select(
        *keys, F.col("id").alias("first_id"), F.col("next.id").alias("second_id"), (F.col("next.at") - F.col("at")).alias("wait"))
