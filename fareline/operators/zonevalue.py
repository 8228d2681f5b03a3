"""What a zone is worth to a driver: the income of a trip that starts there and, discounted by its duration, of all that follow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def solve_values(start: np.ndarray, end: np.ndarray, income: np.ndarray, carried: np.ndarray, precision: float = 1e-12) -> np.ndarray:
    """The values v with v[i] = income[i] + sum of carried * v[end] over the pairs that start at i.

    ``carried`` sums to c < 1 at most for each start, so a step brings any guess closer to the solution by that factor, and what
    is left to go is at most c / (1 - c) times the last change. Steps are taken until that is below ``precision`` of the values.
    """
    shrink = np.bincount(start, carried, len(income)).max(initial=0.0)
    if shrink >= 1:
        raise ValueError("values that do not lose worth over time have no finite sum")
    values = income
    while True:
        after = income + np.bincount(start, carried * values[end], len(income))
        left = shrink / (1 - shrink) * np.abs(after - values).max(initial=0.0)
        values = after
        if left <= precision * np.abs(values).max(initial=0.0):
            return values


def zone_values(trips: DataFrame, half_life: float = 60.0) -> DataFrame:
    """service, pu_id, trips, avg_total, zone_value, from trips with total_amount and a positive duration_min.

    Income loses half its worth every ``half_life`` minutes. Zones where no trip starts are worth nothing. Trips are summed
    once to pairs of zones; a task solves the pairs of one service, which are few however many trips there are.
    """
    worth = F.pow(F.lit(0.5), F.col("duration_min") / half_life)
    pairs = trips.where("pu_id IS NOT NULL").groupBy("service", "pu_id", "do_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("income"), F.sum(worth).alias("carried"))

    def solve(group: pa.Table) -> pa.Table:
        zones, start = np.unique(group["pu_id"].to_numpy(), return_inverse=True)
        ends = group["do_id"].fill_null(zones.min() - 1).to_numpy()
        count = np.bincount(start, group["trips"].to_numpy())
        income = np.bincount(start, group["income"].to_numpy()) / count
        known = np.isin(ends, zones)
        share = group["carried"].to_numpy() / count[start]
        values = solve_values(start[known], np.searchsorted(zones, ends[known]), income, share[known])
        return pa.table({"service": pa.array([group["service"][0].as_py()] * len(zones)), "pu_id": pa.array(zones, pa.int32()),
                         "trips": pa.array(count.astype(np.int64)), "avg_total": income, "zone_value": values})

    return pairs.groupBy("service").applyInArrow(solve, "service string, pu_id int, trips bigint, avg_total double, zone_value double")
