"""Efficiency and cost ratios; a zero divisor gives NULL instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charge columns that make up the driver's trip total.
TOTAL_PARTS = ("fare_amount", "extra", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")


def speed_mph(distance: Column, minutes: Column) -> Column:
    """Miles per hour; NULL when the duration is zero or an input is NULL."""
    return F.try_divide(distance, minutes / F.lit(60.0))


def cost_per_mile(total: Column, distance: Column) -> Column:
    """Total charge per mile; NULL when the distance is zero or NULL."""
    return F.try_divide(total, distance)


def trip_total() -> Column:
    """Sum of the charge parts; NULL when any part is NULL."""
    expr = F.col(TOTAL_PARTS[0])
    for part in TOTAL_PARTS[1:]:
        expr = expr + F.col(part)
    return expr


def pct_text(pct: Column) -> Column:
    """A percentage rounded half up to two decimals, as text like '12.50%'."""
    return F.concat(F.format_number(F.round(pct, 2), 2), F.lit("%"))
