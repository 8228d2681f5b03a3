"""Time expressions on zone-less pickup timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0

# Time-period labels used by the demand, weather and model jobs.
MORNING_RUSH = "Workday Morning Rush Hour"
EVENING_RUSH = "Workday Evening Rush Hour"
WORKDAY_OTHER = "Workday Other"
WEEKEND = "Weekend"
TIME_PERIODS = (MORNING_RUSH, EVENING_RUSH, WORKDAY_OTHER, WEEKEND)


def ts_ntz(text: str) -> Column:
    """A zone-less timestamp literal (folded to a constant, so it pushes down to Parquet)."""
    return F.lit(text).cast("timestamp_ntz")


def duration_min(start: Column | str, end: Column | str) -> Column:
    """Signed minutes between two timestamps with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end) / F.lit(MICROS_PER_MINUTE)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00, reading a zone-less time as UTC."""
    return F.floor(F.timestamp_diff("MICROSECOND", ts_ntz("1970-01-01 00:00:00"), ts) / F.lit(1000)).cast("bigint")


def weekday(ts: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def time_period(weekday_col: Column, hour_col: Column) -> Column:
    """Rush-hour class of a weekday (Monday 0) and hour; NULL input gives 'Unknown'."""
    workday = weekday_col < 5
    return (
        F.when(weekday_col.isNull() | hour_col.isNull(), F.lit("Unknown"))
        .when(workday & hour_col.between(7, 10), F.lit(MORNING_RUSH))
        .when(workday & hour_col.between(16, 19), F.lit(EVENING_RUSH))
        .when(workday, F.lit(WORKDAY_OTHER))
        .otherwise(F.lit(WEEKEND))
    )


def representative_hour(period: Column) -> Column:
    """The hour used to score a request that only names a time period."""
    return (
        F.when(period == MORNING_RUSH, 8)
        .when(period == EVENING_RUSH, 17)
        .when(period == WORKDAY_OTHER, 12)
        .when(period == WEEKEND, 14)
        .otherwise(12)
    )
