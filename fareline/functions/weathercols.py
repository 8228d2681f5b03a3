"""Weather labels: three bad-weather rules and the visibility classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD = "Bad Weather"
NORMAL = "Normal Weather"

# Normalised condition texts that count as bad weather for the binary rule.
BAD_CONDITIONS = ("rain, overcast", "snow, rain, overcast", "rain, partially cloudy")

# Upper bounds (km, exclusive) and labels of the visibility classes, rank 1 to 6; NULL is rank 0 'Unknown'.
VISIBILITY_BOUNDS = (0.05, 0.2, 0.5, 1.0, 10.0)
VISIBILITY_LABELS = ("dense fog", "thick fog", "heavy fog", "fog", "mist", "good")


def norm_conditions(conditions: Column) -> Column:
    """Condition text without surrounding blanks, lower-cased; NULL stays NULL."""
    return F.lower(F.trim(conditions))


def weather_binary(conditions: Column) -> Column:
    """'Bad Weather' for the three rain/snow mixes, else (NULL too) 'Normal Weather'."""
    return F.when(norm_conditions(conditions).isin(*BAD_CONDITIONS), F.lit(BAD)).otherwise(F.lit(NORMAL))


def weather_class(conditions: Column) -> Column:
    """Six-way class of the condition text; unknown and NULL give 'Other'."""
    c = norm_conditions(conditions)
    return (
        F.when(c.isin("rain, overcast", "rain, partially cloudy"), F.lit("Rain, Overcast"))
        .when(c == "snow, rain, overcast", F.lit("Snow, Rain, Overcast"))
        .when(c == "clear", F.lit("Clear"))
        .when(c == "overcast", F.lit("Overcast"))
        .when(c == "partially cloudy", F.lit("Partially Cloudy"))
        .otherwise(F.lit("Other"))
    )


def bad_flag(conditions: Column) -> Column:
    """1 when the text mentions rain or snow (any case), else 0; NULL gives 0."""
    c = norm_conditions(conditions)
    return F.coalesce(c.contains("rain") | c.contains("snow"), F.lit(False)).cast("int")


def visibility_rank(visibility: Column) -> Column:
    """1 (densest fog) to 6 (good); 0 when visibility is unknown."""
    expr = F.when(visibility.isNull(), F.lit(0))
    for rank, bound in enumerate(VISIBILITY_BOUNDS, start=1):
        expr = expr.when(visibility < bound, F.lit(rank))
    return expr.otherwise(F.lit(len(VISIBILITY_BOUNDS) + 1))


def visibility_class(visibility: Column) -> Column:
    """Label of :func:`visibility_rank`."""
    labels = F.array(*[F.lit(x) for x in ("Unknown",) + VISIBILITY_LABELS])
    return F.element_at(labels, visibility_rank(visibility) + 1)
