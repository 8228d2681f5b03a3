"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Dimension tables (zones, weather hours, class dictionaries, per-service bounds) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged (shuffle join).

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the side is large. A side that takes work to
    compute should be a checkpoint or a stored table, or that work is done twice.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("join side has more than %d rows; joining with a shuffle instead of a broadcast", max_rows)
    return df
