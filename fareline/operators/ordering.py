"""Row positions within a group at any size, without sending a whole group to one task.

``row_number()`` over a window holds each partition of the window in one task. Here the rows are
range-partitioned and sorted on (group, order), so a large group spreads over many tasks; each task
numbers its rows as they stream by, and a small table of per-task counts gives every task its offset.
The numbered rows are checkpointed, so that the numbers stay the same when a task is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import bounded_broadcast

# monotonically_increasing_id() keeps the task in the bits above these and the row within it below.
ROW_BITS = 33


def positions_within(df: DataFrame, part: list[str], order: list[Column], name: str = "ord",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` (bigint): the 1-based position of each row within ``part`` ordered by ``order``.

    Ties are kept apart. Rows whose ``part`` is NULL form a group of their own. Without
    ``num_partitions`` the session's shuffle partitions apply and adaptive execution merges small ones.
    """
    keys = [*(F.col(c) for c in part), *order]
    dealt = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    rows = dealt.sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_row", ROW_BITS)
    runs = rows.groupBy(*(F.col(c).alias(f"_part_{c}") for c in part), task.alias("_task")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*(f"_part_{c}" for c in part)).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = runs.select("*", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")).drop("_n")
    same = task == F.col("_task")
    for c in part:
        same &= F.col(c).eqNullSafe(F.col(f"_part_{c}"))
    return rows.join(bounded_broadcast(offsets), same).select(
        *df.columns, (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias(name))
