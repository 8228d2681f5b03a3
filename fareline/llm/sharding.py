"""Shards of near equal bytes by histogram sort.

Rows are ordered by a hash of their group (equal texts, say), then by a hash of their id, so a group lies together.
To cut that order into shards, the exact bytes below a set of probes are counted over all partitions; around each
wanted boundary the probes are then set closer, until one lies within the tolerance. Only then are rows exchanged, once.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import stored
from fareline.operators.ordering import positions_within

#: Bits of one hash. A key is two of them: the group's, then the row's.
KEY_BITS = 60
#: One round of counting splits the range around a boundary by so many bits: 1,024 probes.
STEP_BITS = 10

Key = tuple[int, int]


def _leading(bits: int) -> tuple[Column, Column]:
    """The first ``bits`` bits of the key, as the two numbers that they are of its parts."""
    return (F.shiftright("_group_key", max(0, KEY_BITS - bits)),
            F.shiftright("_row_key", min(KEY_BITS, 2 * KEY_BITS - bits)))


def _key(prefix: Key, bits: int) -> Key:
    """The smallest key with these leading bits."""
    return prefix[0] << max(0, KEY_BITS - bits), prefix[1] << min(KEY_BITS, 2 * KEY_BITS - bits)


def _parent(prefix: Key, bits: int) -> Key:
    return (prefix[0] >> STEP_BITS, 0) if bits <= KEY_BITS else (prefix[0], prefix[1] >> STEP_BITS)


def _next(prefix: Key, bits: int) -> Key:
    return (prefix[0] + 1, 0) if bits <= KEY_BITS else (prefix[0], prefix[1] + 1)


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[Key]:
    """The ``shards - 1`` keys at which the next shard begins, in order.

    The bytes below each differ from the even share by at most ``tolerance`` of a shard, or by one row where a single
    row is larger. Only counts between probes reach the driver: at most 1,024 for each boundary still searched.
    """
    total = keys.agg(F.sum("_size")).first()[0] or 0
    slack = total / shards * tolerance
    wanted = {k: total * k / shards for k in range(1, shards)}
    search: dict[int, tuple[Key, int]] = {k: ((0, 0), 0) for k in wanted}
    found: dict[int, Key] = {}
    for bits in range(STEP_BITS, 2 * KEY_BITS + 1, STEP_BITS):
        group, row = _leading(bits - STEP_BITS)
        inside = reduce(or_, ((group == g) & (row == r) for g, r in {p for p, _ in search.values()}))
        group, row = _leading(bits)
        counted: dict[Key, list[tuple[Key, int]]] = {}
        for r in keys.where(inside).groupBy(group.alias("g"), row.alias("r")).agg(F.sum("_size").alias("n")).sort("g", "r").collect():
            counted.setdefault(_parent((r.g, r.r), bits), []).append(((r.g, r.r), r.n))
        for k, (prefix, below) in list(search.items()):
            for probe, size in counted[prefix]:
                if below + size >= wanted[k]:
                    break
                below += size
            start, end = wanted[k] - below, below + size - wanted[k]
            if min(start, end) <= slack or bits == 2 * KEY_BITS:
                found[k] = _key(probe if start <= end else _next(probe, bits), bits)
                del search[k]
            else:
                search[k] = probe, below
        if not search:
            break
    return sorted(found.values())


def shard_by_bytes(rows: DataFrame, size: Column, group: Column, row_id: Column, shards: int,
                   tolerance: float = 0.01) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard, without gaps from 0.

    Shards differ in the sum of ``size`` by about ``tolerance``. Rows of one ``group`` share a shard, except for the few
    groups at a boundary that are too large for the tolerance; those continue in the next shard. NULL counts as a
    value of ``group`` and ``row_id``, repeated rows each get a slot, and a table without rows stays empty.
    """
    keyed = stored(rows.select(
        "*", size.alias("_size"), F.shiftrightunsigned(F.xxhash64(group), 64 - KEY_BITS).alias("_group_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit("row"), row_id), 64 - KEY_BITS).alias("_row_key")), "shard-keys")
    cuts = splitters(keyed, shards, tolerance) if keyed.head(1) else []
    beyond = [((F.col("_group_key") > g) | ((F.col("_group_key") == g) & (F.col("_row_key") >= r))).cast("int") for g, r in cuts]
    placed = positions_within(keyed.withColumn("shard", reduce(add, beyond, F.lit(0))), ["shard"],
                              [F.col("_group_key"), F.col("_row_key")], name="slot")
    return placed.select(*rows.columns, "shard", (F.col("slot") - 1).alias("slot"))
