"""Best-fit decreasing packing of token pieces into sequences of fixed capacity."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pieces packed together. Each such group leaves about one sequence partly filled, of some thousand.
GROUP_PIECES = 8192


class OpenBins:
    """Open bins by remaining capacity: a segment tree whose leaf ``c`` counts the bins with ``c`` left.

    An inner node holds the sum of its two children, so the tightest bin that still takes a piece is found by one climb
    and one descent, whatever the number of bins.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, left: int, n: int) -> None:
        node = self.size + left
        while node:
            self.count[node] += n
            node >>= 1

    def push(self, left: int, bin_id: int) -> None:
        self.bins[left].append(bin_id)
        self._add(left, 1)

    def pop(self, need: int) -> tuple[int, int] | None:
        """Take out the bin with the least remaining capacity of at least ``need``: (remaining, bin), or None."""
        node = self.size + need
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        left = node - self.size
        self._add(left, -1)
        return left, self.bins[left].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece. ``lengths`` must not increase and not exceed ``capacity``."""
    free, bins, offsets, opened = OpenBins(capacity), [], [], 0
    for length in lengths:
        left, bin_id = free.pop(length) or (capacity, opened)
        opened += bin_id == opened
        bins.append(bin_id)
        offsets.append(capacity - left)
        if left > length:
            free.push(left - length, bin_id)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "piece"), length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence, gapless from 0.

    Pieces are dealt by a hash of ``key`` into groups of about ``GROUP_PIECES``, each packed by best-fit decreasing in one
    task. All columns travel along. A piece longer than ``capacity`` raises an error, one of length 0 takes no room, and
    repeated rows are pieces of their own. ``pieces`` is counted first, so it should be a stored table.
    """
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack_group(group: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(length_col, "descending"), *((k, "ascending") for k in key)])
        lengths = table[length_col].to_pylist()
        if lengths[0] > capacity:
            raise ValueError(f"a piece of {lengths[0]} tokens exceeds the sequence length {capacity}")
        bins, offsets = best_fit_decreasing(lengths, capacity)
        first = group[0].as_py() << 32
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array([first + b for b in bins], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups))).groupBy("_group").applyInArrow(pack_group, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, n_tokens, ids (the pieces' ids in the order of their offsets)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
