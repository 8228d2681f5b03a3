"""Near-duplicates by SimHash fingerprints within a few bits of one another.

Distinct fingerprints are dealt to shards and searched there with vantage-point trees. In 64 dimensions nearly all
distances to a vantage point are close to 32, so a tree over everything would send most fingerprints down both sides.
The shards therefore come first: fingerprints that differ in ``r`` bits agree on some ``blocks - r`` of ``blocks`` bit
blocks, so every linked pair meets in a shard whose members agree on these.

Many variants of one text crowd the same shards. The upper levels of such a shard's tree are built on Spark: it is split by
distance to a vantage point, with the members near the boundary on both sides, until each part fits a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents, stored
from fareline.llm.components import components

#: Members above which a node of a tree is split.
LEAF = 512
#: Mean members of a shard above which finer blocks are used.
SHARD_MEMBERS = 2048
#: Members that a task searches together. Shards of more are split first.
SEARCHED = 16_384
#: Vantage points tried for each split of a shard.
VANTAGES = 4
#: Rows that one group of shards brings to a task.
GROUP_ROWS = 50_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 hashes of all ``shingle``-word runs, repeats included; 0 without words.

    A-Z are lower-cased first. A text of fewer words is one run.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, runs)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 200):  # counts of up to 200 fit the bytes in which they are summed
        bits = np.unpackbits(hashes[start:start + 200].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a bigint) of every document; a NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            prints = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def _leaf_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of a leaf: each member to the smallest member of its component there."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= radius
    if np.count_nonzero(near) == len(prints):
        return []
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label, len(prints)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    return [(int(prints[i]), int(prints[low])) for i, low in enumerate(label) if low != i]


def _grow_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of members that no vantage point separates: grow each component from one member."""
    links, rest = [], prints
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            member = todo.pop()
            near = np.bitwise_count(rest ^ member) <= radius
            todo += list(rest[near])
            links += [(int(x), int(member)) for x in rest[near]]
            rest = rest[~near]
    return links


def tree_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all pairs within ``radius`` bits do (distinct unsigned 64-bit values).

    A node splits its members at the median distance to a vantage point. By the triangle inequality a pair within
    ``radius`` differs by at most that in this distance, so a band of that width around the median goes to both sides and
    every pair meets in one. A node whose members all lie within half the radius of the vantage point needs no search.
    """
    if len(prints) <= LEAF:
        return _leaf_links(prints, radius)
    for vantage in prints[:: max(1, len(prints) // 8)]:
        far = np.bitwise_count(prints ^ vantage).astype(int)
        if far.max() <= radius // 2:
            return [(int(x), int(vantage)) for x in prints[far > 0]]
        middle = int(np.median(far))
        inner, outer = far <= middle + radius // 2, far > middle + radius // 2 - radius
        if max(np.count_nonzero(inner), np.count_nonzero(outer)) <= 0.8 * len(prints):
            return tree_links(prints[inner], radius) + tree_links(prints[outer], radius)
    return _grow_links(prints, radius)


def _masks(count: int, radius: int) -> list[int]:
    """Bit masks of the block choices on which fingerprints within ``radius`` may agree, fine enough for ``count``."""
    blocks = radius + 1
    while blocks < radius + 4 and count / 2 ** (64 * (blocks - radius) / blocks) > SHARD_MEMBERS:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, blocks - radius)]


def _split(crowded: DataFrame, radius: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """One level of the trees of crowded shards (shard, fingerprint): the parts made, and those that need no further split.

    A part lies within a distance of the vantage point or beyond it less ``radius``, so by the triangle inequality each pair
    within ``radius`` stays together in one of them. A shard that no vantage point separates is dealt to blocks of half the
    limit, of which every two meet.
    """
    points = crowded.groupBy("shard").agg(F.count(F.lit(1)).alias("size"), F.array_distinct(F.array(*(
        F.min_by("fingerprint", F.xxhash64("fingerprint", F.lit(k))) for k in range(VANTAGES)))).alias("points"))
    far = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
    rings = crowded.join(points.select("shard", "size", F.explode("points").alias("vantage")), "shard").groupBy(
        "shard", "size", "vantage", far.alias("far")).count()
    # A window holds one count for each of the 65 distances.
    nearer = Window.partitionBy("shard", "vantage").orderBy("far")
    inner = F.sum("count").over(nearer.rangeBetween(Window.unboundedPreceding, 0))
    outer = F.col("size") - F.coalesce(F.sum("count").over(nearer.rangeBetween(Window.unboundedPreceding, -radius)), F.lit(0))
    cuts = rings.withColumn("larger", F.greatest(inner, outer)).groupBy("shard", "size").agg(
        F.min(F.struct("larger", "vantage", "far")).alias("cut")).select("shard", "size", "cut.larger", "cut.vantage", F.col("cut.far").alias("edge"))
    placed = crowded.join(stored(cuts, "vantage-points"), "shard")
    separable = F.col("larger") <= 0.8 * F.col("size")
    sides = F.array_compact(F.array(F.when(far <= F.col("edge"), F.lit(0)), F.when(far > F.col("edge") - radius, F.lit(1))))
    parts = placed.where(separable).select("shard", "fingerprint", F.explode(sides).alias("side")).select(
        F.xxhash64("shard", "side").alias("shard"), "fingerprint")
    blocks = F.ceil(2 * F.col("size") / limit)
    dealt = placed.where(~separable).withColumn("block", F.pmod(F.xxhash64("fingerprint"), blocks)).select(
        "shard", "fingerprint", "block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).where("block <> other")
    return parts, dealt.select(F.xxhash64("shard", F.least("block", "other"), F.greatest("block", "other")).alias("shard"), "fingerprint")


def shards(prints: DataFrame, radius: int, limit: int = SEARCHED) -> DataFrame:
    """Shards of distinct fingerprints: shard, fingerprint. All pairs within ``radius`` bits meet in one.

    A shard has at most ``limit`` members, blocks of inseparable shards about that many.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _masks(prints.count(), radius)]
    names = F.array(*(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))
    rows, done = prints.select(F.explode(names).alias("shard"), "fingerprint"), []
    while True:
        crowds = stored(rows.groupBy("shard").count().where(F.col("count") > limit).select("shard"), "crowded-shards")
        if crowds.isEmpty():
            return reduce(DataFrame.union, done, rows)
        done.append(rows.join(crowds, "shard", "left_anti"))
        parts, dealt = _split(stored(rows.join(crowds, "shard", "left_semi"), "crowded"), radius, limit)
        rows = stored(parts, "shard-parts")
        done.append(dealt)


def links(prints: DataFrame, radius: int, limit: int = SEARCHED) -> DataFrame:
    """Edges a, b between distinct fingerprints (column fingerprint) that connect all those within ``radius`` bits."""
    members = shards(prints, radius, limit)
    groups = max(1, -(-members.count() // GROUP_ROWS))

    def search(table: pa.Table) -> pa.Table:
        shard, prints = table["shard"].to_numpy(), table["fingerprint"].to_numpy()
        order = np.lexsort((prints, shard))
        shard, prints = shard[order], prints[order].view(np.uint64)
        cuts = np.flatnonzero(shard[1:] != shard[:-1]) + 1
        found = set()
        for a, b in zip([0, *cuts], [*cuts, len(prints)]):
            if b - a > 1:
                found.update(tree_links(prints[a:b], radius))
        pairs = np.array(sorted(found), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return members.withColumn("_group", F.pmod("shard", F.lit(groups))).groupBy("_group").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 lowercase hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and links are followed: the
    ``component_id`` is the smallest id that can be reached. Texts without words all have fingerprint zero and are linked
    like others. Rows without an id link others but never name a component. No documents give no rows.
    """
    rows = stored(fingerprints(documents(docs, id_col=id_col, text_col=text_col), shingle), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = placed.join(named, "root").select("fingerprint", "component_id")
    # Many copies share a fingerprint; adaptive execution splits such a partition of rows.
    return rows.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
