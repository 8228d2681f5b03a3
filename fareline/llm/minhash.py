"""Near-duplicates by word shingles: MinHash bands name candidates, a sequential Bayesian test drops the unlikely ones, and
the texts themselves confirm the rest.

A band is a few MinHash values together; documents with an equal band share a bucket. Buckets with the same members are
searched once. In a bucket, the values of each pair are compared in batches. After each batch a pair goes if, by what has
matched so far, the chance that it reaches the threshold is below ``MISS``. Whatever remains is compared shingle by shingle,
the most similar pairs first, unless earlier links already connect the two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents, stored
from fareline.llm.components import components
from fareline.operators.joins import bounded_broadcast

#: MinHash values per band, and bands. Of pairs at a similarity of 0.8, 3 in a million share no band.
ROWS, BANDS = 5, 32
#: Values that the sequential test compares at a time.
BATCH = 32
#: Chance to reach the threshold below which the test drops a pair.
MISS = 1e-4
#: Members and text bytes of one side of a search. Larger buckets are searched side by side.
SIDE_MEMBERS, SIDE_BYTES = 1024, 16_000_000

_PLANES = np.random.default_rng(1).integers(0, 1 << 32, (2, ROWS * BANDS), np.uint32)
_XOR, _FACTOR = _PLANES[0], _PLANES[1] | 1


def shingles(text: bytes, size: int) -> set[bytes]:
    """The distinct runs of ``size`` words, A-Z lower-cased; a text of fewer words is one run, one without words has none."""
    words = text.lower().split()
    if len(words) < size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[k:] for k in range(size)))))


def signature(runs: set[bytes]) -> np.ndarray:
    """The smallest value of the shingles under each hash function."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, runs), np.uint32, len(runs))
    low = np.full(len(_XOR), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 512):
        part = hashes[start:start + 512]
        np.minimum(low, ((part ^ _XOR[:, None]) * _FACTOR[:, None]).min(axis=1), out=low)
    return low


@cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """Equal values a pair needs after each batch.

    With every similarity equally likely at first, m equal values of n leave a chance of P(Binomial(n + 1, threshold) <= m)
    that the similarity is at least ``threshold``.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold ** k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return tuple(next(m for m in range(n + 1) if chance(m, n) >= MISS) for n in range(BATCH, ROWS * BANDS + 1, BATCH))


def likely_pairs(signatures: np.ndarray, sides: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that pass the sequential test, those with most equal values first. If there are two sides, only pairs across them."""
    found = []
    across = sides.min() != sides.max()
    for i in range(len(signatures) - 1):
        others = np.arange(i + 1, len(signatures))
        if across:
            others = others[sides[others] != sides[i]]
        matches = np.zeros(len(others), np.int64)
        for start, least in zip(range(0, signatures.shape[1], BATCH), least_matches(threshold)):
            matches += (signatures[others, start:start + BATCH] == signatures[i, start:start + BATCH]).sum(axis=1)
            stay = matches >= least
            others, matches = others[stay], matches[stay]
        found.append(np.stack([matches, np.full(len(others), i), others]))
    matches, first, second = np.concatenate(found, axis=1)
    order = np.argsort(-matches, kind="stable")
    return first[order], second[order]


def confirmed_links(texts: list[bytes], sides: list[int], size: int, percent: int) -> list[tuple[int, int]]:
    """Positions of linked texts, so few that they just connect all that are connected."""
    runs = [shingles(t, size) for t in texts]
    above = list(range(len(texts)))

    def top(k: int) -> int:
        while above[k] != k:
            above[k] = k = above[above[k]]
        return k

    links = []
    for i, j in zip(*(p.tolist() for p in likely_pairs(np.stack([signature(r) for r in runs]), np.array(sides), percent / 100))):
        if top(i) != top(j):
            shared = len(runs[i] & runs[j])
            if 100 * shared >= percent * (len(runs[i]) + len(runs[j]) - shared):
                above[top(i)] = top(j)
                links.append((i, j))
    return links


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its number of distinct shingles, text bytes, a digest of its words and a key for each band."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            rows = []
            for text in texts:
                runs = shingles(text or b"", size)
                bands = [xxhash.xxh3_64_intdigest(v.tobytes(), k) for k, v in enumerate(signature(runs).reshape(BANDS, ROWS))] if runs else []
                rows.append((len(runs), len(text or b""), sha256(b" ".join((text or b"").lower().split())).digest(), np.array(bands, np.uint64).view(np.int64)))
            counts, sizes, words, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(words),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "size", "words", "bands"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, size long, words binary, bands array<long>")


def _buckets(nodes: DataFrame) -> DataFrame:
    """bucket, sides, node: the members of each bucket of several nodes, one bucket of those with the same members."""
    banded = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    total = [F.sum(F.xxhash64(F.lit(seed), F.col("node")).cast("decimal(20,0)")).alias(f"members{seed}") for seed in (1, 2)]
    full = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("size").alias("bytes"), *total).where("members > 1")
    sides = F.ceil(F.greatest(F.col("members") / SIDE_MEMBERS, F.col("bytes") / SIDE_BYTES)).cast("int")
    searched = full.groupBy("members", "members1", "members2").agg(F.min("bucket").alias("bucket"), F.max(sides).alias("sides"))
    return banded.join(bounded_broadcast(stored(searched.select("bucket", "sides"), "buckets")), "bucket").select("bucket", "sides", "node")


def links(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """a, b: links between ``nodes`` (node, size, bands) that connect all whose texts in ``docs`` are similar enough."""
    own = F.pmod(F.xxhash64("node"), F.col("sides")).cast("int")
    # A bucket of several sides is searched for each two of them, and for each one by itself.
    searches = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda k: F.struct(
        F.least(k, own).alias("low"), F.greatest(k, own).alias("high"), own.alias("side")))
    members = stored(_buckets(nodes).select("bucket", "node", F.explode(searches).alias("search")).select("bucket", "node", "search.*"), "bucket-members")
    texts = docs.join(bounded_broadcast(members), docs["doc_id"] == members["node"]).select("bucket", "low", "high", "side", "node", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part, data in chunks(batches) for row in zip(*(part[c].to_pylist() for c in ("bucket", "low", "high", "side", "node")), data))
        for _, group in groupby(rows, key=lambda r: r[:3]):
            *_, sides, ids, data = zip(*group)
            if len(ids) > 1:
                pairs = [(ids[i], ids[j]) for i, j in confirmed_links([t or b"" for t in data], sides, size, percent)]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], ["a", "b"])

    dealt = texts.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return dealt.mapInArrow(search, "a long, b long").where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when ``percent`` of the distinct shingles of both together are in each of them, and links are
    followed: ``component_id`` is the smallest id that can be reached, and the document of that id is ``kept``. A text of
    fewer words is one shingle. Texts that are NULL, empty or without words have none and are linked with nothing.

    Rows that share an id count as one document: what links one of them links them all. Rows without an id join the
    documents of the same words but bring no links of their own; without such documents their ``component_id`` is NULL.
    No documents give no rows.
    """
    docs = documents(docs, id_col=id_col, text_col=text_col)
    rows = stored(_profiles(docs, shingle), "shingle-profiles")
    filled = rows.where("n_shingles > 0")
    texts = stored(filled.groupBy("words").agg(F.min("doc_id").alias("node"), F.min("size").alias("size"), F.first("bands").alias("bands")), "distinct-texts")
    # Many copies have the same words; adaptive execution splits such a partition of rows.
    placed = stored(rows.select("doc_id", "n_shingles", "words").join(texts.select("words", "node"), "words", "left").drop("words"), "placed-documents")
    several = placed.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("doc_id IS NOT NULL AND b <> last")
    repeated = placed.join(several, "doc_id").select(F.col("node").alias("a"), "b").where("a <> b").distinct()
    roots = components(links(docs, texts.where("node IS NOT NULL"), shingle, percent).union(repeated))
    return placed.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("root", "node")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
