"""Removal of passages that an earlier document already has, located with Aho-Corasick automata.

A passage recurs if a window of consecutive words stands in two documents. Finding all of them takes three steps:

1. Anchors. Of the short word runs inside a window the one with the smallest hash is its anchor. Equal windows have equal
   anchors, so only windows whose anchor occurs in several documents can recur. These anchors go into a bitmap of bounded size.
2. Automata. Stretches of text around such anchors are compared by digest first: one that is alone under its anchor recurs as
   a whole. The texts of the others are dealt out by anchor, each distinct one once. A shard confirms which windows really
   recur, compiles them into an automaton and streams its stretches through it.
3. Removal. What was found joins the places of each stretch, and the documents' words are cut.

Only step 3 moves whole texts, once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents, stored

#: Words of an anchor.
ANCHOR = 5
#: Places, in one document or in many, from which an anchor's windows are dealt out one by one: its stretches would all meet
#: in one shard.
COMMON = 500
#: Largest bitmaps, in bits as a power of two. A fuller one only lets more windows through to the automata.
BITMAP_BITS, COMMON_BITS = 28, 24
#: Text that is hashed at a time; its arrays then fit the processor's cache.
PIECE_BYTES = 500_000
#: Text whose anchors one task compares (its recurring stretches are dealt to ten), and stretches that one automaton covers.
SHARD_CHARS, AUTOMATON_STRETCHES = 50_000_000, 1_000


_BYTE_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, np.uint64)
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly, without making any two equal."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _all_powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, np.uint64(base)))))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    return _all_powers(int(base), 1 << n.bit_length())[:n]


class Words:
    """The words of many texts as arrays: ``text`` number, place of the ``first`` byte and ``end``, and ``hash``."""

    def __init__(self, texts: list[bytes | None]):
        self.data = b"\n".join([*(t or b"" for t in texts), b""])
        codes = np.frombuffer(self.data, np.uint8)
        blank = np.concatenate(([True], _IS_BLANK[codes]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.first, self.end = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), self.first, "right")
        # A word's hash is a difference of prefix sums over all bytes, shifted back to the word's own start.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[codes] * _powers(_BASE, len(codes)))))
        self.hash = (sums[self.end] - sums[self.first]) * _powers(_BASE_INVERSE, len(codes))[self.first]


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor) of every window that lies within one text; an anchor is known by its hash."""
    if len(words.hash) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    count = len(words.hash) - ANCHOR + 1
    runs = words.hash[:count].copy()
    for k in range(1, ANCHOR):
        runs = runs * _STEP + words.hash[k:count + k]
    runs = _mix(runs)
    # The minimum over a window from minima over up to twice the length each time.
    span, width = window - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        runs = np.minimum(runs[:-step], runs[step:])
        width += step
    whole = np.flatnonzero(words.text[:len(runs)] == words.text[window - 1:])
    # A minimum of many hashes is small, so it is scattered again before its leading bits are used.
    return whole, _mix(runs[whole])


def _bits(values: np.ndarray, bits: int) -> np.ndarray:
    return (values >> np.uint64(64 - bits)).astype(np.int64)


class Bitmap:
    """A set of hashes, each known by its leading bits."""

    def __init__(self, bits: int, data: np.ndarray):
        self.bits, self.data = bits, data

    def holds(self, values: np.ndarray) -> np.ndarray:
        at = _bits(values, self.bits)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def bitmap(rows: DataFrame, value: Column, bits: int) -> Bitmap:
    """The set of the 64-bit hashes ``value`` of all rows. The driver gets it as 64-bit pieces: 2 ** bits / 4 bytes at most."""
    place = F.shiftrightunsigned(value, 64 - bits)
    pieces = rows.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("set")).toArrow()
    data = np.zeros(1 << (bits - 6), "<i8")
    data[pieces["at"].to_numpy()] = pieces["set"].to_numpy()
    return Bitmap(bits, data.view(np.uint8))


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the row before it in any column, and for the first."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def recurring_anchors(docs: DataFrame, window: int, chars: int) -> tuple[Bitmap, Bitmap]:
    """The anchors found in at least two documents, and those of them found in at least ``COMMON`` places.

    The documents' texts have ``chars`` characters.
    """
    splits = max(0, math.ceil(math.log2(max(1, chars / SHARD_CHARS))))
    bits = min(BITMAP_BITS, max(16, math.ceil(math.log2(chars + 1))))
    common_bits = min(COMMON_BITS, bits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, PIECE_BYTES):
            words = Words(texts)
            first, values = anchors(words, window)
            texts_of = words.text[first]
            # Neighbouring windows mostly share their anchor, so few are left to sort.
            starts = np.flatnonzero(_changes(values, texts_of))
            if not len(values):
                continue
            # One place of an anchor is in no more windows than this, so a longer run of them has several places.
            places = -(-np.diff(np.append(starts, len(values))) // (window - ANCHOR + 1))
            values, texts_of = values[starts], texts_of[starts]
            order = np.argsort(values, kind="stable")
            values, texts_of, places = values[order], texts_of[order], places[order]
            starts = np.flatnonzero(_changes(values))
            ends = np.append(starts[1:], len(values)) - 1
            docs_of = np.where(texts_of[starts] == texts_of[ends], 1, 2).astype("<u1")
            values, places = values[starts], np.minimum(np.add.reduceat(places, starts), COMMON).astype("<u2")
            cuts = np.searchsorted(_bits(values, splits) if splits else np.zeros(len(values)), np.arange((1 << splits) + 1))
            rows = [(s, *(c[a:b].tobytes() for c in (values, docs_of, places))) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shard", "anchors", "docs", "places"])

    def several(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in parts]
        join = lambda name, dtype: np.frombuffer(b"".join(x for b in parts for x in b.column(name).to_pylist()), dtype)
        values = join("anchors", "<u8")
        order = np.argsort(values, kind="stable")
        values = values[order]
        starts = np.flatnonzero(_changes(values))
        values = values[starts]
        docs, places = (np.add.reduceat(join(name, dtype)[order], starts, dtype=np.int64) for name, dtype in (("docs", "<u1"), ("places", "<u2")))
        out = [key[0].as_py()]
        for held, size in ((docs >= 2, bits), ((docs >= 2) & (places >= COMMON), common_bits)):
            part = np.zeros(1 << (size - splits), bool)
            part[_bits(values[held], size) & (len(part) - 1)] = True
            out.append(np.packbits(part, bitorder="little").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in out], ["shard", "several", "common"])

    found = docs.select("text").mapInArrow(collect, "shard long, anchors binary, docs binary, places binary").groupBy("shard").applyInArrow(
        several, "shard long, several binary, common binary").collect()
    maps = []
    for name, size in (("several", bits), ("common", common_bits)):
        data = np.zeros(1 << (size - 3), np.uint8)
        for r in found:
            part = np.frombuffer(r[name], np.uint8)
            data[r.shard * len(part):(r.shard + 1) * len(part)] = part
        maps.append(Bitmap(size, data))
    return maps[0], maps[1]


def stretches(words: Words, window: int, several: Bitmap, common: Bitmap) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, digest, first word, last word) of the stretches that hold all windows with a recurring anchor.

    A stretch covers consecutive windows of one anchor. If the anchor is common, it is a single window and its own anchor.
    """
    first, values = anchors(words, window)
    held = several.holds(values)
    first, values = first[held], values[held]
    single = common.holds(values)
    whole = np.zeros(np.count_nonzero(single), np.uint64)
    for k in range(window):
        whole = whole * _STEP + words.hash[first[single] + k]
    values[single] = whole
    starts = np.flatnonzero(single | _changes(values, words.text[first], first - np.arange(len(first))))
    ends = np.concatenate((starts[1:], [len(first)]))[:len(starts)] - 1
    first, last = first[starts], first[ends] + window - 1
    # The digest depends on the words alone, like a word's hash on its bytes.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(words.hash) * _powers(_BASE, len(words.hash)))))
    return values[starts], _mix((sums[last + 1] - sums[first]) * _powers(_BASE_INVERSE, len(words.hash))[first]), first, last


#: An automaton searches a node's children one by one, so a word becomes three characters, the last two of 64 kinds each.
#: Each place has kinds of its own, so a match always begins with a word. The first has as many kinds as there are words for.
_ENDINGS = [chr(256 + a) + chr(320 + b) for a in range(64) for b in range(64)]


class _Codes(dict):
    """Codes of words, dealt out as the words come."""

    def __missing__(self, word: bytes) -> str:
        high, low = divmod(len(self), len(_ENDINGS))
        code = self[word] = chr(384 + high) + _ENDINGS[low]
        return code


def locate(texts: list[bytes], first: list[int], last: list[int], window: int) -> Iterator[tuple[int, int, int, int]]:
    """(text number, first window, last window, first document) of the recurring windows in distinct stretches of text.

    ``first`` and ``last`` are the smallest and largest id of the documents that have the stretch.
    """
    codes, size = _Codes(), 3 * window
    coded = ["".join(map(codes.__getitem__, t.split(b" "))) for t in texts]
    # Of each window: how many stretches have it, and the smallest and largest of their documents. Of each two
    # neighbouring windows: how many stretches have them so.
    seen: dict[str, tuple[int, int, int]] = {}
    joint: Counter = Counter()
    for text, low, high in zip(coded, first, last):
        for k in range(0, len(text) - size + 1, 3):
            piece = text[k:k + size]
            if (known := seen.get(piece)) is None:
                seen[piece] = 1, low, high
            else:
                seen[piece] = known[0] + 1, min(low, known[1]), max(high, known[2])
        joint.update(text[k:k + size + 3] for k in range(0, len(text) - size - 2, 3))
    # A passage joins the windows that always stand together, so that one pattern finds them all.
    automaton = ahocorasick.Automaton()
    for text in coded:
        start = 0
        for k in range(0, len(text) - size + 1, 3):
            n, low, high = seen[text[k:k + size]]
            if k + 3 + size > len(text) or not n == joint[text[k:k + size + 3]] == seen[text[k + 3:k + 3 + size]][0]:
                if low < high:
                    automaton.add_word(text[start:k + size], ((k - start) // 3, (k + size - start) // 3, low))
                start = k + 3
    if not len(automaton):
        return
    automaton.make_automaton()
    for k, text in enumerate(coded):
        for end, (more, words, low) in automaton.iter(text):
            at = (end + 1) // 3 - words
            yield k, at, at + more, low


def repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """doc_id and spans (first, last: word places) of the words covered by windows that a smaller doc_id also has."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    several, common = recurring_anchors(docs, window, chars)
    share = docs.sparkSession.sparkContext.broadcast
    maps = share((several, common))

    def places(mixed: Broadcast | None = None) -> DataFrame:
        """Where the stretches stand; with ``mixed``, only those of its anchors, and their text.

        They are cut anew for each use: that costs less than to keep them.
        """

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            several, common = maps.value
            for batch, texts in chunks(batches, PIECE_BYTES):
                words = Words(texts)
                found = stretches(words, window, several, common)
                if mixed:
                    held = mixed.value.holds(found[0])
                    found = tuple(column[held] for column in found)
                anchor, digest, first, last = found
                text = words.text[first]
                columns = {"anchor": pa.array(anchor.view(np.int64)), "digest": pa.array(digest.view(np.int64)),
                           "doc_id": batch.column(0).take(pa.array(text))}
                if mixed:
                    spans = zip(words.first[first].tolist(), words.end[last].tolist())
                    columns["stretch"] = pa.array([b" ".join(words.data[a:b].split()) for a, b in spans], pa.binary())
                else:
                    columns["start"] = pa.array(first - np.searchsorted(words.text, np.arange(len(texts)))[text])
                    columns["windows"] = pa.array(last - first - window + 2)
                yield pa.RecordBatch.from_pydict(columns)

        return docs.where("doc_id IS NOT NULL").mapInArrow(
            cut, "anchor long, digest long, doc_id long, " + ("stretch binary" if mixed else "start long, windows long"))

    # Windows of different stretches can only be equal under one anchor. A stretch that has its anchor to itself recurs as a
    # whole, if more than one document has it; only anchors with several stretches need the text.
    shared = stored(places().groupBy("anchor").agg(
        F.min("digest").alias("digest"), (F.min("digest") != F.max("digest")).alias("mixed"), F.max("windows").alias("windows"),
        F.min("doc_id").alias("source"), F.max("doc_id").alias("last_doc")).where("source < last_doc").drop("last_doc"), "shared-anchors")
    whole = shared.where("NOT mixed").select("anchor", "digest", F.lit(0).cast("long").alias("low"), (F.col("windows") - 1).alias("high"), "source")
    mixed = share(bitmap(shared.where("mixed"), F.col("anchor"), several.bits))

    groups = max(1, math.ceil(chars / SHARD_CHARS * 10))

    def search(table: pa.Table) -> pa.Table:
        # Anchors that the bitmap let through by chance have one stretch, which the digests have settled.
        table = table.sort_by("anchor")
        texts, first, last = (table[c].to_pylist() for c in ("stretch", "first_doc", "last_doc"))
        starts = np.flatnonzero(_changes(table["anchor"].to_numpy()))
        sizes = np.diff(np.append(starts, len(texts)))
        found: list[tuple[int, int, int, int]] = []
        batch: list[int] = []
        for start, size in [*zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()), (0, 0)]:
            if batch and (not size or len(batch) + size > AUTOMATON_STRETCHES):
                found += [(batch[k], *rest) for k, *rest in locate(*([c[k] for k in batch] for c in (texts, first, last)), window)]
                batch = []
            batch += range(start, start + size)
        which = pa.array([f[0] for f in found], pa.int64())
        return pa.table({"anchor": table["anchor"].take(which), "digest": table["digest"].take(which)} | {
            name: pa.array([f[k] for f in found], pa.int64()) for k, name in ((1, "low"), (2, "high"), (3, "source"))})

    # A stretch that is the same in many documents is searched once.
    parts = (places(mixed).groupBy("anchor", "digest", "stretch").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
                 .withColumn("_group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
                 .groupBy("_group").applyInArrow(search, "anchor long, digest long, low long, high long, source long"))
    return places().drop("windows").join(whole.union(parts), ["anchor", "digest"]).where("source < doc_id").groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high") + window - 1).alias("last"))).alias("spans"))


def without_spans(words: list[bytes], spans: list[tuple[int, int]]) -> list[bytes]:
    """``words`` without those from ``first`` to ``last`` of any span."""
    kept = np.ones(len(words), bool)
    for first, last in spans:
        kept[first:last + 1] = False
    return [w for w, k in zip(words, kept) if k]


def remove_repeated(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, its remaining words joined by single spaces.

    A word goes if it lies in ``window`` consecutive words that also stand, unchanged, in a document with a smaller id. The
    windows are those of the input, so passages stay in the first document that has them. A NULL text has no words. Rows
    without an id keep all their words and do not affect others; rows of one id count as one document.
    """
    rows = documents(docs, id_col=id_col, text_col=text_col)
    found = stored(repeated_passages(rows, window), "repeated-spans")
    spans = found.withColumnRenamed("doc_id", "_doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, PIECE_BYTES):
            words = [(t or b"").split() for t in texts]
            kept = [without_spans(w, [(s["first"], s["last"]) for s in spans]) if spans else w
                    for w, spans in zip(words, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(w) for w in words], pa.int64()), pa.array([len(w) - len(k) for w, k in zip(words, kept)], pa.int64()),
                pa.array([b" ".join(k).decode() for k in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return rows.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
