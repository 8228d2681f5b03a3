"""Groups spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

One edit changes the letter counts of a word by a squared distance of 1 or 2. Squared distances of whole blocks of words
come from one matrix product, and only pairs at most 2 apart are compared letter by letter. Blocks hold words of one length
and of similar letters, so that a word meets only the few blocks that can hold a neighbour, of its own and the next length.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents, stored
from fareline.operators.joins import bounded_broadcast

#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
#: Words on each side of one matrix product.
BLOCK = 2048
#: Letters are dealt to so many classes by code point; a block's words have the same number of letters of each class.
CLASSES = 5
#: All letters a word may hold: those of a run after A-Z are lower-cased, one Latin-1 byte each.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))

#: How a word takes part in the search of a cell: as one of its own, or as a visitor that is one letter shorter, as long, or
#: of the same cell. Each role's words have one length.
HOME, SHORTER, SAME_LENGTH, SAME_CELL = range(4)

_COLUMN = np.zeros(256, np.int64)
_COLUMN[list(LETTERS.encode("latin-1"))] = np.arange(len(LETTERS))


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, typo_every: int | None = 199,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """word, n: how often each run of Latin letters occurs in all documents, A-Z lower-cased.

    Where ``typo_every`` divides the checksum of ``<doc_id>:<run>``, the run loses one letter at a place that the checksum
    names; ``None`` leaves all runs as they are. Words of fewer letters or occurrences are left out. A NULL text has no
    words, and a NULL id counts as an empty text in the checksum.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for part, texts in chunks(batches):
            for doc_id, data in zip(part["doc_id"].to_pylist(), texts):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(runs.findall((data or b"").lower().decode())).items():
                    check = zlib.crc32(word.encode(), start) if typo_every else 1
                    if typo_every and check % typo_every == 0:
                        place = check % len(word)
                        word = word[:place] + word[place + 1:]
                    total[word] += n
            if len(total) > HELD_WORDS:
                yield _table(total)
                total.clear()
        yield _table(total)

    counts = documents(docs, id_col=id_col, text_col=text_col).mapInArrow(count, "word string, n long")
    return counts.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _cell(word: Column) -> Column:
    """How many letters of each class a word has. Their sum is its length."""
    return F.array(*(F.length(word) - F.length(F.translate(word, LETTERS[k::CLASSES], "")) for k in range(CLASSES)))


def _steps() -> list[tuple[int, ...]]:
    """What one edit can add to a cell, one of each two opposite steps: nothing, a letter more, or a letter of a later class for another."""
    return [s for s in product((-1, 0, 1), repeat=CLASSES)
            if not any(s) or (sum(map(abs, s)) == 1 and sum(s) == 1) or (sum(map(abs, s)) == 2 and sum(s) == 0 and s > (0,) * CLASSES)]


def _letters(words: list[str]) -> np.ndarray:
    """The words of one length as a matrix of their letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    rows = np.arange(len(letters))[:, None] * len(LETTERS)
    flat = np.bincount((rows + _COLUMN[letters]).ravel(), minlength=len(letters) * len(LETTERS))
    return flat.reshape(len(letters), -1).astype(np.float32)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` differs from that of ``long``, of equal or one more letter, by exactly one edit."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    head = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def close_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs one edit apart; ``others`` are as long as ``words`` or one letter longer."""
    a, b = _letters(words), _letters(others)
    x, y = _letter_counts(a), _letter_counts(b)
    squared = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    near = one_edit(a[i], b[j])
    return i[near], j[near]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each block's own words, which come first, with the visitors behind them, a block at a time."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("cell", "part", "role", "word", "n"))))
    for _, block in groupby(rows, key=lambda r: r[:2]):
        home: list[tuple] = []
        for role, side in groupby(block, key=lambda r: r[2]):
            while held := [r[3:] for _, r in zip(range(BLOCK), side)]:
                if role == HOME:
                    home += held
                    continue
                for start in range(0, len(home), BLOCK):
                    own = home[start:start + BLOCK]
                    i, j = close_pairs([w for w, _ in held], [w for w, _ in own])
                    pairs = [(*held[a], *own[b]) for a, b in zip(i.tolist(), j.tolist()) if role != SAME_CELL or held[a] < own[b]]
                    if pairs:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["a", "a_n", "b", "b_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """a, a_n, b, b_n: each pair of words of ``vocabulary`` (distinct word, n) that are one edit apart, once."""
    placed = vocabulary.withColumn("cell", _cell(F.col("word")))
    cells = bounded_broadcast(stored(placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")), "cells"))
    home = placed.join(cells, "cell").select(
        "cell", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int").alias("part"), F.lit(HOME).alias("role"), "word", "n")
    steps = F.array(*(F.array(*map(F.lit, s)) for s in _steps()))
    visitors = (placed.withColumn("step", F.explode(steps))
                .select(F.zip_with("cell", "step", lambda count, more: count + more).alias("cell"), "word", "n",
                        F.when(F.forall("step", lambda more: more == 0), SAME_CELL)
                        .when(F.aggregate("step", F.lit(0), lambda total, more: total + more) == 0, SAME_LENGTH).otherwise(SHORTER).alias("role"))
                .join(cells, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("cell", "part", "role", "word", "n"))
    dealt = home.union(visitors).repartition("cell", "part").sortWithinPartitions("cell", "part", "role")
    return dealt.mapInArrow(_search, "a string, a_n long, b string, b_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the end of the way from form to form. Each round doubles the steps that are taken at once."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """One row per word of ``vocabulary`` (distinct word, n): word, form, root, n, n_near, form_n.

    Words one edit apart are near; ``n_near`` counts them. A word's ``form`` is its most frequent near word (of equal ones
    the first by code point) if that occurs at least ``times`` as often as the word, else NULL. The ``root`` is where the way
    from form to form ends, the word itself if it has none. No words give no rows.
    """
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.select(F.col("a").alias("word"), "b", "b_n").union(pairs.select("b", "a", "a_n"))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    counted = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        -F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("best"))
    counted = stored(counted.select("word", "best.form", "n", "n_near", "best.form_n"), "forms")
    roots = _roots(counted.where("form IS NOT NULL"))
    return counted.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, typo_every: int | None = 199,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The variants (see :func:`variants`) among the words of all documents (see :func:`word_counts`)."""
    return variants(word_counts(docs, min_length, min_count, typo_every, id_col, text_col), times)
