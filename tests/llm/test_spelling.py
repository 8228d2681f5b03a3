"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from fareline.llm import spelling


def is_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_variants(counts: dict[str, int], times: int) -> set[tuple]:
    form, near = {}, {w: [v for v in counts if is_one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(count: int, alphabet: str, seed: int) -> dict[str, int]:
    """Invented words with many one-letter neighbours, anagrams and chains of ever more frequent forms."""
    rng = random.Random(seed)
    counts = {"".join(rng.choices(alphabet, k=rng.randint(1, 7))): rng.choice([5, 6, 30, 200, 2000]) for _ in range(count)}
    chain = "abcdefgh"
    for step in range(6):
        counts[chain] = 6 ** (step + 1)
        chain = chain[:step] + "é" + chain[step + 1:]
    return counts


def as_rows(df) -> set[tuple]:
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    counts = made_up_words(900, "abcé÷", 3)
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert as_rows(spelling.variants(table, times=5)) == expected_variants(counts, 5)


def test_a_block_of_many_similar_words_is_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)
    letters = spelling.LETTERS[::spelling.CLASSES]  # of one class, so that all words of a length share a cell
    counts = {a + b + c: 5 + 40 * (k % 3) for k, (a, b, c) in enumerate((a, b, c) for a in letters[:5] for b in letters[:5] for c in letters[5:8])}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert as_rows(spelling.variants(table, times=5)) == expected_variants(counts, 5)


def test_words_are_counted_over_whole_documents(spark, docs):
    got = {r.word: r.n for r in spelling.word_counts(docs, min_length=4, min_count=3, typo_every=7).collect()}
    counts: Counter[str] = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if check % 7 == 0:
                word = word[:check % len(word)] + word[check % len(word) + 1:]
            counts[word] += 1
    assert got == {w: n for w, n in counts.items() if len(w) >= 4 and n >= 3}


def test_odd_tables(spark, docs, empty):
    assert spelling.spelling_variants(empty).collect() == []
    clashing = docs.select("doc_id", "text", *(F.lit(1).alias(c) for c in ("word", "n", "cell", "form")))
    assert as_rows(spelling.spelling_variants(clashing, 4)) == as_rows(spelling.spelling_variants(docs, 4)) != set()
    long = spark.createDataFrame([(1, ("b" * 50_000 + " ") * 3 + "b" * 50_001)], "doc_id long, text string")
    (row,) = spelling.spelling_variants(long, min_count=2, typo_every=None).collect()
    assert (row.word, row.n, row.n_near) == ("b" * 50_000, 3, 0)
