"""MinHash near-duplicates against a comparison of all pairs of documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import minhash


def expected_groups(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    """Smallest linked id per document, found by comparing all pairs."""
    sets = {i: minhash.shingles((t or "").encode(), size) for i, t in rows}
    group = {i: i for i in sets}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {(i, len(sets[i]), top(i), top(i) == i) for i in ids}


def as_rows(df) -> set[tuple]:
    return {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def made_up_variants(count: int, edits: int, seed: int) -> list[tuple]:
    """One invented text with up to ``edits`` words replaced at random, so that similarities lie around the threshold."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(150)]
    rows = []
    for k in range(count):
        text = list(words)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10 ** 6)}"
        rows.append((k, " ".join(text)))
    return rows


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_a_comparison_of_all_pairs(plain, size):
    rows = [(r.doc_id, r.text) for r in plain.collect()]
    got = as_rows(minhash.near_duplicates(plain, size))
    assert got == expected_groups(rows, size, 80)
    assert any(i != c for i, _, c, _ in got)


def test_many_variants_of_one_text_are_searched_in_parts(spark, monkeypatch):
    rows = made_up_variants(300, 9, 1)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    whole = as_rows(minhash.near_duplicates(table, 4))
    assert whole == expected_groups(rows, 4, 80)
    monkeypatch.setattr(minhash, "SIDE_MEMBERS", 40)
    assert as_rows(minhash.near_duplicates(table, 4)) == whole


def test_links_of_a_bucket_are_no_more_than_needed():
    texts = [t.encode() for _, t in made_up_variants(200, 2, 2)]
    links = minhash.confirmed_links(texts, [0] * len(texts), 4, 80)
    assert len(links) <= len(texts) - 1


def test_sequential_test_keeps_similar_pairs():
    """Of signatures that agree in 80 % of their values, hardly any pair is dropped; of those at 30 %, hardly any stays."""
    rng = np.random.default_rng(5)
    width = minhash.ROWS * minhash.BANDS
    kept = {}
    for similarity in (0.8, 0.3):
        kept[similarity] = 0
        for _ in range(1000):
            first = rng.integers(0, 1 << 32, width, np.uint32)
            second = np.where(rng.random(width) < similarity, first, first + 1)
            kept[similarity] += len(minhash.likely_pairs(np.stack([first, second]), np.zeros(2), 0.8)[0])
    assert kept[0.8] >= 998 and kept[0.3] <= 2


def test_odd_rows(spark, docs, empty):
    assert minhash.near_duplicates(empty).collect() == []
    rows = [(5, "a b c d e f"), (3, "A  b c\nd e f"), (3, "a b c d e f"), (None, "a b c d e f"), (None, "only here"), (7, None), (8, ""), (9, " \n"),
            (4, "p q r"), (6, "p q r"), (4, "u v w"), (2, "u v w")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, words string")
    got = sorted(((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.kept) for r in minhash.near_duplicates(table, 4).collect()))
    assert got == sorted([(5, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (-1, 3, 3, False), (-1, 1, -1, True), (7, 0, 7, True), (8, 0, 8, True),
                          (9, 0, 9, True), (4, 1, 2, False), (6, 1, 2, False), (4, 1, 2, False), (2, 1, 2, True)])
    assert minhash.near_duplicates(docs).count() == docs.count()
