"""Exact and near deduplication against brute force, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from fareline.llm import exact, phrases, queries, simhash
from fareline.llm.components import components
from fareline.session import new_folder

BLANKS = r"[\x20\x09-\x0D]"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reachable(items, linked):
    """Smallest item that each item reaches, by trying all pairs."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if i < j and linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_exact_groups(plain, rows):
    got = {r.doc_id: r for r in queries.exact_duplicates(plain).collect()}
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(BLANKS, "", text or ""), []).append((-len(text or ""), doc_id))
    assert len(got) == len(rows)
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), doc_id == keep)
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_keeps_one_of_repeated_rows(docs, rows):
    kept = queries.exact_duplicates(docs).where("kept").collect()
    assert len(kept) == len({r.text_sha256 for r in kept})
    assert len(kept) == len({re.sub(BLANKS, "", t or "") for _, t, *_ in rows}) + 1


def test_digest_index_remembers_earlier_batches(spark, plain):
    index = exact.open_index(spark, "seen_texts", new_folder(spark, "index"), 4)
    first = exact.deduplicate(plain.where("doc_id < 400"), index, 4)
    assert first.where("kept").count() > 0
    again = exact.deduplicate(plain.where("doc_id < 400"), index, 4)
    assert again.exceptAll(first).count() == 0
    second = exact.deduplicate(plain.where("doc_id >= 400"), index, 4).collect()
    known = {r.text_sha256 for r in first.collect()}
    assert any(r.text_sha256 in known for r in second)
    assert all(r.kept == (r.text_sha256 not in known and r.keep_id == r.doc_id) for r in second)
    assert spark.table(index).count() == len(known | {r.text_sha256 for r in second})


def fingerprint(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
    runs = [" ".join(w[i:i + 4]) for i in range(len(w) - 3)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(plain, rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(plain).collect()}
    prints = {doc_id: fingerprint(text) for doc_id, text, *_ in rows}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    want = reachable(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {k: r.component_id for k, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_trees_find_every_link():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {rng.getrandbits(64) for _ in range(400)}
    for centre in centres:
        for _ in range(30):
            centre ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(centre)
    # One dense ball, which no vantage point splits well.
    prints |= {centres[0] ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}
    prints = sorted(prints)
    values = np.array(prints, np.uint64)
    near = {p: set(values[np.bitwise_count(values ^ np.uint64(p)) <= 4].tolist()) for p in prints}

    def groups(neighbours):
        seen, found = set(), []
        for p in prints:
            if p not in seen:
                todo, group = [p], set()
                while todo:
                    q = todo.pop()
                    if q not in group:
                        group.add(q)
                        todo += neighbours.get(q, ())
                seen |= group
                found.append(group)
        return found

    edges: dict[int, set] = {}
    for a, b in simhash.tree_links(values, 4):
        edges.setdefault(a, set()).add(b)
        edges.setdefault(b, set()).add(a)
    assert groups(edges) == groups(near)


@pytest.mark.parametrize("flips", [14, 3])
def test_crowded_shards_are_split_without_losing_links(spark, flips):
    """Many variants of one fingerprint: far apart, so that vantage points separate them, or all close to it."""
    rng = random.Random(5)
    centre, prints = rng.getrandbits(64), {rng.getrandbits(64) for _ in range(300)}
    for _ in range(2500):
        variant = centre
        for bit in rng.sample(range(64), rng.randint(1, flips)):
            variant ^= 1 << bit
        prints.add(variant)
    values = np.array(sorted(prints), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    limit = 200
    sizes = [r["count"] for r in simhash.shards(table, 4, limit).groupBy("shard").count().collect()]
    unsplit = [r["count"] for r in simhash.shards(table, 4, len(values)).groupBy("shard").count().collect()]
    assert max(unsplit) > 2 * limit and max(sizes) <= 1.3 * limit and len(sizes) > len(unsplit)

    signed = values.view(np.int64).tolist()
    near = np.bitwise_count(values[:, None] ^ values) <= 4
    label = np.arange(len(values))
    while (lower := np.where(near, label, len(values)).min(axis=1)).tolist() != label.tolist():
        label = lower
    groups, found = {}, {}
    for value, low in zip(signed, label.tolist()):
        groups.setdefault(low, set()).add(value)
    root = {r.node: r.root for r in components(simhash.links(table, 4, limit)).collect()}
    for value in signed:
        found.setdefault(root.get(value, value), set()).add(value)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_components_of_long_paths(spark):
    path = list(range(0, 60))
    random.Random(1).shuffle(path)
    edges = [*zip(path, path[1:]), (100, 101), (101, 102), (102, 100), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 60)}, 101: 100, 102: 100}


def removed(rows, window):
    """Kept words of each document, by comparing all windows."""
    first: dict[tuple, int] = {}
    split = {doc_id: words(text) for doc_id, text, *_ in rows}
    for doc_id in sorted(split):
        w = split[doc_id]
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), doc_id)
    out = {}
    for doc_id, w in split.items():
        gone = {k for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < doc_id for k in range(i, i + window)}
        out[doc_id] = [x for k, x in enumerate(w) if k not in gone]
    return out


def test_repeated_passages_equal_brute_force(plain, rows, monkeypatch):
    want = removed(rows, 13)
    for common in (phrases.COMMON, 5):
        monkeypatch.setattr(phrases, "COMMON", common)
        got = {r.doc_id: r for r in phrases.remove_repeated(plain).collect()}
        assert {k: r.kept for k, r in got.items()} == {k: " ".join(w) for k, w in want.items()}
        assert all(r.n_words - r.n_removed == len(want[k]) for k, r in got.items())
    assert any(r.n_removed for r in got.values())


def test_passages_behind_very_many_different_words():
    passage = [b"p%d" % k for k in range(13)]
    texts = [b" ".join([b"%d" % k for k in range(270_000)] + passage), b" ".join([b"start", *passage])]
    assert sorted(phrases.locate(texts, [1, 2], [1, 2], 13)) == [(0, 270_000, 270_000, 1), (1, 1, 1, 1)]


def test_anchors_repeated_within_few_documents_are_common(spark):
    # Made-up price lists: one phrase beside numbers that differ.
    texts = ["the price of this item " * 5000, *(" ".join(f"one line of the log {n} {k}" for n in range(3000)) for k in "ab")]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([texts[0], *texts])], "doc_id long, text string")
    _, common = phrases.recurring_anchors(docs, 13, sum(map(len, texts)))
    assert common.holds(phrases.anchors(phrases.Words([texts[0].encode()]), 13)[1]).all()
    got = {r.doc_id: r.kept for r in phrases.remove_repeated(docs).collect()}
    assert got == {k: " ".join(w) for k, w in removed(docs.collect(), 13).items()}


def test_odd_and_empty_tables(docs, empty):
    for run in (queries.exact_duplicates, simhash.near_duplicates, phrases.remove_repeated):
        assert run(docs).count() == docs.count()
        assert run(empty).count() == 0
