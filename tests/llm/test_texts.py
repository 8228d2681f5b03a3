"""Tokens, packing, sharding, mixing, licenses, quality and languages against plain Python, on made-up documents."""

from __future__ import annotations

import math
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareline.llm import language, licenses, mixing, packing, quality, sharding, token_files, tokens
from fareline.session import new_folder
from pyspark.sql import functions as F


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def ids(tokenizer, rows):
    whole = Tokenizer.from_file(tokenizer)
    return {r[0]: whole.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


def test_pieces_hold_the_tokenizers_ids(plain, ids, tokenizer):
    got = defaultdict(list)
    for r in tokens.token_pieces(plain, tokenizer, end_id=0, length=64).sort("doc_id", "piece").collect():
        assert r.start == 64 * r.piece == sum(len(p) for p in got[r.doc_id])
        assert 0 < r.length == len(r.ids) // 4 <= 64
        got[r.doc_id].append(array("I", r.ids))
    assert {k: [i for p in v for i in p] for k, v in got.items()} == {k: [*v, 0] for k, v in ids.items()}


def test_words_of_all_kinds_have_the_tokenizers_ids(tokenizer):
    whole, encoder = Tokenizer.from_file(tokenizer), tokens.Encoder(tokenizer)
    letters = [*"abCD'st09.,!-ÉéßİŞñ¼²ªºŉ", "e\u0301", "\u00a0", "\u0085", "Σ", "漢", "🙂", "'LL", "\x1c", "<|endoftext|>"]
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 7)))
        assert array("I", encoder.ids(text.encode())).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_encode_whole_texts(tokenizer, rows):
    file = tokenizer.replace("word_bpe_49k", "byte_bpe_50k")
    whole, encoder = Tokenizer.from_file(file), tokens.Encoder(file)
    for _, text, *_ in rows[:30]:
        assert array("I", encoder.ids((text or "").encode())).tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(5)
    for capacity in (7, 8, 100):
        lengths = sorted((rng.randint(1, capacity) for _ in range(300)), reverse=True)
        bins, offsets = packing.best_fit_decreasing(lengths, capacity)
        left: dict[int, int] = {}
        for length, b, offset in zip(lengths, bins, offsets):
            fits = [v for v in left.values() if v >= length]
            assert left.get(b, capacity) == (min(fits) if fits else capacity)
            assert offset == capacity - left.get(b, capacity)
            left[b] = capacity - offset - length


def test_packed_sequences_are_gapless_and_few(docs, tokenizer):
    pieces = tokens.token_pieces(docs, tokenizer, end_id=0, length=256).cache()
    packed = packing.pack(pieces, 256).cache()
    assert packed.count() == pieces.count()
    places = defaultdict(list)
    for r in packed.collect():
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    total = pieces.agg(F.sum("length")).first()[0]
    assert len(places) <= 1.02 * total / 256 + 1
    sequences = packing.sequences(packed).collect()
    assert sum(r.n_tokens for r in sequences) == total and all(len(r.ids) == 4 * r.n_tokens for r in sequences)


def test_token_files_round_trip(spark, plain, ids, tokenizer):
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(plain, folder, tokenizer, end_id=2)
    start = 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    assert sorted(got) == sorted(ids)
    for doc_id in sorted(ids):
        r, want = got[doc_id], [*ids[doc_id], 2]
        assert (r.start, r.n_tokens, array("I", r.ids).tolist()) == (start, len(want), want)
        start += len(want)


def test_token_files_of_odd_tables(spark, docs, empty, tokenizer):
    for table in (docs, empty):
        folder = new_folder(spark, "tokens")
        token_files.write_token_files(table, folder, tokenizer, end_id=2)
        got = token_files.read_token_files(spark, folder).collect()
        assert sorted(str(r.doc_id) for r in got) == sorted(str(r.doc_id) for r in table.select("doc_id").collect())


def place(rows, shards=6, tolerance=0.01):
    return sharding.shard_by_bytes(rows, F.col("bytes"), F.col("text"), F.col("doc_id"), shards, tolerance)


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, empty):
    rows = docs.select("doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("bytes")).where("bytes < 5000")
    got = place(rows).collect()
    assert len(got) == rows.count()
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
        shards[r.text].add(r.shard)
    assert sorted(sizes) == list(range(6))
    assert max(sizes.values()) - min(sizes.values()) < 2 * 5000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 5
    assert place(empty.select("doc_id", "text", F.lit(1).alias("bytes"))).count() == 0


def test_one_text_fills_many_shards(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"), F.lit(10).alias("bytes"))
    sizes = [r["count"] for r in place(rows, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 10


def fill(sizes, weights, repeats):
    """Targets by giving each source its share and dealing out the excess again, as long as there is any."""
    total, full = sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        free = {s: w for s, w in weights.items() if s not in full}
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: repeats * sizes[s] for s in free if share[s] > repeats * sizes[s] + 1e-9}
        if not over:
            return full | share
        full |= over


def test_mix_meets_its_targets(plain, rows):
    got = mixing.mix(plain).collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = fill(sizes, {s: 1 + k % 3 for k, s in enumerate(order)}, 3)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], rel_tol=1e-9)
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] += r.taken
    assert {r.doc_id: r.size for r in got} == {r[0]: len(words(r[1])) for r in rows}
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.05 * target, (source, taken[source], target)
    assert sorted(got) == sorted(mixing.mix(plain.repartition(3)).collect())


def test_targets_with_many_full_sources(spark):
    sizes = {f"s{k:02}": (k * 37 % 11) * 100 + 1 for k in range(12)}
    weights = {s: float(1 + k % 3) for k, s in enumerate(sorted(sizes))}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    for repeats in (2, 3, 50):
        got = {r.source: r.target for r in mixing.targets(table, repeats).collect()}
        want = fill(sizes, weights, repeats)
        assert all(math.isclose(got[s], want[s], rel_tol=1e-9) for s in sizes)


def test_mix_of_odd_tables(docs, empty):
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(empty).count() == 0


LICENSED = [
    (1, "Intro.\nReleased under the MIT License. under  the\nmit-license"), (2, "Apache License, Version 2.0, apache license version 2"),
    (3, "CC BY-NC 4.0"), (4, None), (5, "under the mit licenses"), (6, "This work is licensed under the GNU General Public License, version 3."),
    (7, "Permission is granted free of charge, to any person obtaining copy of this software"), (8, "ünder the mit license éunder the mit license"),
    (9, "license " * 50), (10, "cc by nc cc by nc cc by\nnc"), (11, "")]


def test_license_phrases_and_templates(spark, empty):
    table = spark.createDataFrame([*LICENSED, LICENSED[0]], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(table).collect()}
    for doc_id, text in LICENSED:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split()]
        r = got[doc_id]
        assert (r.n_words, r.n_base) == (len(w), len(hits))
        assert (r.first_word, r.last_word) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert r.base_labels == ",".join(sorted({h for _, h in hits}))
        best, labels = 0.0, {h for _, h in hits}
        for line in (text or "").split("\n"):
            held = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.lower()))
            for template, label in licenses.TEMPLATES.items():
                share = len(held & set(template.split())) / len(set(template.split()))
                if share >= licenses.THRESHOLD - 1e-9:
                    best, labels = max(best, share), labels | {label}
        assert r.labels == ",".join(sorted(labels)) and math.isclose(r.score, 1.0 if hits else best)
    assert got[7].labels == "mit" and got[6].labels == "gpl-3"
    assert licenses.scan(table).count() == len(LICENSED) + 1
    assert licenses.scan(empty).count() == 0


WRAPPED = {
    "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by",
    "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
    "mpl-2": " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"}


def test_license_statements_over_several_lines(spark):
    rng = random.Random(3)
    texts = [*WRAPPED.values()]
    for template in [*licenses.TEMPLATES] * 4:
        # Made-up statements: a template with words lost, added and broken into lines.
        w = [v for word in template.split() for v in ([word] if rng.random() < 0.9 else ["other"] * rng.randint(0, 4))]
        texts.append("before " * rng.randint(0, 30) + "".join(v + rng.choice("  \n") for v in w) + "after " * rng.randint(0, 30))
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [(got[k].labels, got[k].score) for k in range(len(WRAPPED))] == [(label, 1.0) for label in WRAPPED]
    sets = [(set(t.split()), label) for t, label in licenses.TEMPLATES.items()]
    for doc_id, text in enumerate(texts):
        w = re.findall("[a-z0-9]+", text.lower())
        blocks = [set(re.findall("[a-z0-9]+", line.lower())) for line in text.split("\n")] + [set(w[i:i + licenses.RUN]) for i in range(len(w))]
        enough = [(len(b & t) / len(t), label) for b in blocks for t, label in sets
                  if len(b & t) / len(t) >= licenses.THRESHOLD - 1e-9 and all(t - o <= b for o, _ in sets if o < t)
                  and not any(o - t <= b for o, _ in sets if o > t)]
        enough += [(1.0, label) for notice, label in licenses.NOTICES.items() if f" {notice} " in f" {' '.join(w)} "]
        r = got[doc_id]
        assert set(r.labels.split(",")) - {""} == {label for _, label in enough} | set(r.base_labels.split(",")) - {""}
        assert math.isclose(r.score, 1.0 if r.n_base else max(enough, default=(0.0,))[0])


#: Statements as they stand in published works, with the one license that each names.
CREATIVE_COMMONS = [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0\nInternational License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This work is licensed under a\nCreative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "cc-by-nc-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "cc-by-nc-nd"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "cc-by-nd"),
    ("This work is shared by its attribution to an international commons.", "")]


def test_related_licenses_are_told_apart(spark):
    long = "word " * 3000 + CREATIVE_COMMONS[2][0] + " word" * 3000
    texts = [*(t for t, _ in CREATIVE_COMMONS), CREATIVE_COMMONS[0][0] + "\n" + CREATIVE_COMMONS[1][0], long]
    got = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [got[k] for k in range(len(texts))] == [*(label for _, label in CREATIVE_COMMONS), "cc-by,cc-by-sa", "cc-by-sa"]


def test_short_license_notices(spark):
    texts = ["Text.\nAll rights reserved.", "ALL RIGHTS\n * RESERVED", "overall rights reserved", "all rights reservedé", "all the rights reserved"]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert [(got[k].labels, got[k].score, got[k].n_base) for k in range(len(texts))] == [("all-rights-reserved", 1.0, 0)] * 2 + [("", 0.0, 0)] * 3


def repeated(w):
    seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    return len({k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)})


def test_quality_measures(docs, spark, empty):
    labels = spark.createDataFrame([(k * 3 + 1, k % 2) for k in range(80)], "doc_id long, quality int")
    for r in quality.judge(docs, labels).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text, w = r.text or "", words(r.text)
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated(w))
        assert r.base_failed == (len(w) < 20 or 100 * repeated(w) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    assert quality.judge(docs, labels.limit(0)).count() == docs.count()
    assert quality.judge(empty, labels).count() == 0


def test_line_field_learns_runs_and_decodes_the_best_path():
    rng = np.random.default_rng(2)
    sequences = []
    for k in range(200):
        features = np.zeros((rng.integers(1, 9), quality.FEATURES))
        features[:, 0], features[:, 1] = 1, (k % 2) * 0.4 + rng.random(len(features)) * 0.6
        sequences.append((features, np.full(len(features), k % 2)))
    field = quality.fit_field(sequences)
    assert np.mean([(field.labels(f) == g).mean() for f, g in sequences]) > 0.85
    for features, _ in sequences[:40]:
        def score(path):
            return sum(features[t] @ field.weights[:, y] for t, y in enumerate(path)) + sum(field.moves[a, b] for a, b in zip(path, path[1:]))

        paths = [[n >> t & 1 for t in range(len(features))] for n in range(1 << len(features))]
        assert math.isclose(score(list(field.labels(features))), max(map(score, paths)), abs_tol=1e-9)


def test_single_boilerplate_lines_inside_content_are_found():
    # Made-up lines: sentences, and the menus and banners of a web page.
    rng = random.Random(6)
    words_ = "river stone under light walked slowly market letter morning garden answer window".split()

    def sentence():
        return (" ".join(rng.choices(words_, k=rng.randint(8, 20))).capitalize() + ".").encode()

    def banner():
        return " | ".join(rng.choices(["HOME", "LOGIN", "CART", "SHARE", "NEXT >>", "$$$"], k=rng.randint(3, 6))).encode()

    def rows_of(lines):
        return quality.document_lines(b"\n".join(lines))[0]

    known = [(rows_of([(sentence if k % 2 else banner)() for _ in range(rng.randint(3, 12))]), k % 2) for k in range(200)]
    field = quality.fit_field(quality.splice(known))
    for _ in range(100):
        kinds = [1] * rng.randint(4, 12)
        kinds[rng.randrange(len(kinds))] = 0
        assert list(field.labels(rows_of([(sentence if k else banner)() for k in kinds]))) == kinds


def kneser_ney(words: dict[str, int]):
    """Plain version of the character model: the chance of a character after a context, by its definition."""
    grams = [Counter(), *(Counter() for _ in range(language.ORDER))]
    for word, times in words.items():
        text = f" {word} "
        for end in range(1, len(text)):
            for n in range(1, min(end + 1, language.ORDER) + 1):
                grams[n][text[end - n + 1:end + 1]] += times
    for n in range(1, language.ORDER):
        before = Counter(g[1:] for g in grams[n + 1])
        grams[n] = Counter({g: before[g] if g in before and (n == 1 or g[0] != " ") else c if n > 1 else 1 for g, c in grams[n].items()})

    def chance(context: str, char: str) -> float:
        n = len(context) + 1
        lower = chance(context[1:], char) if context else 1 / (len(grams[1]) + 1)
        own = {g[-1]: c for g, c in grams[n].items() if g[:-1] == context}
        if not own:
            return lower
        once, twice = (sum(c == k for c in grams[n].values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total = sum(own.values())
        return max(own.get(char, 0) - discount, 0) / total + discount * len(own) / total * lower

    return chance


def test_character_models_equal_their_definition(spark):
    texts = {"aa": {"banana": 3, "bandana": 1, "nab": 2, "a": 4}, "bb": {"ｂö": 2, "x": 1}}
    rows = [(lang, " ".join([w] * n)) for lang, own in texts.items() for w, n in own.items()]
    models = language.open_models(*language.train(spark.createDataFrame([*rows, (None, "left out")], "lang string, text string")))
    assert set(models) == set(texts)
    for lang, words in texts.items():
        chance = kneser_ney(words)
        alphabet = sorted({c for w in words for c in w} | {" ", "?"})
        for context in ("", " ", "an", " b", "ban", "nan", "xyz", "naz", "ｂ", " ｂö"):
            keys = np.array([sum(ord(c) << 16 * k for k, c in enumerate(reversed(context + char))) for char in alphabet], np.uint64)
            got = models[lang].probability(keys, np.full(len(keys), len(context) + 1))
            assert np.allclose(got, [chance(context, char) for char in alphabet])
            assert math.isclose(sum(got), 1, rel_tol=1e-6)


def test_numbers_are_not_letters():
    assert language.words_of("½ ² Ⅷ ① 12 _ word½word é") == ["word", "word", "é"]


def test_languages_of_held_out_documents(docs, empty):
    got = language.identify(docs).join(docs.select("doc_id", "text", "lang").distinct(), "doc_id").collect()
    right = total = 0
    for r in got:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred in ("aa", "bb")) == has_letter and (has_letter or (r.lang_pred == "und" and r.rejected))
        if r.held_out and r.doc_id < 10_000:
            total, right = total + 1, right + (r.lang_pred == r.lang)
            assert not r.rejected
    assert total > 40 and right / total >= 0.95
    assert language.identify(docs).count() == docs.count()
    assert language.identify(empty).count() == 0
