"""License scan: exact phrases, and an exact set-similarity join of text blocks with license templates.

A block names a license when it holds at least ``THRESHOLD`` of a template's distinct words. Blocks are the lines and, for
statements broken into several lines, all runs of ``RUN`` words. The join finds all such pairs without comparing every
block with every template: words are ranked by their frequency in the corpus, and a block that holds enough of a template
must share one of the template's rarest words, its prefix. The length and the position of the first shared word rule out
further pairs before the overlap is counted. Runs enter the join in overlapping stretches that hold every run whole; the
stretches that hold enough of a template are then searched for their best run.

Some statements extend others by a word, such as "sharealike". Where a block holds the extension, only the longer one counts.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import documents, stored

#: A word: letters and digits of ASCII, and anything beyond ASCII. A-Z are lower-cased after the cut.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words follow each other, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Short notices, found like phrases but not counted as such, with their labels.
NOTICES = {"all rights reserved": "all-rights-reserved"}

#: Characteristic statements of common licenses, with their labels.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": "cc-by-nc-nd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}
THRESHOLD = 0.8
#: Words of a run: those of the longest template.
RUN = max(len(t.split()) for t in TEMPLATES)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Places, in words from 0, where the phrase's words stand one after another."""
    parts = phrase.split()
    places = F.sequence(F.lit(0), F.size(words) - len(parts))
    found = F.filter(places, lambda i: reduce(lambda a, b: a & b, (F.get(words, i + k) == p for k, p in enumerate(parts))))
    return F.when(F.size(words) >= len(parts), found).otherwise(F.array().cast("array<int>"))


def _holds_any(text: Column, groups: list[list[str]]) -> Column:
    """A cheap test, before any word is taken apart: the lower-cased text contains all strings of one of the groups."""
    return reduce(or_, (reduce(and_, (text.contains(w) for w in g)) for g in groups))


def _word_ranks(docs: DataFrame) -> dict[str, int]:
    """Rank of the templates' words by the number of documents that hold them, rarest first; ties by name.

    There are as many counts as template words, whatever the corpus.
    """
    words = sorted({w for t in TEMPLATES for w in t.split()})
    counts = docs.select(F.array_intersect(F.split(F.lower("text"), GAP), F.array(*map(F.lit, words))).alias("found")).select(
        F.explode("found").alias("word")).groupBy("word").count().collect()
    held = {r["word"]: r["count"] for r in counts}
    return {w: k for k, w in enumerate(sorted(words, key=lambda w: (held.get(w, 0), w)))}


class Templates:
    """The templates as ranked word sets, with the part of each that a similar block cannot miss.

    A block that shares ``need`` of a template's words misses at most the others, so it holds one of the template's
    ``len - need + 1`` rarest words. ``own`` are the words that a template adds to one that it extends, without which a block
    does not name it; ``beyond`` lists, for each template that extends this one, the words that it adds.
    """

    def __init__(self, ranks: dict[str, int], threshold: float):
        self.ranks = ranks
        held = [{ranks[w] for w in text.split()} for text in TEMPLATES]
        self.sets = [(number, label, sorted(held[number]), math.ceil(threshold * len(held[number]) - 1e-9),
                      sorted({w for other in held if other < held[number] for w in held[number] - other}),
                      [sorted(other - held[number]) for other in held if other > held[number]])
                     for number, label in enumerate(TEMPLATES.values())]
        self.prefixes = [(number, rank, place) for number, _, held, need, *_ in self.sets
                         for place, rank in enumerate(held[:len(held) - need + 1])]
        rare = {rank for _, rank, _ in self.prefixes}
        self.rare_words = sorted(w for w, r in ranks.items() if r in rare)


def _ranked(words: Column, templates: Templates) -> Column:
    """The ranks of the words, in their order; NULL for a word of no template."""
    number = F.create_map(*(F.lit(x) for pair in templates.ranks.items() for x in pair))
    return F.transform(words, lambda w: F.try_element_at(number, w))


def similar_blocks(blocks: DataFrame, templates: Templates) -> DataFrame:
    """Set-similarity join of blocks (row, held: sorted distinct ranks, and any others) with the templates.

    One row for each block and template of which it holds enough: the columns of the block and of the template, and overlap.
    """
    spark = blocks.sparkSession
    # The templates are constants of this module, so both tables are tiny.
    prefixes = spark.createDataFrame(templates.prefixes, "template int, rank int, place int")
    sets = spark.createDataFrame(
        templates.sets, "template int, label string, ranks array<int>, need int, own array<int>, beyond array<array<int>>")
    pairs = (blocks.select("*", F.posexplode("held").alias("at", "rank"))
             .join(F.broadcast(prefixes), "rank").join(F.broadcast(sets), "template"))
    # From a shared word on, both sides must have enough words left: that is the filter by length and by position.
    # It may drop a pair at a later shared word, but never at the first.
    left = F.least(F.size("held") - F.col("at"), F.size("ranks") - F.col("place"))
    first = F.element_at(F.array_intersect("held", "ranks"), 1) == F.col("rank")
    return pairs.where(left >= F.col("need")).where(first).withColumn(
        "overlap", F.size(F.array_intersect("held", "ranks"))).where("overlap >= need").drop("at", "rank", "place")


def _names(held: Column) -> Column:
    """Whether a block that holds these ranks names the template rather than one that it extends or that extends it."""
    return (F.size(F.array_except("own", held)) == 0) & ~F.exists("beyond", lambda more: F.size(F.array_except(more, held)) == 0)


def similar_lines(docs: DataFrame, templates: Templates) -> DataFrame:
    """Every line of ``docs`` (row, text) that names a license: row, label, containment."""
    lines = docs.select("row", F.explode(F.split("text", "\n")).alias("block")).where(
        _holds_any(F.lower("block"), [[w] for w in templates.rare_words]))
    blocks = lines.select("row", F.array_sort(F.array_compact(_ranked(F.array_distinct(_words(F.col("block"))), templates))).alias("held"))
    return similar_blocks(blocks, templates).where(_names(F.col("held"))).select(
        "row", "label", (F.col("overlap") / F.size("ranks")).alias("containment"))


def similar_runs(docs: DataFrame, templates: Templates) -> DataFrame:
    """Every stretch of ``docs`` (row, text) with a run of ``RUN`` words that names a license: row, label, containment of the best.

    Runs do not end with a line. Each lies whole in one of the stretches of twice its length that begin every ``RUN`` words.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - RUN), F.lit(RUN))
    stretches = (docs.select("row", F.explode(F.array(_words(F.col("text")))).alias("words"))
                 .select("row", F.explode(F.transform(starts, lambda i: F.slice("words", i, 2 * RUN))).alias("words"))
                 .where(F.arrays_overlap("words", F.array(*map(F.lit, templates.rare_words))))
                 .select("row", _ranked(F.col("words"), templates).alias("words"))
                 .withColumn("held", F.array_sort(F.array_distinct(F.array_compact("words")))))
    # A run that begins with another word holds no more than the one that begins with its first word of the template.
    begins = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.array_contains("ranks", F.element_at("words", i)))
    runs = F.filter(F.transform(begins, lambda i: F.slice("words", i, RUN)), _names)
    best = F.array_max(F.transform(runs, lambda run: F.size(F.array_intersect(run, F.col("ranks")))))
    return similar_blocks(stretches, templates).withColumn("overlap", best).where("overlap >= need").select(
        "row", "label", (F.col("overlap") / F.size("ranks")).alias("containment"))


def notices(docs: DataFrame) -> DataFrame:
    """The notices that texts of ``docs`` (row, text) hold word for word: row, label, containment (always 1)."""
    low, letter = F.translate("text", _UPPER, _LOWER), WORD.removesuffix("+")
    found = F.array(*(F.when(_holds_any(low, [n.split()]) & low.rlike(f"(?<!{letter}){GAP.join(n.split())}(?!{letter})"), F.lit(label))
                      for n, label in NOTICES.items()))
    return docs.select("row", F.explode(F.array_compact(found)).alias("label"), F.lit(1.0).alias("containment"))


def scan(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of the phrases, ``first_word`` and ``last_word`` are the smallest and largest (NULL without
    any), ``base_labels`` their labels. ``labels`` adds those of the notices found and of the templates that a line or a run of
    words resembles. Labels are distinct, sorted and joined by commas, empty if there are none. ``score`` is 1 for a phrase or
    notice, else the best containment found, else 0. A NULL text is empty. Repeated rows are scanned one by one.
    """
    texts = documents(docs, id_col=id_col, text_col=text_col).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    templates = Templates(_word_ranks(texts), threshold)
    worth = _holds_any(F.col("low"), [*([w] for w in templates.rare_words), *(p.split() for p in (*PHRASES, *NOTICES))])
    rows = stored(texts.withColumn("low", F.lower("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(worth, F.col("text")).alias("text")), "license-candidates")
    candidates = rows.where("text IS NOT NULL")
    found = candidates.select("row", F.explode(F.transform(F.array(_words(F.col("text"))), lambda words: F.array(*(
        F.struct(F.lit(label).alias("label"), _phrase_starts(words, phrase).alias("starts")) for phrase, label in PHRASES.items())))).alias("hits"))
    base = found.select("row", F.inline("hits")).select("row", "label", F.explode("starts").alias("start")).groupBy("row").agg(
        F.count(F.lit(1)).alias("n_base"), F.min("start").cast("long").alias("first_word"), F.max("start").cast("long").alias("last_word"),
        F.collect_set("label").alias("base"))
    similar = similar_lines(candidates, templates).union(similar_runs(candidates, templates)).union(notices(candidates)).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    none = F.array().cast("array<string>")
    return rows.drop("text").join(base, "row", "left").join(similar, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(F.coalesce("base", none)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.coalesce("base", none), F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
