"""The stages from raw documents to packed sequences, each by itself and in a row."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fareline.llm import simhash

#: Names that stages or operators use for columns of their own.
CLASHING = ["_digest", "digest", "doc", "id", "copies", "kept", "component_id", "_chosen", "rejected"]


@pytest.fixture(scope="module")
def clashing(docs):
    return docs.select("*", *(F.lit("own").alias(c) for c in CLASHING)).cache()


def bare(text: str | None) -> str:
    return re.sub(r"[ \t-\r]", "", text or "")


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_return_rows_of_the_documents(spark, clashing, empty, name, stage):
    got = stage(spark, clashing, "")
    assert got.columns == clashing.columns
    rows = Counter(map(tuple, clashing.collect()))
    assert set(map(tuple, got.collect())) <= set(rows)
    assert stage(spark, empty, "").collect() == []


def test_documents_without_letters_go(spark, clashing):
    kept = {r.doc_id for r in pipeline.known_language(spark, clashing, "").collect()}
    for r in clashing.collect():
        if not any(c.isalpha() for c in r.text or ""):
            assert r.doc_id not in kept
        elif r.lang and r.doc_id and r.doc_id < 10_000:
            assert r.doc_id in kept


def test_one_document_of_each_text_stays(spark, clashing):
    kept = [bare(r.text) for r in pipeline.distinct_texts(spark, clashing, "").collect()]
    assert sorted(kept) == sorted({bare(r.text) for r in clashing.collect()})


def test_one_document_of_each_group_stays(spark, plain):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(plain, 4, 4).collect()}
    kept = [r.doc_id for r in pipeline.distinct_contents(spark, plain, "").collect()]
    assert sorted(kept) == sorted(set(groups.values()))


def test_all_stages_in_a_row(spark, plain, tmp_path):
    plain.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    known = {r.doc_id for r in plain.collect()}
    assert pieces and {p.doc_id for p in pieces} <= known
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048
