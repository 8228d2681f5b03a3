"""Fill-in-middle output against a plain version of the same rules, and back to the text."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from fareline.llm import infilling

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_follows_the_rules_and_restores_the_text(spark, docs, rows):
    extra = spark.createDataFrame([(k, t) for k, t in enumerate(["<P> a", "a<", "S> b", "P>M> c <", "x" * 100_000 + " y", "\n\n"] * 8, 20_000)], "doc_id long, text string")
    table = docs.select("doc_id", "text", F.lit("x").alias("output"), F.lit(1).alias("n")).unionByName(extra, allowMissingColumns=True)
    made = infilling.fill_in_middle(table)
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    texts = table.select("doc_id", "text").collect()
    assert sorted(((r.doc_id or -1, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in got)) == sorted(
        (i or -1, n, form, p or 0, m or 0, out) for i, (n, form, p, m, out) in ((i, expected(i, t)) for i, t in texts))
    assert sorted((r.doc_id or -1, r.back) for r in got) == sorted((i or -1, t or "") for i, t in texts)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_and_marks_can_be_chosen(spark, plain):
    marks = ("[pre|", "(suf+", "^mid$")
    made = infilling.fill_in_middle(plain, percent=100, suffix_first=0, seed=1, marks=marks)
    back = made.select("doc_id", "form", infilling.restored(F.col("output"), F.col("form"), marks).alias("text")).collect()
    assert {r.form for r in back if r.text} == {"psm"}
    assert {(r.doc_id, r.text) for r in back} == {(r.doc_id, r.text or "") for r in plain.collect()}


def test_no_documents_give_no_rows(empty):
    assert infilling.fill_in_middle(empty).collect() == []
