"""Fill-in-middle form of documents: a model that reads prefix and suffix learns to write the middle.

A text is a repetition of units, each a word with the blanks before it, or the blanks at the end. One full match of the
repeated unit keeps the end of every repetition, so that a single call gives the number of units and both cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")

#: Possessive repetition: no state for going back is kept, however long the text.
UNITS = regex.compile(r"([ \t-\r]*+[^ \t-\r]++|[ \t-\r]++)*+")

OUTPUT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def unit_ends(text: str) -> list[int]:
    """Where each unit of ``text`` ends, in code points."""
    return UNITS.fullmatch(text).ends(1)


def _draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2^32 from a digest of the seed and the id; a missing id counts as an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, marks: tuple[str, str, str] = MARKS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    Of 100 documents, ``percent`` are cut at two random places between units. Of these, ``suffix_first`` in a hundred have
    form ``spm`` (suffix, prefix, middle), the others ``psm`` (prefix, suffix, middle). All others are ``plain``: the output
    is the text and the lengths are NULL. The id and ``seed`` decide, so repeated rows give equal results.

    A NULL text counts as empty. Empty texts and texts that contain a mark stay plain. An empty table gives no rows.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            rows = []
            for doc_id, data, (first, second, to_cut, order) in zip(part["doc_id"].to_pylist(), texts, part["draws"].to_pylist()):
                text = (data or b"").decode()
                ends = unit_ends(text)
                n = len(ends)
                if not text or to_cut % 100 >= percent or any(m in text for m in marks):
                    rows.append((doc_id, n, "plain", None, None, text))
                    continue
                start, stop = (([0] + ends)[k] for k in sorted((first % (n + 1), second % (n + 1))))
                prefix, middle, suffix = marks[0] + text[:start], marks[2] + text[start:stop], marks[1] + text[stop:]
                form = "spm" if order % 100 < suffix_first else "psm"
                pieces = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
                rows.append((doc_id, n, form, start, stop - start, "".join(pieces)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OUTPUT)], schema=OUTPUT)

    return documents(docs, id_col=id_col, text_col=text_col).withColumn("draws", _draws(F.col("doc_id"), seed)).mapInArrow(
        transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``.

    A cut text holds no mark, so the marks in the output are the three that were added.
    """
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
