"""Helpers shared by the text operators: words, stored intermediate tables and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import new_folder

#: A word is a run of anything but the ASCII blanks: space, tab, line feed, vertical tab, form feed, return.
#: ``bytes.split()`` cuts UTF-8 text at the same places.
WORD = r"[^ \t-\r]+"

#: Text bytes that a task turns into Python objects at a time.
CHUNK_BYTES = 4_000_000


def word_count(text: Column) -> Column:
    """Number of words of a text as a bigint; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back, so that later steps do not compute it again.

    The table outlives lost executors. Its rows keep their values even where ``df`` numbers rows as they come.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(docs: DataFrame, *columns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id, the text and ``columns``, the first two as ``doc_id`` (bigint) and ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *columns)


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES, text_col: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of the batches with their texts as UTF-8 bytes, about ``size`` bytes of text (or one text) each."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        start, held = 0, 0
        for i, n in enumerate(sizes):
            if i > start and held + n > size:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += n
        if start < len(sizes):
            yield batch.slice(start), texts.slice(start).to_pylist()
