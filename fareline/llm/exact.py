"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to one row per distinct text,
an anti-join with the index leaves the texts that are new, and those are appended. The joins with the index merge
sorted buckets, so the index itself is never shuffled, however many batches it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.common import documents, stored


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text without its ASCII blanks; NULL counts as the empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", ""), 256)


def open_index(spark: SparkSession, name: str, folder: str, buckets: int) -> str:
    """Register the digest index kept in ``folder`` as table ``name``, creating it when the folder is new.

    ``buckets`` is fixed for the life of the index; size it so that one bucket of the final index fits a task.
    """
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256; new texts enter ``index``.

    Texts are equal when they agree without ASCII blanks. Of equal texts in the batch, the one with the most code
    points stays, then the smallest id (NULL first), then the first of repeated rows. A text that the index already
    holds keeps its earlier document: ``keep_id`` names that one and no document of the batch is ``kept``, unless it
    has that very id, so a batch that is run again gives the same result. ``group_size`` counts the batch's rows.
    An empty batch gives no rows and leaves the index as it is.
    """
    rows = stored(documents(docs, id_col=id_col, text_col=text_col).select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), text_digest(F.col("text")).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")), "digests")
    groups = rows.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), "doc_id", "row")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    spark = docs.sparkSession
    fresh = groups.join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    fresh.select("text_sha256", F.col("best.doc_id").alias("keep_id")).repartition(buckets, "text_sha256").write.insertInto(index)
    decided = groups.join(spark.table(index).hint("merge"), "text_sha256").select(
        "text_sha256", "keep_id", "group_size", F.col("best.row").alias("best_row"))
    # A text with very many copies makes one large partition of rows, which adaptive execution splits.
    return rows.join(decided, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row") == F.col("best_row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")
