"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and writes its own result, so a stopped run can go on from the
last table. All but the last return the columns of ``documents``; the last returns the packed pieces.

Documents may have further columns of any name. Texts may be NULL, empty or repeated. A row without an id is judged like others
and stands for all rows without one. No documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import exact, language, mixing, queries, simhash
from fareline.llm.common import stored
from fareline.sources import table_path


def _as_one(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, so that no column of the documents can clash with those of a stage."""
    return docs.select(F.struct("*").alias("doc"))


def _kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids`` (column doc_id). A missing id counts as a value; rows of one id go together."""
    return _as_one(docs).join(ids, F.col("doc.doc_id").eqNullSafe(ids["doc_id"]), "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that no language model accepts, those without a letter among them."""
    return _kept(docs, language.identify(docs).where(~F.col("rejected")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text. If its row is repeated, one of them stays."""
    kept = queries.exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    rows = _as_one(docs).withColumn("digest", exact.text_digest(F.col("doc.text"))).withColumn("id", F.col("doc.doc_id"))
    same = rows["id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("doc.*")


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates. Texts without words are one group."""
    return _kept(docs, simhash.near_duplicates(docs, shingle=4, radius=4).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources holds it."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = _as_one(docs).join(copies, F.col("doc.doc_id").eqNullSafe(copies["doc_id"]))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return queries.packed_pieces(docs)


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("source_mix", weighted_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
