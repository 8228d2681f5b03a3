"""The text operators applied to the ``documents`` table of a folder, with production settings.

Each function takes ``(spark, data_dir)`` and reads every row and the whole of every text. Where an operator returns texts,
token ids or files, the query returns checksums of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import exact, infilling, language, licenses, minhash, mixing, packing, phrases, quality, sharding, simhash, spelling, token_files, tokens
from fareline.llm.common import stored
from fareline.session import new_folder
from fareline.sources import table_path

SEQUENCE_LENGTH = 2048
SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary(file: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """All documents cut and packed into sequences of 2,048 tokens, id 0 after each: one row per piece, with its checksum."""
    pieces = tokens.token_pieces(docs, vocabulary(), end_id=0, length=SEQUENCE_LENGTH)
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), SEQUENCE_LENGTH)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return packed_pieces(_table(spark, data_dir))


def tokenise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and state each document's place, length and checksum."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir), folder, vocabulary(), end_id=2)
    return token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept; the line model learns from the ``labels`` table."""
    return quality.judge(_table(spark, data_dir), _table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents, and a digest of what remains."""
    return phrases.remove_repeated(_table(spark, data_dir), window=13).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan(_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word runs are linked by at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir), shingle=4, radius=4)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Equal texts among ``docs``, found with a new digest index."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_folder(spark, "digest-index")
    index = exact.open_index(spark, folder.rsplit("/", 1)[-1].replace("-", "_"), folder, buckets)
    return exact.deduplicate(docs, index, buckets)


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each that stays."""
    return exact_duplicates(_table(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix in which the sources weigh 1, 2, 3 in turn."""
    return mixing.mix(_table(spark, data_dir), weights=(1.0, 2.0, 3.0), max_repeats=3).drop("copies")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by models of the documents that are not held out."""
    return language.identify(_table(spark, data_dir))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of near equal bytes, equal texts together, and each document's slot in its shard."""
    text = F.col("text").cast("binary")
    rows = _table(spark, data_dir).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = sharding.shard_by_bytes(rows, F.col("size"), F.col("text_hash"), F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-middle output, and a digest of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, data_dir), percent=50, suffix_first=80, seed=42)
    restored = infilling.restored(F.col("output"), F.col("form"))
    return made.withColumn("output_sha256", F.sha2("output", 256)).withColumn("restored_sha256", F.sha2(restored, 256)).drop("output")


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of six letters or more that occurs at least five times, with the spelling that it is a variant of."""
    return spelling.spelling_variants(_table(spark, data_dir), min_length=6, min_count=5, times=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their 4-word runs, and the one of each that stays."""
    return minhash.near_duplicates(_table(spark, data_dir), shingle=4, percent=80)
