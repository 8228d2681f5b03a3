"""Writers for job outputs, and reuse of a stored result."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareline.session import new_folder

log = logging.getLogger(__name__)

#: How CSV files are written and read: quotes within a text are doubled, and quoted texts may hold line breaks.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store as Parquet, replacing what was at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored below the shared folder and read back, so that several later steps compute it once."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Store as one CSV folder with a header line per part file. Texts keep their outer blanks, times their microseconds."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Store one value per line, in the frame's order (part files are in order)."""
    df.select(column).write.mode("overwrite").text(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, in any store that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Columns of the Parquet table at ``path``, or ``None`` when there is none or its writing never ended."""
    if not exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.parquet(path).columns


def materialize(spark: SparkSession, path: str, required: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """Reuse the table stored at ``path`` when it has the ``required`` columns, else rebuild and overwrite it."""
    cols = stored_columns(spark, path)
    if cols is not None and all(c in cols for c in required):
        log.info("reusing stored result at %s", path)
        return spark.read.parquet(path)
    if cols is not None:
        log.warning("stored result at %s lacks %s; rebuilding", path, [c for c in required if c not in cols])
    write_parquet(build(), path)
    return spark.read.parquet(path)
