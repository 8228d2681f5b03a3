"""Cleaning, hourly demand and weather enrichment over trip files as they arrive.

Each feed is read as a file stream with its fixed raw schema, cleaned with the same expressions
as the batch job (month filter, completeness rule, unified columns), and written by a streaming
query whose checkpoint records which files each micro-batch took. A job stopped at any point and
started again with the same checkpoint continues with the files it has not committed, so every
row lands exactly once; rows outside the month are dropped however late their file arrives.

The jobs run with ``availableNow``: they take every file present at start (in several bounded
micro-batches when ``max_files_per_trigger`` is set), then stop. Run them on a schedule, or pass
``available_now=False`` for a continuously running query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.operators import clean
from fareline.operators import weather as wx
from fareline.session import new_folder
from fareline.sources.feeds import FEED_SCHEMAS, FEEDS, SERVICES, is_folder, read_table, table_path

# A stream source: the folder to watch and an optional file-name pattern within it.
Source = tuple[str, str | None]

INGEST_COLUMNS = ["service", "trip_id", "pickup_ts", "dropoff_ts", "pu_id", "do_id", "trip_distance", "total_amount"]
ENRICHED_COLUMNS = ["service", "trip_id", "pickup_ts", "trip_date", "trip_hour", "temp", "precip", "snow",
                    "visibility", "conditions"]
HOURLY_KEYS = ["service", "trip_date", "trip_hour"]


def table_sources(spark: SparkSession, data_dir: str, services=SERVICES) -> dict[str, Source]:
    """Sources for a folder holding each feed as ``<table>.parquet``, one file or a folder of part files.

    A feed that is missing raises an error: a stream over no file would end without one, and without rows.
    """
    paths = {s: table_path(data_dir, FEEDS[s].table) for s in services}
    return {s: (path, None) if is_folder(spark, path) else (data_dir, f"{FEEDS[s].table}.parquet") for s, path in paths.items()}


def landing_sources(landing_dir: str, services=SERVICES) -> dict[str, Source]:
    """Sources for a landing folder with one sub-folder per feed table, into which files arrive."""
    return {s: (f"{landing_dir.rstrip('/')}/{FEEDS[s].table}", None) for s in services}


def feed_stream(spark: SparkSession, service: str, source: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw files of one feed as a stream with the feed's fixed schema."""
    path, pattern = source
    reader = spark.readStream.schema(FEED_SCHEMAS[service])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def cleaned_stream(spark: SparkSession, sources: Mapping[str, Source], max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned trips of every feed in ``sources`` as one stream with a ``service`` column."""
    frames = [clean.clean_feed(feed_stream(spark, s, src, max_files_per_trigger), s) for s, src in sources.items()]
    return clean.union_services(frames)


def _start(writer, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_clean_ingest(spark: SparkSession, sources: Mapping[str, Source], out_path: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append cleaned trips to the Parquet table at ``out_path`` (partitioned by service).

    The file sink commits each micro-batch in its own log, so readers of ``out_path`` see only
    whole batches, and a replayed batch after a failure is not added twice.
    """
    trips = cleaned_stream(spark, sources, max_files_per_trigger)
    writer = trips.writeStream.format("parquet").option("path", out_path).partitionBy("service").outputMode("append")
    return _start(writer, checkpoint_path, available_now)


def start_weather_enrich(spark: SparkSession, sources: Mapping[str, Source], weather: DataFrame, out_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append cleaned trips with their pickup hour's weather to ``out_path``.

    ``weather`` is the parsed hourly table (static); it is joined by broadcast after a size check,
    so trips never shuffle. A trip whose hour has no weather keeps NULL weather; an hour delivered
    twice gives two rows, as in the batch merge.
    """
    merged = wx.join_weather(cleaned_stream(spark, sources, max_files_per_trigger), weather).select(*ENRICHED_COLUMNS)
    writer = merged.writeStream.format("parquet").option("path", out_path).partitionBy("service").outputMode("append")
    return _start(writer, checkpoint_path, available_now)


def _hourly_writer(counts_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch gives the new running totals of the hours it touched. Writing them under
        # their batch id makes a replayed batch overwrite its own earlier attempt.
        batch.write.mode("overwrite").parquet(f"{counts_path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_hourly_demand(spark: SparkSession, sources: Mapping[str, Source], counts_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Maintain trips per service, date and pickup hour in the state store; log updates to ``counts_path``.

    No watermark: a late December trip still adds to its hour. The state holds one row per
    (service, date, hour), so it stays small however many trips arrive.
    """
    trips = cleaned_stream(spark, sources, max_files_per_trigger)
    counts = trips.groupBy(F.col("service"), F.to_date("pickup_ts").alias("trip_date"),
                           F.hour("pickup_ts").alias("trip_hour")).agg(F.count(F.lit(1)).alias("trips"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_hourly_writer(counts_path))
    return _start(writer, checkpoint_path, available_now)


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Current hourly counts: per key, the total written by the latest batch that touched it."""
    log = read_table(spark, counts_path, "parquet")
    if log is None:  # no batch has run yet
        return spark.createDataFrame([], "service string, trip_date date, trip_hour int, trips bigint")
    latest = Window.partitionBy(*HOURLY_KEYS).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(
        "service", "trip_date", F.col("trip_hour").cast("int").alias("trip_hour"), "trips")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def incremental_clean_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             checkpoint_path: str | None = None) -> DataFrame:
    """Clean the trip files present in ``data_dir`` into the appended table and return that table.

    Given the same ``out_path`` and ``checkpoint_path`` again, only files not yet taken are added.
    """
    out_path = out_path or new_folder(spark, "clean_ingest")
    checkpoint_path = checkpoint_path or f"{out_path}_checkpoint"
    _run(start_clean_ingest(spark, table_sources(spark, data_dir), out_path, checkpoint_path))
    return spark.read.parquet(out_path).select(*INGEST_COLUMNS)


def streaming_hourly_demand(spark: SparkSession, data_dir: str, counts_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Hourly trips per service from the trip files in ``data_dir``, maintained incrementally."""
    counts_path = counts_path or new_folder(spark, "hourly_counts")
    checkpoint_path = checkpoint_path or f"{counts_path}_checkpoint"
    _run(start_hourly_demand(spark, table_sources(spark, data_dir), counts_path, checkpoint_path))
    return read_hourly_counts(spark, counts_path)


def streaming_weather_enrich(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             checkpoint_path: str | None = None) -> DataFrame:
    """Trips from the files in ``data_dir`` with their weather, appended incrementally."""
    from fareline.plans.weather import weather_hours

    out_path = out_path or new_folder(spark, "weather_enriched")
    checkpoint_path = checkpoint_path or f"{out_path}_checkpoint"
    _run(start_weather_enrich(spark, table_sources(spark, data_dir), weather_hours(spark, data_dir), out_path,
                              checkpoint_path))
    return spark.read.parquet(out_path).select(*ENRICHED_COLUMNS)
