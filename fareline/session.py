"""Session helpers: a configured local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "fareline") -> SparkSession:
    """A local session with the settings the jobs assume: UTC session time, adaptive execution on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs that store intermediate tables, models or stream checkpoints write below it. A session
    on a local master without the setting gets a fresh folder of its own machine.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh folder on it is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by all executors")


def lasting_folder(spark: SparkSession) -> str:
    """The folder for results that later sessions use again: ``spark.checkpoint.dir`` itself.

    Spark gives each session a folder of its own below it. Without the setting, results last as long as the session.
    """
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_folder(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one run of a job."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
