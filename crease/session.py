"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "crease", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must write intermediate tables (round-trip exports, model
    state, streaming sinks) put them below this folder, so that they live
    on storage every executor can reach.  Raises when the session has no
    checkpoint folder; callers set one with
    ``spark.sparkContext.setCheckpointDir`` before running such jobs.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir or call setCheckpointDir")
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/crease-{label}-{uuid.uuid4().hex[:12]}"


def keep(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder below the checkpoint root and read back.

    For results that several steps read.  Unlike a cached table it outlives lost
    executors, and no later job can mistake it for newer data under the same path.
    """
    folder = scratch_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
