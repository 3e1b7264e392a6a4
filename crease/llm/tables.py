"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.session import keep

__all__ = ["keep", "read_table", "shuffle_width"]


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the cluster's work."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
