"""Read the four input tables of a folder with their explicit schemas.

Each table is one Parquet dataset named after it inside ``tables``.
Reading with a declared schema means no inference pass over the data and
a stable column set even when a file carries extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease import schemas


def _read(spark: SparkSession, tables: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{tables.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The raw ball-by-ball feed (``ball_feed``)."""
    return _read(spark, tables, "ball_feed", schemas.FEED_SCHEMA)


def read_team_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Submitted batting and bowling orders (``team_sheets``)."""
    return _read(spark, tables, "team_sheets", schemas.TEAM_SHEET_SCHEMA)


def read_batting_careers(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped batting careers, every field text (``batting_careers``)."""
    return _read(spark, tables, "batting_careers", schemas.BATTING_CAREER_SCHEMA)


def read_bowling_careers(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped bowling careers, every field text (``bowling_careers``)."""
    return _read(spark, tables, "bowling_careers", schemas.BOWLING_CAREER_SCHEMA)
