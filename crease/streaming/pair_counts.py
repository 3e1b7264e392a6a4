"""Outcome counts per batter-bowler pair, kept current one arrival day at a time.

Two tables are stored, each with a folder per day.  ``lines`` remembers which outcome
each line of the feed counted for on that day; ``changes`` holds what the day changed
in the counts.  Applying a day reads the day's rows and the stored lines, never older
days of the feed: a correction takes back the outcome remembered for its line and adds
the new one, and a re-sent line changes nothing.  The counts are the sum of all changes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions import outcomes as O
from crease.session import keep

_KEY = "struct<batter: string, bowler: string, outcome: string>"
_LINES = f"match_id bigint, line_no int, counted {_KEY}, day date"
_CHANGES = "batter string, bowler string, outcome string, change bigint, day date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def counted_lines(feed: DataFrame) -> DataFrame:
    """The outcome that each ball line counts for after its last copy of a day; null if it isn't modelled."""
    balls = feed.filter(F.col("tag") == F.lit("ball")).withColumn("day", F.to_date("ingested_at"))
    last = balls.groupBy("match_id", "line_no", "day").agg(
        F.max(F.struct("ingested_at", "striker", "bowler", "wicket_kind", "runs_off_bat")).alias("b")
    )
    outcome = O.outcome(F.col("b.wicket_kind"), F.col("b.runs_off_bat"))
    named = last.select("match_id", "line_no", "day", F.col("b.striker").alias("batter"), F.col("b.bowler").alias("bowler"), outcome.alias("outcome"))
    key = F.struct("batter", "bowler", "outcome")
    counted = F.when(O.is_modelled(F.col("outcome"), F.col("batter"), F.col("bowler")), key)
    return named.select("match_id", "line_no", counted.alias("counted"), "day")


class PairCounts:
    """The stored counts below the folder ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def apply(self, rows: DataFrame) -> None:
        """Apply all feed rows of one or more whole arrival days.

        New days must come after the stored ones.  Applying a stored day again, say after
        a stop, replaces that day's folders by the same content.
        """
        spark = rows.sparkSession
        lines = keep(spark, counted_lines(rows), "day-lines")
        days = [r["day"] for r in lines.select("day").distinct().collect()]
        if not days:
            return
        stored = _read(spark, f"{self.root}/lines", _LINES)
        known = stored.filter((F.col("day") < F.lit(max(days))) & ~F.col("day").isin(days))
        known = known.join(lines.select("match_id", "line_no").distinct(), ["match_id", "line_no"], "left_semi")
        both = lines.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
        before = F.lag("counted").over(Window.partitionBy("match_id", "line_no").orderBy("day"))
        moves = F.array(F.struct(F.col("counted").alias("key"), F.lit(1).alias("by")), F.struct(F.col("before").alias("key"), F.lit(-1).alias("by")))
        moved = both.withColumn("before", before).filter("new").select("day", F.explode(moves).alias("m")).filter("m.key is not null")
        changes = moved.groupBy("day", "m.key").agg(F.sum("m.by").alias("change")).filter("change <> 0")
        changes = keep(spark, changes.select("key.*", "change", "day"), "day-changes")
        for name, table in (("changes", changes), ("lines", lines)):
            by_day = table.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            by_day.partitionBy("day").parquet(f"{self.root}/{name}")

    def table(self, spark: SparkSession, day=None) -> DataFrame:
        """batter, bowler, outcome, balls as they stood after ``day``, or after the last day."""
        changes = _read(spark, f"{self.root}/changes", _CHANGES)
        if day is not None:
            changes = changes.filter(F.col("day") <= F.lit(day))
        counts = changes.groupBy("batter", "bowler", "outcome").agg(F.sum("change").alias("balls"))
        return counts.filter(F.col("balls") != 0)
