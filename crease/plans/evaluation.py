"""Which model to trust, and whether segments last: jobs that compare years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators import careers as C
from crease.operators import clustering as K
from crease.operators import deliveries as D
from crease.operators import evaluation as E
from crease.plans import matchups as M
from crease.plans import models
from crease.plans.segments import K_SEGMENTS, MAX_ROUNDS, ROLE, SEED, TOLERANCE
from crease.schemas import OUTCOMES
from crease.session import keep, scratch_folder
from crease.sources.tables import read_feed

SEASON = ("season",)


def backtest_outcome_models(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of both models, trained on all earlier years, on the latest year's deliveries.

    Segments come from the whole career tables, everything else from training deliveries alone.
    """
    earlier, latest = D.latest_year_apart(keep(spark, D.dated_deliveries(read_feed(spark, tables)), "dated"))
    training = D.modelled_deliveries(earlier)
    shares = training.agg(*[F.try_divide(F.count_if(F.col("outcome") == o), F.count("*")) for o in OUTCOMES]).first()
    by_segment = models.train_segment_model(training, *M.segments_by_role(spark, tables))
    by_factor = models.train_factor_model(training)
    return E.compare_models(
        D.modelled_deliveries(latest), list(shares), by_factor.pairs, by_segment.clusters, by_segment.bat, by_segment.bowl, by_factor.factors
    )


def season_points(feed: DataFrame) -> DataFrame:
    """Segmentable players of every season: season, role, player and the figures of that season alone."""
    dated = keep(feed.sparkSession, D.dated_deliveries(feed).withColumnRenamed("year", "season"), "dated")
    bat = C.batting_features(C.batting_from_feed(dated, SEASON), SEASON).withColumn("role", F.lit("bat"))
    bowl = C.bowling_features(C.bowling_from_feed(dated, SEASON), SEASON).withColumn("role", F.lit("bowl"))
    return bat.unionByName(bowl).filter(F.col("features").isNotNull())


def write_season_segments(points: DataFrame, out: str) -> None:
    """Segment the players of one season after the other and write them to ``out``/season=<year>.

    ``points`` is a written table.  A role's first season starts from the hashed centres,
    each later one from the final centres of the season before, so that a segment number
    keeps its meaning.  Only centres come to the driver.
    """
    centres: K.Centres = {}
    for (season,) in points.select("season").distinct().orderBy("season").collect():
        players = points.filter(F.col("season") == season).drop("season")
        roles = {(r,) for (r,) in players.select("role").distinct().collect()}
        new = [r for (r,) in roles - centres.keys()]
        if new:
            centres |= K.centres_from_rows(K.seed_centres(players.filter(F.col("role").isin(new)), ROLE, K_SEGMENTS, SEED), ROLE)
        fitted, _ = K.fit(players, ROLE, {r: centres[r] for r in roles}, TOLERANCE, MAX_ROUNDS)
        K.assign(players, ROLE, fitted).select("role", "player", "cluster").write.parquet(f"{out}/season={season}")
        centres |= fitted


def segment_changes(segments: DataFrame) -> DataFrame:
    """Per role and season: players, those also segmented in the role's season before, and those that changed."""
    # One row per role and season.
    seasons = segments.select("role", "season").distinct()
    before = seasons.withColumn("before", F.lag("season").over(Window.partitionBy("role").orderBy("season")))
    earlier = segments.select("role", "player", F.col("season").alias("before"), F.col("cluster").alias("earlier"))
    followed = segments.join(F.broadcast(before), ["role", "season"]).join(earlier, ["role", "player", "before"], "left")
    counts = followed.groupBy("role", "season").agg(
        F.count("*").alias("players"), F.count("earlier").alias("returning"), F.count_if(F.col("earlier") != F.col("cluster")).alias("changed")
    )
    return counts.withColumn("changed_share", F.try_divide(F.col("changed").cast("double"), F.col("returning")))


def segment_drift_by_season(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Share of players who change segment from season to season; the segments are written to ``out``."""
    folder = out or scratch_folder(spark, "season-segments")
    points = keep(spark, season_points(read_feed(spark, tables)), "season-points")
    if points.isEmpty():
        return segment_changes(spark.createDataFrame([], "role string, player string, cluster int, season int"))
    write_season_segments(points, folder)
    return segment_changes(spark.read.schema("role string, player string, cluster int, season int").parquet(folder))
