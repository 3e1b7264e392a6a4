"""Matchup model jobs: the segment-tagged matchup table and its fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import deliveries as D
from crease.operators import probabilities as P
from crease.plans import segments as G
from crease.plans.feed import DELIVERIES_CTES, PAIR_COUNTS_CTE
from crease.plans.segments import KMEANS_CTES
from crease.schemas import PROB_COLUMNS
from crease.session import scratch_folder
from crease.sources import csv_files
from crease.session import keep
from crease.sources.tables import read_feed

MATCHUP_COLUMNS = ["bat_cluster", "bowl_cluster", "batter", "bowler", *PROB_COLUMNS]


def attach_clusters(pairs: DataFrame, bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Inner-join both players' segments; pairs where either has none are dropped."""
    b = bat.select(F.col("player").alias("batter"), F.col("cluster").alias("bat_cluster"))
    w = bowl.select(F.col("player").alias("bowler"), F.col("cluster").alias("bowl_cluster"))
    return pairs.join(b, "batter").join(w, "bowler")


def segments_by_role(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(batter segments, bowler segments) as (player, cluster), from one joint fit."""
    both = keep(spark, G.segments_of(spark, tables), "segments")
    bat = both.filter(F.col("role") == "bat").select("player", "cluster")
    bowl = both.filter(F.col("role") == "bowl").select("player", "cluster")
    return bat, bowl


def matchup_table(modelled: DataFrame, bat: DataFrame, bowl: DataFrame) -> DataFrame:
    """Supported pairs' PROBS tagged with both segments, in the matchup layout."""
    return attach_clusters(P.pair_probabilities(modelled), bat, bowl).select(*MATCHUP_COLUMNS)


def build_matchup_table(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries to the segment-tagged matchup table."""
    bat, bowl = segments_by_role(spark, tables)
    modelled = D.modelled_deliveries(D.deliveries(read_feed(spark, tables)))
    return matchup_table(modelled, bat, bowl)


def matchup_table_from_files(spark: SparkSession, tables: str, bat_path: str, bowl_path: str) -> DataFrame:
    """The matchup table with segments read from exported assignment files."""
    bat = csv_files.read_assignments(spark, bat_path)
    bowl = csv_files.read_assignments(spark, bowl_path)
    modelled = D.modelled_deliveries(D.deliveries(read_feed(spark, tables)))
    return matchup_table(modelled, bat, bowl)


def cluster_outcome_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Unweighted mean PROBS per segment pair: the fallback for unseen pairs."""
    return P.cluster_probabilities(build_matchup_table(spark, tables))


def weighted_cluster_outcome_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Ball-weighted PROBS per segment pair from the deliveries of its supported pairs."""
    bat, bowl = segments_by_role(spark, tables)
    modelled = D.modelled_deliveries(D.deliveries(read_feed(spark, tables)))
    wide = attach_clusters(P.pair_counts_wide(modelled), bat, bowl)
    return P.weighted_cluster_probabilities(wide)


def batter_profile_vs_bowler_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Each batter's outcome shares against each bowler segment, pooled over its bowlers."""
    bowl = G.segment_bowlers(spark, tables).select(F.col("player").alias("bowler"), F.col("cluster").alias("bowl_cluster"))
    outcomes = ["0", "1", "2", "3", "4", "6", "w"]
    # One row per pair before the join, so that a bowler of very many deliveries is no hot key.
    per_pair = D.modelled_deliveries(D.deliveries(read_feed(spark, tables))).groupBy("batter", "bowler").agg(
        F.count(F.lit(1)).alias("balls"), *[F.count_if(F.col("outcome") == F.lit(o)).alias(f"n_{o}") for o in outcomes]
    )
    counts = per_pair.join(bowl, "bowler").groupBy("batter", "bowl_cluster").agg(
        F.sum("balls").alias("balls"), F.count(F.lit(1)).alias("bowlers"), *[F.sum(f"n_{o}").alias(f"n_{o}") for o in outcomes]
    )
    kept = counts.filter(F.col("balls") > 10)
    return kept.select(
        "batter", "bowl_cluster", "balls", "bowlers",
        *[(F.col(f"n_{o}") / F.col("balls")).alias(p) for o, p in zip(["0", "1", "2", "3", "4", "6", "w"], PROB_COLUMNS)],
    )


def write_matchup_files(spark: SparkSession, tables: str, out: str) -> dict[str, DataFrame]:
    """Write the matchup, segment-pair and pair tables as CSV below ``out`` and read each back, by layout."""
    bat, bowl = segments_by_role(spark, tables)
    modelled = D.modelled_deliveries(D.deliveries(read_feed(spark, tables)))
    pairs = keep(spark, P.pair_probabilities(modelled), "pairs")
    matchups = attach_clusters(pairs, bat, bowl).select(*MATCHUP_COLUMNS)
    csv_files.write_probabilities(pairs, f"{out}/pairs", "pairs")
    csv_files.write_probabilities(matchups, f"{out}/matchups", "matchups")
    written = csv_files.read_probabilities(spark, f"{out}/matchups", "matchups")
    csv_files.write_probabilities(P.cluster_probabilities(written), f"{out}/clusters", "clusters")
    return {layout: csv_files.read_probabilities(spark, f"{out}/{layout}", layout) for layout in csv_files.LAYOUTS}


def export_matchup_files(spark: SparkSession, tables: str) -> DataFrame:
    """The matchup table after all three tables were written as CSV and read back."""
    return write_matchup_files(spark, tables, scratch_folder(spark, "matchups"))["matchups"]


# The same results stated as SQL (DuckDB) -------------------------------------------------

MATCHUP_CTES = f"""{KMEANS_CTES}, {DELIVERIES_CTES}, {PAIR_COUNTS_CTE},
matchups AS (
  SELECT CAST(b.cluster AS INTEGER) AS bat_cluster, CAST(w.cluster AS INTEGER) AS bowl_cluster, p.batter, p.bowler,
         p.p0, p.p1, p.p2, p.p3, p.p4, p.p6, p.pw
  FROM pair_probs p JOIN bat_segments b ON b.player = p.batter JOIN bowl_segments w ON w.player = p.bowler),
cluster_probs AS (
  SELECT bat_cluster, bowl_cluster, avg(p0) AS p0, avg(p1) AS p1, avg(p2) AS p2, avg(p3) AS p3, avg(p4) AS p4,
         avg(p6) AS p6, avg(pw) AS pw
  FROM matchups GROUP BY bat_cluster, bowl_cluster)
"""

BUILD_MATCHUP_TABLE_SQL = f"WITH RECURSIVE {MATCHUP_CTES} SELECT * FROM matchups"

EXPORT_MATCHUP_FILES_SQL = BUILD_MATCHUP_TABLE_SQL

CLUSTER_OUTCOME_PROBABILITIES_SQL = f"WITH RECURSIVE {MATCHUP_CTES} SELECT * FROM cluster_probs"

WEIGHTED_CLUSTER_OUTCOME_PROBABILITIES_SQL = f"""
WITH RECURSIVE {MATCHUP_CTES},
sums AS (
  SELECT CAST(b.cluster AS INTEGER) AS bat_cluster, CAST(w.cluster AS INTEGER) AS bowl_cluster, count(*) AS pairs,
         CAST(sum(c.balls) AS BIGINT) AS balls, sum(n0) AS n0, sum(n1) AS n1, sum(n2) AS n2, sum(n3) AS n3,
         sum(n4) AS n4, sum(n6) AS n6, sum(nw) AS nw
  FROM pair_counts c JOIN bat_segments b ON b.player = c.batter JOIN bowl_segments w ON w.player = c.bowler
  GROUP BY 1, 2)
SELECT bat_cluster, bowl_cluster, pairs, balls, n0 / balls AS p0, n1 / balls AS p1, n2 / balls AS p2,
       n3 / balls AS p3, n4 / balls AS p4, n6 / balls AS p6, nw / balls AS pw
FROM sums
"""

BATTER_PROFILE_VS_BOWLER_SEGMENTS_SQL = f"""
WITH RECURSIVE {MATCHUP_CTES},
faced AS (SELECT m.batter, m.bowler, m.outcome, CAST(w.cluster AS INTEGER) AS bowl_cluster
          FROM modelled m JOIN bowl_segments w ON w.player = m.bowler)
SELECT batter, bowl_cluster, count(*) AS balls, count(DISTINCT bowler) AS bowlers,
       count(*) FILTER (WHERE outcome = '0') / count(*) AS p0, count(*) FILTER (WHERE outcome = '1') / count(*) AS p1,
       count(*) FILTER (WHERE outcome = '2') / count(*) AS p2, count(*) FILTER (WHERE outcome = '3') / count(*) AS p3,
       count(*) FILTER (WHERE outcome = '4') / count(*) AS p4, count(*) FILTER (WHERE outcome = '6') / count(*) AS p6,
       count(*) FILTER (WHERE outcome = 'w') / count(*) AS pw
FROM faced GROUP BY batter, bowl_cluster HAVING count(*) > 10
"""
