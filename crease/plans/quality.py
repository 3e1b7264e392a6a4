"""Feed hygiene jobs: quarantine, per-match dirtiness, dismissal spellings, careers from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import careers as C
from crease.operators import quality as Q
from crease.plans.feed import DELIVERIES_CTES, deliveries_of
from crease.sources.tables import read_feed


def quarantine_bad_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries failing a check, each with its first failing reason."""
    _, quarantined = Q.split_deliveries(deliveries_of(spark, tables))
    return quarantined.select("match_id", "line_no", "reason")


def write_quarantine(spark: SparkSession, tables: str, clean_out: str, quarantine_out: str) -> None:
    """Write usable deliveries and quarantined ones (with reasons) to their own tables."""
    clean, quarantined = Q.split_deliveries(deliveries_of(spark, tables))
    clean.write.mode("overwrite").parquet(clean_out)
    quarantined.write.mode("overwrite").parquet(quarantine_out)


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per match: repeated, corrected and late ball lines."""
    return Q.feed_quality(read_feed(spark, tables))


def dismissal_kind_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored dismissal spelling, its count and whether it counts as a wicket."""
    return Q.dismissal_kinds(deliveries_of(spark, tables))


def derive_batting_careers_from_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Batting career figures recomputed from the deliveries."""
    return C.batting_from_feed(deliveries_of(spark, tables))


def derive_bowling_careers_from_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Bowling career figures recomputed from the deliveries, maidens included."""
    return C.bowling_from_feed(deliveries_of(spark, tables))


# The same results stated as SQL (DuckDB) -------------------------------------------------

QUARANTINE_BAD_DELIVERIES_SQL = f"""
WITH {DELIVERIES_CTES},
checked AS (
  SELECT match_id, line_no,
         CASE WHEN innings IS NULL OR innings NOT IN (1, 2) THEN 'innings'
              WHEN over_no IS NULL OR over_no < 1 OR over_no > 20 THEN 'over'
              WHEN striker IS NULL OR striker = '' THEN 'striker'
              WHEN bowler IS NULL OR bowler = '' THEN 'bowler'
              WHEN runs_off_bat IS NULL OR runs_off_bat < 0 OR runs_off_bat > 7 THEN 'runs'
              WHEN extras IS NULL OR extras < 0 THEN 'extras' END AS reason
  FROM deliveries)
SELECT match_id, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

FEED_QUALITY_REPORT_SQL = """
WITH first AS (SELECT match_id, min(ingested_at) AS first_seen FROM ball_feed GROUP BY match_id),
balls AS (SELECT * FROM ball_feed WHERE tag = 'ball'),
distinct_rows AS (SELECT *, count(*) AS copies FROM balls GROUP BY ALL),
per_line AS (
  SELECT match_id, line_no, sum(copies) AS n_rows, count(*) AS variants, max(ingested_at) AS latest
  FROM distinct_rows GROUP BY match_id, line_no)
SELECT p.match_id, CAST(sum(n_rows) AS BIGINT) AS ball_rows, count(*) AS deliveries,
       CAST(sum(n_rows) - sum(variants) AS BIGINT) AS resent,
       count(*) FILTER (WHERE variants >= 2) AS corrected,
       count(*) FILTER (WHERE latest > f.first_seen + INTERVAL 6 HOUR) AS late,
       timezone('UTC', min(f.first_seen)) AS first_seen
FROM per_line p JOIN first f USING (match_id)
GROUP BY p.match_id
"""

DISMISSAL_KIND_AUDIT_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT wicket_kind, count(*) AS deliveries,
       wicket_kind <> '' AND wicket_kind NOT IN ('run out', 'retired hurt') AS counts_as_wicket,
       lower(trim(wicket_kind)) AS normalized
FROM deliveries WHERE wicket_kind IS NOT NULL GROUP BY wicket_kind
"""

DERIVE_BATTING_CAREERS_FROM_FEED_SQL = f"""
WITH {DELIVERIES_CTES},
totals AS (
  SELECT striker AS player, count(DISTINCT match_id) AS matches,
         CAST(sum(coalesce(runs_off_bat, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE extra_kind IS NULL OR extra_kind <> 'wides') AS balls,
         count(*) FILTER (WHERE wicket_kind IS NOT NULL AND wicket_kind <> '' AND wicket_kind <> 'retired hurt'
                          AND player_out = striker) AS dismissals,
         count(*) FILTER (WHERE runs_off_bat = 4) AS fours,
         count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
  FROM deliveries WHERE striker IS NOT NULL GROUP BY striker)
SELECT player, matches, runs, balls, dismissals,
       CASE WHEN dismissals = 0 THEN NULL ELSE runs / dismissals END AS average,
       CASE WHEN balls = 0 THEN NULL ELSE 100.0 * runs / balls END AS strike_rate,
       CAST(floor(runs / 50) AS BIGINT) AS fifties, fours, sixes
FROM totals
"""

DERIVE_BOWLING_CAREERS_FROM_FEED_SQL = f"""
WITH {DELIVERIES_CTES},
per_over AS (
  SELECT bowler, match_id, innings, over_no,
         count(*) FILTER (WHERE legal) AS balls,
         sum(coalesce(runs_off_bat, 0) + CASE WHEN legal THEN 0 ELSE coalesce(extras, 0) END) AS conceded,
         count(*) FILTER (WHERE wicket_kind IS NOT NULL AND wicket_kind <> ''
                          AND wicket_kind NOT IN ('run out', 'retired hurt')) AS wickets
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY bowler, match_id, innings, over_no),
totals AS (
  SELECT bowler AS player, count(DISTINCT match_id) AS matches, CAST(sum(balls) AS BIGINT) AS balls,
         CAST(sum(conceded) AS BIGINT) AS conceded, CAST(sum(wickets) AS BIGINT) AS wickets,
         count(*) FILTER (WHERE balls = 6 AND conceded = 0) AS maidens
  FROM per_over GROUP BY bowler)
SELECT player, matches, balls, conceded, wickets, maidens,
       CASE WHEN wickets = 0 THEN NULL ELSE conceded / wickets END AS average,
       CASE WHEN balls = 0 THEN NULL ELSE 6.0 * conceded / balls END AS economy,
       CASE WHEN wickets = 0 THEN NULL ELSE balls / wickets END AS strike_rate
FROM totals
"""
