"""Scorecard jobs: innings totals, results, over-by-over, fall of wickets, survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.distributions import cdf_over_all_outcomes, draw_runs
from crease.functions.hashing import delivery_id, hash_uniform
from crease.operators import chases
from crease.operators import scorecards as S
from crease.plans.feed import DELIVERIES_CTES, PAIR_COUNTS_CTE, deliveries_of, pair_table_of
from crease.session import keep
from crease.sources.tables import read_feed
from crease.operators import deliveries as D
from crease.operators import probabilities as P


def innings_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Runs, wickets and legal balls of every innings."""
    return S.innings_totals(deliveries_of(spark, tables)).select(
        "match_id", "innings", "batting_team", "runs", "wickets", "legal_balls"
    )


def match_results(spark: SparkSession, tables: str) -> DataFrame:
    """Every match decided from its innings totals."""
    return S.match_results(S.innings_totals(deliveries_of(spark, tables)))


def over_by_over_progression(spark: SparkSession, tables: str) -> DataFrame:
    """Runs and wickets per over with the running score, partial overs included."""
    return S.over_progression(deliveries_of(spark, tables))


def fall_of_wickets(spark: SparkSession, tables: str) -> DataFrame:
    """Every dismissal with its wicket number and the score at the fall."""
    return S.fall_of_wickets(deliveries_of(spark, tables))


def segment_outcome_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """Six cumulative run thresholds over all seven outcomes, plus pw, for every supported pair."""
    pairs = pair_table_of(spark, tables)
    return pairs.select("batter", "bowler", cdf_over_all_outcomes().alias("cdf"), "pw")


def draw_runs_from_cdf(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """A repeatable run draw for every delivery from its pair's thresholds (null when unsupported)."""
    feed = read_feed(spark, tables)
    deliveries = D.deliveries(feed)
    pairs = P.pair_outcome_table(D.modelled_deliveries(deliveries)).select(
        F.col("batter").alias("_b"), F.col("bowler").alias("_w"), cdf_over_all_outcomes().alias("cdf")
    )
    joined = deliveries.join(
        pairs, (deliveries.striker == pairs._b) & (deliveries.bowler == pairs._w), "left"
    )
    u = hash_uniform(seed, delivery_id(F.col("match_id"), F.col("line_no")))
    drawn = joined.select("match_id", "line_no", u.alias("u"), "cdf")
    return drawn.select("match_id", "line_no", "u", draw_runs(F.col("cdf"), F.col("u")).alias("runs"))


def batter_survival_status(spark: SparkSession, tables: str) -> DataFrame:
    """Each batter's survival through each innings, losing the pair's pw on every ball."""
    deliveries = deliveries_of(spark, tables)
    pairs = P.pair_outcome_table(D.modelled_deliveries(deliveries)).select(
        F.col("batter").alias("_b"), F.col("bowler").alias("_w"), "pw"
    )
    named = deliveries.filter(F.col("striker").isNotNull())
    joined = named.join(pairs, (named.striker == pairs._b) & (named.bowler == pairs._w), "left")
    scored = S.survival_status(
        joined.select("match_id", "line_no", "innings", "seq", F.col("striker").alias("batter"), "pw")
    )
    return scored.select("match_id", "line_no", "innings", "batter", "survival", "status")


def chase_win_probability(spark: SparkSession, tables: str) -> DataFrame:
    """After every over of each chase, the chance that it is won, learned from other matches."""
    states = keep(spark, chases.chase_states(deliveries_of(spark, tables)), "chases")
    return chases.win_probabilities(states)


# The same results stated as SQL (DuckDB) -------------------------------------------------

DISMISSAL_SQL = "(wicket_kind IS NOT NULL AND wicket_kind <> '' AND wicket_kind <> 'retired hurt')"

INNINGS_TOTALS_CTE = f"""
team_counts AS (
  SELECT match_id, innings, batting_team,
         row_number() OVER (PARTITION BY match_id, innings ORDER BY count(*) DESC, batting_team) AS rn
  FROM deliveries WHERE batting_team IS NOT NULL GROUP BY match_id, innings, batting_team),
innings_totals AS (
  SELECT d.match_id, d.innings, t.batting_team,
         CAST(sum(coalesce(runs_off_bat, 0) + coalesce(extras, 0)) AS BIGINT) AS runs,
         count(*) FILTER (WHERE {DISMISSAL_SQL}) AS wickets,
         count(*) FILTER (WHERE legal) AS legal_balls
  FROM deliveries d
  LEFT JOIN team_counts t ON t.match_id = d.match_id AND t.innings IS NOT DISTINCT FROM d.innings AND t.rn = 1
  GROUP BY d.match_id, d.innings, t.batting_team)
"""

INNINGS_TOTALS_SQL = f"""
WITH {DELIVERIES_CTES}, {INNINGS_TOTALS_CTE}
SELECT match_id, innings, batting_team, runs, wickets, legal_balls FROM innings_totals
"""

MATCH_RESULTS_SQL = f"""
WITH {DELIVERIES_CTES}, {INNINGS_TOTALS_CTE},
sides AS (
  SELECT match_id,
         max(batting_team) FILTER (WHERE innings = 1) AS team1, max(runs) FILTER (WHERE innings = 1) AS runs1,
         max(batting_team) FILTER (WHERE innings = 2) AS team2, max(runs) FILTER (WHERE innings = 2) AS runs2
  FROM innings_totals GROUP BY match_id)
SELECT match_id, team1, runs1, team2, runs2,
       CASE WHEN runs1 IS NULL OR runs2 IS NULL THEN NULL WHEN runs1 > runs2 THEN 'Team1'
            WHEN runs1 < runs2 THEN 'Team2' ELSE 'Draw' END AS result
FROM sides
"""

OVER_BY_OVER_PROGRESSION_SQL = f"""
WITH {DELIVERIES_CTES},
overs AS (
  SELECT match_id, innings, over_no,
         CAST(sum(coalesce(runs_off_bat, 0) + coalesce(extras, 0)) AS BIGINT) AS over_runs,
         count(*) FILTER (WHERE {DISMISSAL_SQL}) AS over_wickets
  FROM deliveries WHERE over_no IS NOT NULL GROUP BY match_id, innings, over_no)
SELECT match_id, innings, over_no, over_runs, over_wickets,
       CAST(sum(over_runs) OVER w AS BIGINT) AS total_runs,
       CAST(sum(over_wickets) OVER w AS BIGINT) AS total_wickets
FROM overs
WINDOW w AS (PARTITION BY match_id, innings ORDER BY over_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FALL_OF_WICKETS_SQL = f"""
WITH {DELIVERIES_CTES},
scored AS (
  SELECT *, CAST(sum(coalesce(runs_off_bat, 0) + coalesce(extras, 0)) OVER (
           PARTITION BY match_id, innings ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS score
  FROM deliveries)
SELECT match_id, innings,
       CAST(row_number() OVER (PARTITION BY match_id, innings ORDER BY seq) AS INTEGER) AS wicket_no,
       line_no, coalesce(player_out, striker) AS batter, bowler, wicket_kind, over_ball, score
FROM scored WHERE {DISMISSAL_SQL}
"""

PAIR_CDF_CTE = """
pair_cdf AS (
  SELECT batter, bowler, pw,
         CASE WHEN (p0 + p1 + p2 + p3 + p4 + p6 + pw) IS NULL OR (p0 + p1 + p2 + p3 + p4 + p6 + pw) = 0 THEN NULL
              ELSE [p0 / (p0 + p1 + p2 + p3 + p4 + p6 + pw),
                    (p0 + p1) / (p0 + p1 + p2 + p3 + p4 + p6 + pw),
                    (p0 + p1 + p2) / (p0 + p1 + p2 + p3 + p4 + p6 + pw),
                    (p0 + p1 + p2 + p3) / (p0 + p1 + p2 + p3 + p4 + p6 + pw),
                    (p0 + p1 + p2 + p3 + p4) / (p0 + p1 + p2 + p3 + p4 + p6 + pw),
                    (p0 + p1 + p2 + p3 + p4 + p6) / (p0 + p1 + p2 + p3 + p4 + p6 + pw)] END AS cdf
  FROM pair_probs)
"""

SEGMENT_OUTCOME_CDF_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {PAIR_CDF_CTE}
SELECT batter, bowler, cdf, pw FROM pair_cdf
"""


def uniform_sql(seed_sql: str, key_sql: str) -> str:
    """DuckDB form of ``hash_uniform``."""
    return (
        f"CAST(CAST(concat('0x', substr(md5(concat_ws(':', {seed_sql}, CAST({key_sql} AS VARCHAR))), 1, 8)) AS BIGINT)"
        " AS DOUBLE) / 4294967296"
    )


DRAW_SQL = """
CASE WHEN cdf IS NULL THEN NULL WHEN cdf[1] > u THEN 0 WHEN cdf[2] > u THEN 1 WHEN cdf[3] > u THEN 2
     WHEN cdf[4] > u THEN 3 WHEN cdf[5] > u THEN 4 ELSE 6 END
"""

DRAW_RUNS_FROM_CDF_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {PAIR_CDF_CTE},
drawn AS (
  SELECT d.match_id, d.line_no, {uniform_sql("'1'", "d.match_id * 10000 + d.line_no")} AS u, c.cdf
  FROM deliveries d LEFT JOIN pair_cdf c ON c.batter = d.striker AND c.bowler = d.bowler)
SELECT match_id, line_no, u, CAST({DRAW_SQL} AS INTEGER) AS runs FROM drawn
"""

SURVIVAL_CTE = """
survival AS (
  SELECT *, CASE WHEN batter IS NULL THEN NULL ELSE 1.0 - round(sum(coalesce(pw, 0.0)) OVER (
              PARTITION BY match_id, innings, batter ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 9)
            END AS survival
  FROM survival_input),
status AS (
  SELECT *, sum(CASE WHEN survival < 0.5 THEN 1 ELSE 0 END) OVER (
              PARTITION BY match_id, innings, batter ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS crossed
  FROM survival),
survival_status AS (
  SELECT *, CASE WHEN batter IS NULL THEN NULL WHEN crossed = 0 THEN 'in'
                 WHEN crossed = 1 AND survival < 0.5 THEN 'out' ELSE 'after' END AS status
  FROM status)
"""

BATTER_SURVIVAL_STATUS_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE},
survival_input AS (
  SELECT d.match_id, d.line_no, d.innings, d.seq, d.striker AS batter, p.pw
  FROM deliveries d LEFT JOIN pair_probs p ON p.batter = d.striker AND p.bowler = d.bowler
  WHERE d.striker IS NOT NULL),
{SURVIVAL_CTE}
SELECT match_id, line_no, innings, batter, survival, status FROM survival_status
"""
