"""Jobs over the settled delivery table: loading, match facts, outcomes, pair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import deliveries as D
from crease.operators import probabilities as P
from crease.schemas import PROB_COLUMNS
from crease.sources.tables import read_feed


def deliveries_of(spark: SparkSession, tables: str) -> DataFrame:
    return D.deliveries(read_feed(spark, tables))


def modelled_of(spark: SparkSession, tables: str) -> DataFrame:
    return D.modelled_deliveries(deliveries_of(spark, tables))


def pair_table_of(spark: SparkSession, tables: str) -> DataFrame:
    """Supported pairs with balls, wickets and PROBS."""
    return P.pair_outcome_table(modelled_of(spark, tables))


def load_ball_feed(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per delivery: latest copy of each ball line, with seq, over_no and legal."""
    return deliveries_of(spark, tables).select(*D.DELIVERY_COLUMNS)


def write_deliveries(spark: SparkSession, tables: str, out: str, files_per_date: int = 8) -> DataFrame:
    """Write the delivery table partitioned by match date, replacing any earlier output.

    Returns the loading counts (rows dropped as other tags and as
    superseded copies).  Partitioning by date keeps the number of folders
    proportional to days played, not to matches; a day's rows go to ``files_per_date`` tasks.
    """
    feed = read_feed(spark, tables)
    dated = D.deliveries(feed).join(D.match_info(feed).select("match_id", "match_date"), "match_id", "left")
    share = F.pmod(F.xxhash64("match_id"), F.lit(files_per_date))
    dated.repartition("match_date", share).write.mode("overwrite").partitionBy("match_date").parquet(out)
    return D.superseded_counts(feed)


def feed_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows loading drops: lines of other tags and superseded ball copies, with deliveries kept."""
    return D.superseded_counts(read_feed(spark, tables))


def extract_match_info(spark: SparkSession, tables: str) -> DataFrame:
    """One row of match facts per match, from the info lines heading each match file."""
    return D.match_info(read_feed(spark, tables))


def write_match_info(spark: SparkSession, tables: str, out: str) -> None:
    """Write the table of match facts, replacing an earlier one."""
    extract_match_info(spark, tables).write.mode("overwrite").parquet(out)


def classify_ball_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivery's model outcome ('0'-'7' or 'w') and whether it is modelled."""
    return D.classify(deliveries_of(spark, tables)).select("match_id", "line_no", "batter", "bowler", "outcome", "modelled")


def pair_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Modelled deliveries per (batter, bowler, outcome)."""
    return P.outcome_counts(modelled_of(spark, tables))


def pair_outcome_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome probabilities of every pair with more than ten modelled deliveries."""
    return P.pair_probabilities(modelled_of(spark, tables))


def pair_outcome_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Long-form outcome shares of supported pairs, one row per observed outcome."""
    return P.pair_shares(modelled_of(spark, tables))


def pair_probability_confidence(spark: SparkSession, tables: str) -> DataFrame:
    """Outcome probabilities of supported pairs with 95 % confidence intervals, to flag pairs with few balls."""
    return P.pair_confidence(modelled_of(spark, tables))


def supported_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Supported pairs with their ball, wicket and match counts."""
    return P.supported_pairs(modelled_of(spark, tables))


def season_pair_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Pair probabilities per calendar year of the match date."""
    feed = read_feed(spark, tables)
    years = D.match_info(feed).select("match_id", F.year("match_date").alias("year")).filter(F.col("year").isNotNull())
    modelled = D.modelled_deliveries(D.deliveries(feed)).join(years, "match_id")
    return P.grouped_probabilities(modelled, ["batter", "bowler", "year"])


def most_dangerous_bowlers_per_batter(spark: SparkSession, tables: str) -> DataFrame:
    """Per batter, the three supported bowlers with the highest wicket probability."""
    return P.top_bowlers_by_wicket_share(pair_table_of(spark, tables), 3)


# The same results stated as SQL (DuckDB) -------------------------------------------------

# Settled deliveries and classified outcomes, shared by the SQL below.
DELIVERIES_CTES = r"""
latest_ball AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, line_no ORDER BY ingested_at DESC) AS rn
    FROM ball_feed WHERE tag = 'ball') WHERE rn = 1),
deliveries AS (
  SELECT match_id, line_no, innings,
         CAST(row_number() OVER (PARTITION BY match_id, innings ORDER BY line_no) AS INTEGER) AS seq,
         over_ball,
         CASE WHEN regexp_full_match(over_ball, '[0-9]+\.[0-9]+')
              THEN TRY_CAST(split_part(over_ball, '.', 1) AS INTEGER) + 1 END AS over_no,
         NOT coalesce(extra_kind IN ('wides', 'noballs'), false) AS legal,
         batting_team, striker, non_striker, bowler, runs_off_bat, extras, extra_kind,
         wicket_kind, player_out, timezone('UTC', ingested_at) AS ingested_at
  FROM latest_ball),
classified AS (
  SELECT match_id, line_no, innings, seq, striker AS batter, bowler,
         CASE WHEN wicket_kind IS NOT NULL AND wicket_kind <> '' AND wicket_kind NOT IN ('run out', 'retired hurt')
              THEN 'w' ELSE CAST(runs_off_bat AS VARCHAR) END AS outcome
  FROM deliveries),
modelled AS (
  SELECT * FROM classified
  WHERE outcome IN ('0', '1', '2', '3', '4', '6', 'w') AND batter IS NOT NULL AND bowler IS NOT NULL)
"""

# Match facts from the latest copy of each info line.
MATCH_INFO_CTES = r"""
latest_info AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, line_no ORDER BY ingested_at DESC) AS rn
    FROM ball_feed WHERE tag = 'info') WHERE rn = 1),
ranked_info AS (
  SELECT match_id, info_key, info_value,
         row_number() OVER (PARTITION BY match_id, info_key ORDER BY line_no) AS n
  FROM latest_info),
match_info AS (
  SELECT match_id,
         max(info_value) FILTER (WHERE info_key = 'team' AND n = 1) AS team1,
         max(info_value) FILTER (WHERE info_key = 'team' AND n = 2) AS team2,
         CAST(try_strptime(max(info_value) FILTER (WHERE info_key = 'date' AND n = 1), '%Y-%m-%d') AS DATE) AS match_date,
         max(info_value) FILTER (WHERE info_key = 'season' AND n = 1) AS season,
         max(info_value) FILTER (WHERE info_key = 'event' AND n = 1) AS event,
         max(info_value) FILTER (WHERE info_key = 'venue' AND n = 1) AS venue,
         max(info_value) FILTER (WHERE info_key = 'city' AND n = 1) AS city,
         max(info_value) FILTER (WHERE info_key = 'toss_winner' AND n = 1) AS toss_winner,
         max(info_value) FILTER (WHERE info_key = 'toss_decision' AND n = 1) AS toss_decision,
         max(info_value) FILTER (WHERE info_key = 'umpire' AND n = 1) AS umpire1,
         max(info_value) FILTER (WHERE info_key = 'umpire' AND n = 2) AS umpire2,
         max(info_value) FILTER (WHERE info_key = 'notes' AND n = 1) AS notes
  FROM ranked_info GROUP BY match_id)
"""

# Wide outcome counts of supported pairs.
PAIR_COUNTS_CTE = r"""
pair_counts AS (
  SELECT batter, bowler, count(*) AS balls,
         count(*) FILTER (WHERE outcome = '0') AS n0, count(*) FILTER (WHERE outcome = '1') AS n1,
         count(*) FILTER (WHERE outcome = '2') AS n2, count(*) FILTER (WHERE outcome = '3') AS n3,
         count(*) FILTER (WHERE outcome = '4') AS n4, count(*) FILTER (WHERE outcome = '6') AS n6,
         count(*) FILTER (WHERE outcome = 'w') AS nw
  FROM modelled GROUP BY batter, bowler HAVING count(*) > 10),
pair_probs AS (
  SELECT batter, bowler, balls, n0 / balls AS p0, n1 / balls AS p1, n2 / balls AS p2, n3 / balls AS p3,
         n4 / balls AS p4, n6 / balls AS p6, nw / balls AS pw
  FROM pair_counts)
"""

LOAD_BALL_FEED_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT match_id, line_no, innings, seq, over_ball, over_no, legal, batting_team, striker, non_striker, bowler,
       runs_off_bat, extras, extra_kind, wicket_kind, player_out, ingested_at
FROM deliveries
"""

EXTRACT_MATCH_INFO_SQL = f"""
WITH {MATCH_INFO_CTES}
SELECT * FROM match_info
"""

CLASSIFY_BALL_OUTCOMES_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT match_id, line_no, batter, bowler, outcome,
       coalesce(outcome IN ('0', '1', '2', '3', '4', '6', 'w'), false) AND batter IS NOT NULL AND bowler IS NOT NULL
         AS modelled
FROM classified
"""

PAIR_OUTCOME_COUNTS_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT batter, bowler, outcome, count(*) AS balls FROM modelled GROUP BY batter, bowler, outcome
"""

PAIR_OUTCOME_PROBABILITIES_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}
SELECT batter, bowler, p0, p1, p2, p3, p4, p6, pw FROM pair_probs
"""

PAIR_OUTCOME_SHARES_SQL = f"""
WITH {DELIVERIES_CTES},
counts AS (SELECT batter, bowler, outcome, count(*) AS balls FROM modelled GROUP BY ALL),
totals AS (SELECT batter, bowler, sum(balls) AS total FROM counts GROUP BY ALL HAVING sum(balls) > 10)
SELECT c.batter, c.bowler, c.outcome, c.balls, c.balls / t.total AS share
FROM counts c JOIN totals t USING (batter, bowler)
"""

PAIR_PROBABILITY_CONFIDENCE_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE},
long AS (SELECT batter, bowler, balls, unnest(['0', '1', '2', '3', '4', '6', 'w']) AS outcome,
                unnest([p0, p1, p2, p3, p4, p6, pw]) AS p FROM pair_probs),
bounds AS (SELECT *, 1.96 * sqrt(p * (1 - p) / balls + 3.8416 / (4 * balls * balls)) AS half FROM long)
SELECT batter, bowler, outcome, balls, p AS share,
       CASE WHEN p = 0 THEN 0 ELSE (p + 1.9208 / balls - half) / (1 + 3.8416 / balls) END AS low,
       CASE WHEN p = 1 THEN 1 ELSE (p + 1.9208 / balls + half) / (1 + 3.8416 / balls) END AS high
FROM bounds
"""

SUPPORTED_PAIRS_SQL = f"""
WITH {DELIVERIES_CTES}
SELECT batter, bowler, count(*) AS balls, count(*) FILTER (WHERE outcome = 'w') AS wickets,
       count(DISTINCT match_id) AS matches
FROM modelled GROUP BY batter, bowler HAVING count(*) > 10
"""

SEASON_PAIR_PROBABILITIES_SQL = f"""
WITH {DELIVERIES_CTES}, {MATCH_INFO_CTES},
yearly AS (
  SELECT m.batter, m.bowler, CAST(year(i.match_date) AS INTEGER) AS year, m.outcome
  FROM modelled m JOIN match_info i USING (match_id) WHERE i.match_date IS NOT NULL)
SELECT batter, bowler, year, count(*) AS balls,
       count(*) FILTER (WHERE outcome = '0') / count(*) AS p0, count(*) FILTER (WHERE outcome = '1') / count(*) AS p1,
       count(*) FILTER (WHERE outcome = '2') / count(*) AS p2, count(*) FILTER (WHERE outcome = '3') / count(*) AS p3,
       count(*) FILTER (WHERE outcome = '4') / count(*) AS p4, count(*) FILTER (WHERE outcome = '6') / count(*) AS p6,
       count(*) FILTER (WHERE outcome = 'w') / count(*) AS pw
FROM yearly GROUP BY batter, bowler, year HAVING count(*) > 10
"""

MOST_DANGEROUS_BOWLERS_PER_BATTER_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE},
ranked AS (
  SELECT batter, bowler, pw, balls,
         CAST(row_number() OVER (PARTITION BY batter ORDER BY pw DESC, bowler ASC) AS INTEGER) AS rank
  FROM pair_probs)
SELECT batter, rank, bowler, pw, balls FROM ranked WHERE rank <= 3
"""

FEED_LOAD_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE tag IS DISTINCT FROM 'ball') AS other_tags,
       count(*) FILTER (WHERE tag = 'ball') - count(DISTINCT (match_id, line_no)) FILTER (WHERE tag = 'ball') AS superseded,
       count(DISTINCT (match_id, line_no)) FILTER (WHERE tag = 'ball') AS deliveries
FROM ball_feed
"""

PAIR_PROBABILITY_COLUMNS = ["batter", "bowler", *PROB_COLUMNS]
