"""Factor-model jobs: player ids, rating triples, ALS fits, predictions and their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.session import keep
from crease.functions.distributions import cdf_over_runs, clip01
from crease.operators import factors as X
from crease.operators import sheets as H
from crease.plans.feed import DELIVERIES_CTES, PAIR_COUNTS_CTE, modelled_of
from crease.plans.scorecards import uniform_sql
from crease.operators import probabilities as P
from crease.plans.sheets import SLOTS_CTES, slots_of
from crease.schemas import OUTCOMES

RATING_COLUMNS = [f"r{o}" for o in OUTCOMES]


def pairs_of(spark: SparkSession, tables: str) -> DataFrame:
    return P.pair_probabilities(modelled_of(spark, tables))


def index_players_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Dense 0-based batter and bowler ids, most frequent first."""
    return X.player_index(pairs_of(spark, tables))


def outcome_rating_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Seven (outcome, user, item, rating) rows per observed pair."""
    pairs = keep(spark, pairs_of(spark, tables), "pairs")
    return X.rating_triples(pairs, X.player_index(pairs))


def trained_factors(spark: SparkSession, tables: str, model_dir: str | None = None):
    """(factor table, ratings, index) of the observed pairs of ``tables``."""
    return X.factors_of_pairs(keep(spark, pairs_of(spark, tables), "pairs"), model_dir)


def fit_outcome_factor_models(spark: SparkSession, tables: str, model_dir: str | None = None) -> DataFrame:
    """Latent factors per (outcome, role, player) from seven rank-10 ALS fits."""
    factors, _, _ = trained_factors(spark, tables, model_dir)
    return factors


def write_factor_tables(spark: SparkSession, tables: str, model_dir: str, out: str) -> None:
    """Fit (or resume) the seven models under ``model_dir`` and write the factor table for scoring."""
    fit_outcome_factor_models(spark, tables, model_dir).write.mode("overwrite").parquet(out)


def factor_model_fit_error(spark: SparkSession, tables: str) -> DataFrame:
    """Training RMSE of each outcome's model against a constant-mean baseline."""
    factors, ratings, index = trained_factors(spark, tables)
    return X.fit_error(ratings, factors, index)


def stand_in_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Hash-derived factors for every batter and bowler of the observed pairs."""
    pairs = pairs_of(spark, tables)
    players = (
        pairs.select(F.lit("bat").alias("role"), F.col("batter").alias("player"))
        .unionByName(pairs.select(F.lit("bowl").alias("role"), F.col("bowler").alias("player")))
        .distinct()
    )
    return X.hashed_factors(players)


def predict_outcomes_from_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Seven raw predicted ratings for every sheet pair, from given (stand-in) factors."""
    requests = H.sheet_pairs(slots_of(spark, tables))
    return X.predict(requests, stand_in_factors(spark, tables))


def factor_outcome_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """Clipped factor predictions turned into run thresholds, uniform when all runs are zero."""
    preds = predict_outcomes_from_factors(spark, tables)
    runs = [clip01(F.col(c)) for c in RATING_COLUMNS[:6]]
    return preds.select("batter", "bowler", cdf_over_runs(runs).alias("cdf"), clip01(F.col("rw")).alias("pw"))


# The same results stated as SQL (DuckDB) -------------------------------------------------

INDEX_CTE = """
player_counts AS (
  SELECT 'bat' AS role, batter AS player, count(*) AS pairs FROM pair_probs GROUP BY batter
  UNION ALL SELECT 'bowl', bowler, count(*) FROM pair_probs GROUP BY bowler),
player_index AS (
  SELECT role, player,
         CAST(row_number() OVER (PARTITION BY role ORDER BY pairs DESC, player) - 1 AS INTEGER) AS idx, pairs
  FROM player_counts)
"""

INDEX_PLAYERS_BY_FREQUENCY_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {INDEX_CTE}
SELECT role, player, idx, pairs FROM player_index
"""

OUTCOME_RATING_TRIPLES_SQL = f"""
WITH {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {INDEX_CTE},
keyed AS (
  SELECT b.idx AS "user", w.idx AS item, p.*
  FROM pair_probs p JOIN player_index b ON b.role = 'bat' AND b.player = p.batter
  JOIN player_index w ON w.role = 'bowl' AND w.player = p.bowler)
SELECT outcome, "user", item, rating FROM (
  SELECT '0' AS outcome, "user", item, p0 AS rating FROM keyed
  UNION ALL SELECT '1', "user", item, p1 FROM keyed UNION ALL SELECT '2', "user", item, p2 FROM keyed
  UNION ALL SELECT '3', "user", item, p3 FROM keyed UNION ALL SELECT '4', "user", item, p4 FROM keyed
  UNION ALL SELECT '6', "user", item, p6 FROM keyed UNION ALL SELECT 'w', "user", item, pw FROM keyed)
"""

_DIMS = range(10)
_FACTOR_ELEMENTS = ", ".join(
    f"{uniform_sql(chr(39) + '1' + chr(39), 'concat_ws(' + chr(39) + ':' + chr(39) + ', o.outcome, p.role, p.player, ' + chr(39) + str(d) + chr(39) + ')')} - 0.25"
    for d in _DIMS
)

_DOT = " + ".join(f"b.f[{d + 1}] * w.f[{d + 1}]" for d in _DIMS)

STAND_IN_CTES = f"""
fplayers AS (
  SELECT DISTINCT 'bat' AS role, batter AS player FROM pair_probs
  UNION SELECT DISTINCT 'bowl', bowler FROM pair_probs),
outcomes AS (SELECT unnest(['0', '1', '2', '3', '4', '6', 'w']) AS outcome),
factors AS (
  SELECT o.outcome, p.role, p.player, [{_FACTOR_ELEMENTS}] AS f
  FROM fplayers p CROSS JOIN outcomes o),
predictions AS (
  SELECT r.batter, r.bowler,
         {", ".join(f"max(CASE WHEN b.outcome = '{o}' THEN {_DOT} END) AS r{o}" for o in OUTCOMES)}
  FROM requests r
  JOIN factors b ON b.role = 'bat' AND b.player = r.batter
  JOIN factors w ON w.role = 'bowl' AND w.player = r.bowler AND w.outcome = b.outcome
  GROUP BY r.batter, r.bowler)
"""

PREDICT_OUTCOMES_FROM_FACTORS_SQL = f"""
WITH {SLOTS_CTES}, {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {STAND_IN_CTES}
SELECT batter, bowler, {", ".join(f"r{o}" for o in OUTCOMES)} FROM predictions
"""

_CLIPPED = {o: f"least(greatest(r{o}, 0.0), 1.0)" for o in OUTCOMES}
_RUN_TOTAL = " + ".join(_CLIPPED[o] for o in OUTCOMES[:6])
_PREFIX = [" + ".join(_CLIPPED[o] for o in OUTCOMES[: i + 1]) for i in range(5)]

FACTOR_OUTCOME_CDF_SQL = f"""
WITH {SLOTS_CTES}, {DELIVERIES_CTES}, {PAIR_COUNTS_CTE}, {STAND_IN_CTES}
SELECT batter, bowler,
       CASE WHEN ({_RUN_TOTAL}) IS NULL THEN NULL
            WHEN ({_RUN_TOTAL}) = 0 THEN [1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6, 1.0]
            ELSE [{", ".join(f"({p}) / ({_RUN_TOTAL})" for p in _PREFIX)}, 1.0] END AS cdf,
       {_CLIPPED['w']} AS pw
FROM predictions
"""
