"""Career loading and player segmentation jobs.

Batters and bowlers are segmented separately by k-means over five career
figures.  Both roles are points of one table keyed by ``role`` so that
jobs needing both (profiles, k sweeps) run one distributed pass per
round for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.session import keep
from crease.operators import careers as C
from crease.operators import clustering as K
from crease.schemas import BATTING_CAREER_COLUMNS, BATTING_HEADER, BOWLING_CAREER_COLUMNS, BOWLING_HEADER
from crease.session import scratch_folder
from crease.sources import csv_files
from crease.sources.tables import read_batting_careers, read_bowling_careers

K_SEGMENTS = 4
TOLERANCE = 1e-4
MAX_ROUNDS = 100
SEED = 1
DIMS = 5
ROLE = ["role"]


def load_batting_careers(spark: SparkSession, tables: str) -> DataFrame:
    """Typed batting career figures, one row per player with a single distinct row."""
    return C.batting_careers(read_batting_careers(spark, tables))


def load_bowling_careers(spark: SparkSession, tables: str) -> DataFrame:
    """Typed bowling career figures, one row per player with a single distinct row."""
    return C.bowling_careers(read_bowling_careers(spark, tables))


def write_careers(spark: SparkSession, tables: str, out: str) -> None:
    """Write both typed career tables below ``out``, replacing earlier ones."""
    load_batting_careers(spark, tables).write.mode("overwrite").parquet(f"{out}/batting")
    load_bowling_careers(spark, tables).write.mode("overwrite").parquet(f"{out}/bowling")


def batting_career_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Batting rows with empty or non-numeric read fields, with the field name."""
    return C.career_quarantine(read_batting_careers(spark, tables), BATTING_HEADER, C.BATTING_FIELDS)


def bowling_career_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Bowling rows with empty or non-numeric read fields, with the field name."""
    return C.career_quarantine(read_bowling_careers(spark, tables), BOWLING_HEADER, C.BOWLING_FIELDS)


def batting_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Five-number batting profile per player (null when a figure is unusable)."""
    return C.batting_features(load_batting_careers(spark, tables))


def bowling_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Five-number bowling profile per player (null when a figure is unusable)."""
    return C.bowling_features(load_bowling_careers(spark, tables))


def points_of(spark: SparkSession, tables: str, roles: tuple[str, ...] = ("bat", "bowl")) -> DataFrame:
    """Segmentable players: role, player, features (non-null)."""
    parts = []
    if "bat" in roles:
        parts.append(batting_feature_vectors(spark, tables).withColumn("role", F.lit("bat")))
    if "bowl" in roles:
        parts.append(bowling_feature_vectors(spark, tables).withColumn("role", F.lit("bowl")))
    points = parts[0]
    for p in parts[1:]:
        points = points.unionByName(p)
    return points.filter(F.col("features").isNotNull()).select("role", "player", "features")


def players_left_out_of_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Players not segmented because of unusable statistics: role, player, reason."""
    bat = C.career_status(read_batting_careers(spark, tables), BATTING_HEADER, C.batting_features)
    bowl = C.career_status(read_bowling_careers(spark, tables), BOWLING_HEADER, C.bowling_features)
    both = bat.withColumn("role", F.lit("bat")).unionByName(bowl.withColumn("role", F.lit("bowl")))
    return both.filter(F.col("status") != "ok").select("role", "player", F.col("status").alias("reason"))


def fit_segments(
    points: DataFrame,
    k: int = K_SEGMENTS,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ROUNDS,
    seed: int = SEED,
    state_dir: str | None = None,
):
    """Fit every role in ``points``; returns (assignments, centres, rounds).

    The points (one row per player) are written once for the seeding, every
    round and the final assignment.
    """
    points = keep(points.sparkSession, points, "points")
    seeds = K.seed_centres(points, ROLE, k, seed)
    init = K.centres_from_rows(seeds, ROLE)
    centres, rounds = K.fit(points, ROLE, init, tol, max_iter, state_dir)
    return K.assign(points, ROLE, centres), centres, rounds


def segment_role(
    spark: SparkSession,
    tables: str,
    role: str,
    k: int = K_SEGMENTS,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ROUNDS,
    state_dir: str | None = None,
) -> DataFrame:
    """player, cluster for one role."""
    assigned, _, _ = fit_segments(points_of(spark, tables, (role,)), k, tol, max_iter, SEED, state_dir)
    return assigned.select("player", "cluster")


def segment_batters(spark: SparkSession, tables: str, k: int = K_SEGMENTS, tol: float = TOLERANCE,
                    max_iter: int = MAX_ROUNDS, state_dir: str | None = None) -> DataFrame:
    """Batter segments from career batting figures: player, cluster."""
    return segment_role(spark, tables, "bat", k, tol, max_iter, state_dir)


def segment_bowlers(spark: SparkSession, tables: str, k: int = K_SEGMENTS, tol: float = TOLERANCE,
                    max_iter: int = MAX_ROUNDS, state_dir: str | None = None) -> DataFrame:
    """Bowler segments from career bowling figures: player, cluster."""
    return segment_role(spark, tables, "bowl", k, tol, max_iter, state_dir)


def segments_of(spark: SparkSession, tables: str, k: int = K_SEGMENTS, tol: float = TOLERANCE,
                max_iter: int = MAX_ROUNDS, state_dir: str | None = None) -> DataFrame:
    """role, player, cluster for both roles from one joint fit."""
    assigned, _, _ = fit_segments(points_of(spark, tables), k, tol, max_iter, SEED, state_dir)
    return assigned.select("role", "player", "cluster")


def write_segments(spark: SparkSession, tables: str, out: str, k: int = K_SEGMENTS, tol: float = TOLERANCE,
                   max_iter: int = MAX_ROUNDS, state_dir: str | None = None) -> None:
    """Write batter and bowler assignments as headerless CSV, one folder per role."""
    segments = keep(spark, segments_of(spark, tables, k, tol, max_iter, state_dir), "segments")
    for role in ("bat", "bowl"):
        csv_files.write_assignments(segments.filter(F.col("role") == role), f"{out}/{role}")


def seed_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """The k starting centres per role, in hash order of player names."""
    return K.seed_centres(points_of(spark, tables), ROLE, K_SEGMENTS, SEED).select(
        "role", "cluster", "player", "features"
    )


def _seeded(spark: SparkSession, tables: str):
    points = keep(spark, points_of(spark, tables), "points")
    seeds = K.seed_centres(points, ROLE, K_SEGMENTS, SEED).select("role", "cluster", "features")
    centres = K.centres_from_rows(seeds, ROLE)
    return points, seeds, centres


def assign_nearest_centroid(spark: SparkSession, tables: str) -> DataFrame:
    """Every player's nearest starting centre and the squared distance to it."""
    points, _, centres = _seeded(spark, tables)
    return K.assign(points, ROLE, centres)


def update_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """One update round: each starting centre moved to its members' mean."""
    points, seeds, centres = _seeded(spark, tables)
    return K.update_step(K.assign(points, ROLE, centres), points, seeds, ROLE, DIMS)


def centroid_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Summed squared centre movement of the first update round, per role."""
    points, seeds, centres = _seeded(spark, tables)
    updated = K.update_step(K.assign(points, ROLE, centres), points, seeds, ROLE, DIMS)
    return K.centre_shift(seeds, updated, ROLE, DIMS)


def segment_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Size, mean profile and within-segment cost of every final segment."""
    points = keep(spark, points_of(spark, tables), "points")
    assigned, _, _ = fit_segments(points)
    return K.profiles(assigned, points, ROLE, DIMS)


def kmeans_cost_by_k(spark: SparkSession, tables: str, ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Total within-segment cost for each k, both roles, to choose the segment count.

    All (role, k) models iterate together: one pass over the points per
    round.  Seeds for every k are prefixes of one hash ordering.
    """
    points = keep(spark, points_of(spark, tables), "points")
    top = K.centres_from_rows(K.seed_centres(points, ROLE, max(ks), SEED), ROLE)
    init = {(role, k): cs[:k] for (role,), cs in top.items() for k in ks}
    swept = points.select("role", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"), "player", "features")
    key = ["role", "k"]
    centres, rounds = K.fit(swept, key, init, TOLERANCE, MAX_ROUNDS)
    assigned = K.assign(swept, key, centres)
    costs = assigned.groupBy(*key).agg(F.count(F.lit(1)).alias("players"), F.sum("distance").alias("cost"))
    schema = T.StructType(
        [T.StructField("role", T.StringType()), T.StructField("k", T.IntegerType()), T.StructField("rounds", T.IntegerType())]
    )
    round_rows = spark.createDataFrame([(r, k, n) for (r, k), n in rounds.items()], schema)
    return round_rows.join(costs, key).select("role", "k", "rounds", "players", "cost")


def export_segment_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Write both roles' assignments as CSV and read them back: role, player, cluster."""
    out = scratch_folder(spark, "segments")
    write_segments(spark, tables, out)
    bat = csv_files.read_assignments(spark, f"{out}/bat").withColumn("role", F.lit("bat"))
    bowl = csv_files.read_assignments(spark, f"{out}/bowl").withColumn("role", F.lit("bowl"))
    return bat.unionByName(bowl).select("role", "player", "cluster")


def career_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per player named in the feed: deliveries and whether usable career statistics exist."""
    from crease.plans.feed import deliveries_of

    bat = C.career_status(read_batting_careers(spark, tables), BATTING_HEADER, C.batting_features)
    bowl = C.career_status(read_bowling_careers(spark, tables), BOWLING_HEADER, C.bowling_features)
    return C.coverage(deliveries_of(spark, tables), bat, bowl)


# The same results stated as SQL (DuckDB) -------------------------------------------------

def _decimal_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST(trim({column}) AS DOUBLE) END"
    )


def _careers_cte(name: str, table: str, header: list[str], columns: list[str], fields: dict[str, str]) -> str:
    is_header = " AND ".join(f"{c} IS NOT DISTINCT FROM '{h}'" for c, h in zip(columns, header))
    typed = ", ".join(f"{_decimal_sql(src)} AS {dst}" for dst, src in fields.items())
    return f"""
{name}_rows AS (SELECT DISTINCT * FROM {table} WHERE NOT ({is_header})),
{name}_single AS (SELECT player FROM {name}_rows GROUP BY player HAVING count(*) = 1),
{name} AS (SELECT player, {typed} FROM {name}_rows JOIN {name}_single USING (player))
"""


def _finite(values: list[str]) -> str:
    return " AND ".join(f"({v}) IS NOT NULL AND isfinite({v})" for v in values)


def _per_match(column: str) -> str:
    return f"CASE WHEN matches = 0 THEN NULL ELSE {column} / matches END"


BAT_VALUES = ["average", "strike_rate", _per_match("fifties"), _per_match("fours"), _per_match("sixes")]
BOWL_VALUES = [_per_match("maidens"), _per_match("wickets"), "average", "economy", "strike_rate"]

CAREERS_CTES = (
    _careers_cte("batting", "batting_careers", BATTING_HEADER, BATTING_CAREER_COLUMNS, C.BATTING_FIELDS)
    + ","
    + _careers_cte("bowling", "bowling_careers", BOWLING_HEADER, BOWLING_CAREER_COLUMNS, C.BOWLING_FIELDS)
    + f""",
bat_features AS (
  SELECT player, CASE WHEN {_finite(BAT_VALUES)} THEN [{", ".join(BAT_VALUES)}] END AS features FROM batting),
bowl_features AS (
  SELECT player, CASE WHEN {_finite(BOWL_VALUES)} THEN [{", ".join(BOWL_VALUES)}] END AS features FROM bowling),
points AS (
  SELECT 'bat' AS role, player, features FROM bat_features WHERE features IS NOT NULL
  UNION ALL SELECT 'bowl', player, features FROM bowl_features WHERE features IS NOT NULL),
seeds AS (
  SELECT role, CAST(rn - 1 AS INTEGER) AS cluster, player, features FROM (
    SELECT *, row_number() OVER (PARTITION BY role ORDER BY
      CAST(CAST(concat('0x', substr(md5(concat_ws(':', '1', player)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296,
      player) AS rn
    FROM points) WHERE rn <= {K_SEGMENTS}),
seed_distances AS (
  SELECT p.role, p.player, s.cluster, p.features,
         {" + ".join(f"(p.features[{i + 1}] - s.features[{i + 1}]) * (p.features[{i + 1}] - s.features[{i + 1}])" for i in range(DIMS))}
           AS distance
  FROM points p JOIN seeds s USING (role)),
nearest_seed AS (
  SELECT role, player, cluster, distance, features FROM (
    SELECT *, row_number() OVER (PARTITION BY role, player ORDER BY distance, cluster) AS rn FROM seed_distances)
  WHERE rn = 1),
updated AS (
  SELECT s.role, s.cluster, coalesce(m.members, 0) AS members,
         CASE WHEN m.members IS NULL THEN s.features ELSE [{", ".join(f"m.m{i}" for i in range(DIMS))}] END AS features
  FROM seeds s LEFT JOIN (
    SELECT role, cluster, count(*) AS members, {", ".join(f"avg(features[{i + 1}]) AS m{i}" for i in range(DIMS))}
    FROM nearest_seed GROUP BY role, cluster) m USING (role, cluster))
"""
)

LOAD_BATTING_CAREERS_SQL = f"""
WITH {CAREERS_CTES}
SELECT player, matches, average, strike_rate, fifties, fours, sixes FROM batting
"""

LOAD_BOWLING_CAREERS_SQL = f"""
WITH {CAREERS_CTES}
SELECT player, matches, maidens, wickets, average, economy, strike_rate FROM bowling
"""

BATTING_FEATURE_VECTORS_SQL = f"WITH {CAREERS_CTES} SELECT player, features FROM bat_features"

BOWLING_FEATURE_VECTORS_SQL = f"WITH {CAREERS_CTES} SELECT player, features FROM bowl_features"

SEED_CENTROIDS_SQL = f"WITH {CAREERS_CTES} SELECT role, cluster, player, features FROM seeds"

ASSIGN_NEAREST_CENTROID_SQL = f"WITH {CAREERS_CTES} SELECT role, player, cluster, distance FROM nearest_seed"

UPDATE_CENTROIDS_SQL = f"WITH {CAREERS_CTES} SELECT role, cluster, members, features FROM updated"

CENTROID_SHIFT_SQL = f"""
WITH {CAREERS_CTES}
SELECT s.role, sum({" + ".join(f"(s.features[{i + 1}] - u.features[{i + 1}]) * (s.features[{i + 1}] - u.features[{i + 1}])" for i in range(DIMS))})
       AS shift
FROM seeds s JOIN updated u USING (role, cluster) GROUP BY s.role
"""


def _distances_sql(point: str, centres: str) -> str:
    """DuckDB list of squared distances from ``point`` to every centre in ``centres``."""
    terms = " + ".join(f"({point}[{i + 1}] - z[{i + 1}]) * ({point}[{i + 1}] - z[{i + 1}])" for i in range(DIMS))
    return f"list_transform({centres}, lambda z: {terms})"


def _moved_sql(new: str, old: str) -> str:
    terms = " + ".join(f"({new}[i][{d + 1}] - {old}[i][{d + 1}]) * ({new}[i][{d + 1}] - {old}[i][{d + 1}])" for d in range(DIMS))
    return f"list_sum(list_transform(range(1, len({new}) + 1), lambda i: {terms}))"


# Lloyd iterations for every role and every k from 2 to 8 at once, as a
# recursive CTE: one row per (role, k, round) holding the centre list.
KMEANS_CTES = CAREERS_CTES + f""",
seeds_all AS (
  SELECT role, CAST(rn - 1 AS INTEGER) AS cluster, features FROM (
    SELECT *, row_number() OVER (PARTITION BY role ORDER BY
      CAST(CAST(concat('0x', substr(md5(concat_ws(':', '1', player)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296,
      player) AS rn
    FROM points) WHERE rn <= 8),
ks AS (SELECT unnest([2, 3, 4, 5, 6, 7, 8]) AS k),
init AS (
  SELECT s.role, ks.k, list(s.features ORDER BY s.cluster) AS centres
  FROM seeds_all s JOIN ks ON s.cluster < ks.k GROUP BY s.role, ks.k),
km(role, k, rnd, centres, done) AS (
  SELECT role, k, 0, centres, false FROM init
  UNION ALL
  SELECT role, k, rnd, centres, done FROM (
    WITH cur AS (SELECT * FROM km WHERE NOT done AND rnd < {MAX_ROUNDS}),
    dists AS (
      SELECT p.role, c.k, p.features AS f, {_distances_sql("p.features", "c.centres")} AS d
      FROM points p JOIN cur c USING (role)),
    assigned AS (SELECT role, k, f, list_position(d, list_min(d)) AS cl FROM dists),
    means AS (
      SELECT role, k, cl, [{", ".join(f"avg(f[{i + 1}])" for i in range(DIMS))}] AS m
      FROM assigned GROUP BY role, k, cl),
    slots AS (SELECT role, k, rnd, centres, unnest(range(1, len(centres) + 1)) AS i FROM cur),
    packed AS (
      SELECT s.role, s.k, s.rnd + 1 AS rnd, list(coalesce(m.m, s.centres[s.i]) ORDER BY s.i) AS centres,
             any_value(s.centres) AS old
      FROM slots s LEFT JOIN means m ON m.role = s.role AND m.k = s.k AND m.cl = s.i
      GROUP BY s.role, s.k, s.rnd)
    SELECT role, k, rnd, centres, {_moved_sql("centres", "old")} <= {TOLERANCE} AS done FROM packed)),
final_centres AS (
  SELECT km.role, km.k, km.rnd AS rounds, km.centres
  FROM km JOIN (SELECT role, k, max(rnd) AS last FROM km GROUP BY role, k) x
    ON km.role = x.role AND km.k = x.k AND km.rnd = x.last),
final_dists AS (
  SELECT p.role, f.k, f.rounds, p.player, p.features, {_distances_sql("p.features", "f.centres")} AS d
  FROM points p JOIN final_centres f USING (role)),
final_assigned AS (
  SELECT role, k, rounds, player, features, CAST(list_position(d, list_min(d)) - 1 AS INTEGER) AS cluster,
         list_min(d) AS distance
  FROM final_dists),
segments AS (SELECT role, player, cluster, features FROM final_assigned WHERE k = {K_SEGMENTS}),
bat_segments AS (SELECT player, cluster FROM segments WHERE role = 'bat'),
bowl_segments AS (SELECT player, cluster FROM segments WHERE role = 'bowl')
"""

SEGMENT_BATTERS_SQL = f"WITH RECURSIVE {KMEANS_CTES} SELECT player, cluster FROM bat_segments"

SEGMENT_BOWLERS_SQL = f"WITH RECURSIVE {KMEANS_CTES} SELECT player, cluster FROM bowl_segments"

EXPORT_SEGMENT_ASSIGNMENTS_SQL = f"WITH RECURSIVE {KMEANS_CTES} SELECT role, player, cluster FROM segments"

KMEANS_COST_BY_K_SQL = f"""
WITH RECURSIVE {KMEANS_CTES}
SELECT role, CAST(k AS INTEGER) AS k, CAST(max(rounds) AS INTEGER) AS rounds, count(*) AS players,
       sum(distance) AS cost
FROM final_assigned GROUP BY role, k
"""

SEGMENT_PROFILES_SQL = f"""
WITH RECURSIVE {KMEANS_CTES},
profile_means AS (
  SELECT role, cluster, count(*) AS members, [{", ".join(f"avg(features[{i + 1}])" for i in range(DIMS))}] AS centre
  FROM segments GROUP BY role, cluster)
SELECT s.role, s.cluster, any_value(m.members) AS members, any_value(m.centre) AS features,
       sum({" + ".join(f"(s.features[{i + 1}] - m.centre[{i + 1}]) * (s.features[{i + 1}] - m.centre[{i + 1}])" for i in range(DIMS))})
         AS cost
FROM segments s JOIN profile_means m USING (role, cluster)
GROUP BY s.role, s.cluster
"""


def _status_sql(rows: str, features: str) -> str:
    return f"""
  SELECT r.player, CASE WHEN count(*) > 1 THEN 'conflicting' WHEN any_value(f.features) IS NULL THEN 'no_features'
                        ELSE 'ok' END AS status
  FROM {rows} r LEFT JOIN {features} f USING (player) GROUP BY r.player"""


def _coverage_sql() -> str:
    from crease.plans.feed import DELIVERIES_CTES

    return f"""
WITH {CAREERS_CTES}, {DELIVERIES_CTES},
bat_status AS ({_status_sql("batting_rows", "bat_features")}),
bowl_status AS ({_status_sql("bowling_rows", "bowl_features")}),
named AS (
  SELECT 'bat' AS role, player, count(*) AS deliveries FROM (
    SELECT DISTINCT match_id, line_no, unnest([striker, non_striker]) AS player FROM deliveries)
  WHERE player IS NOT NULL GROUP BY player
  UNION ALL
  SELECT 'bowl', bowler, count(*) FROM deliveries WHERE bowler IS NOT NULL GROUP BY bowler)
SELECT n.role, n.player, n.deliveries, coalesce(s.status, 'no_career') AS status
FROM named n LEFT JOIN (
  SELECT 'bat' AS role, * FROM bat_status UNION ALL SELECT 'bowl', * FROM bowl_status) s
  ON s.role = n.role AND s.player = n.player
"""


CAREER_COVERAGE_REPORT_SQL = _coverage_sql()


def _quarantine_sql(table: str, header: list[str], columns: list[str], fields: dict[str, str]) -> str:
    is_header = " AND ".join(f"{c} IS NOT DISTINCT FROM '{h}'" for c, h in zip(columns, header))
    cells = " UNION ALL ".join(f"SELECT player, '{name}' AS field, {src} AS value FROM kept" for name, src in fields.items())
    return f"""
WITH kept AS (SELECT * FROM {table} WHERE NOT ({is_header})),
cells AS ({cells})
SELECT DISTINCT player, field, value FROM cells
WHERE value IS NULL
   OR (trim(value) <> '-' AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
"""


BATTING_CAREER_QUARANTINE_SQL = _quarantine_sql("batting_careers", BATTING_HEADER, BATTING_CAREER_COLUMNS, C.BATTING_FIELDS)
BOWLING_CAREER_QUARANTINE_SQL = _quarantine_sql("bowling_careers", BOWLING_HEADER, BOWLING_CAREER_COLUMNS, C.BOWLING_FIELDS)

PLAYERS_LEFT_OUT_OF_SEGMENTS_SQL = f"""
WITH {CAREERS_CTES},
bat_status AS ({_status_sql("batting_rows", "bat_features")}),
bowl_status AS ({_status_sql("bowling_rows", "bowl_features")})
SELECT role, player, status AS reason FROM (
  SELECT 'bat' AS role, * FROM bat_status UNION ALL SELECT 'bowl', * FROM bowl_status)
WHERE status <> 'ok'
"""
