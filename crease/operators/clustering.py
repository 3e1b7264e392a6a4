"""K-means segmentation of players by career feature vectors.

``pyspark.ml.clustering.KMeans`` cannot start from given centres and
stops on a per-centre tolerance, while segments here must start from a
repeatable hash order of names and stop on the summed squared movement
of all centres.  So the loop is written with DataFrames:

* points stay cached on the executors; only the k centres of each model
  travel, as literals inside the assignment expression;
* one round is one aggregation (count and mean per cluster) whose k rows
  per model come back to the driver;
* several independent models (two roles, several values of k) share the
  same pass over the points, so a sweep over k costs one job per round
  rather than one per model and round.

A model is identified by the values of its key columns (``role``, or
``role`` and ``k``).  Centres can be saved every round to a folder and a
stopped run resumes from the last finished round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.hashing import hash_uniform, table_identity
from crease.functions.vectors import squared_distance_cols

Centres = dict[tuple, list[list[float]]]


def seed_centres(points: DataFrame, key: Sequence[str], k: int, seed: int = 1) -> DataFrame:
    """The first ``k`` points of each model by (hash of name, name), numbered 0..k-1.

    Each model's top k is a distributed take-ordered (every partition
    keeps k candidates), so no model's points meet in one task.  The k
    rows per model come back to the driver and are returned as a small
    local DataFrame: key columns, cluster, player, features.
    """
    spark = points.sparkSession
    models = [tuple(r) for r in points.select(*key).distinct().collect()]
    rows = []
    for values in models:
        top = (
            points.filter(_model_condition(key, values))
            .withColumn("_h", hash_uniform(seed, F.col("player")))
            .orderBy("_h", "player")
            .limit(k)
            .select("player", "features")
            .collect()
        )
        rows.extend((*values, i, r["player"], r["features"]) for i, r in enumerate(top))
    fields = [points.schema[c] for c in key]
    schema = T.StructType(
        fields
        + [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("player", T.StringType()),
            T.StructField("features", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def centres_from_rows(rows: DataFrame, key: Sequence[str]) -> Centres:
    """Collect a (key, cluster, features) table of centres: k rows per model."""
    out: Centres = {}
    for r in rows.select(*key, "cluster", "features").orderBy(*key, "cluster").collect():
        out.setdefault(tuple(r[c] for c in key), []).append(list(r["features"]))
    return out


def _model_condition(key: Sequence[str], values: tuple) -> F.Column:
    cond = None
    for c, v in zip(key, values):
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return cond


def _sql_value(value) -> str:
    """A SQL literal for a key value or a centre coordinate (doubles exact, as ``D`` literals)."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def _centres_sql(key: Sequence[str], centres: Centres) -> str:
    """The centre list of a point's model as one SQL expression, built without a JVM call per number."""
    branches = []
    for values, model_centres in centres.items():
        cond = " AND ".join(f"`{c}` = {_sql_value(v)}" for c, v in zip(key, values))
        rows = ", ".join(f"array({', '.join(_sql_value(float(x)) for x in centre)})" for centre in model_centres)
        branches.append(f"WHEN {cond} THEN array({rows})")
    return f"CASE {' '.join(branches)} END"


def _nearest(points: DataFrame, key: Sequence[str], centres: Centres) -> DataFrame:
    """Points of the given models with ``_b``: struct (distance, cluster) of the nearest centre.

    Squared Euclidean distance; the smallest cluster number wins ties
    because structs compare field by field.  Each point meets only its
    own model's centres.
    """
    known = points.withColumn("_centres", F.expr(_centres_sql(key, centres))).filter(F.col("_centres").isNotNull())

    def distance(c):
        return F.aggregate(
            F.zip_with(F.col("features"), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )

    candidates = F.transform(
        F.col("_centres"), lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))
    )
    return known.withColumn("_b", F.array_min(candidates)).drop("_centres")


def assign(points: DataFrame, key: Sequence[str], centres: Centres) -> DataFrame:
    """key columns, player, cluster, distance: each point's nearest centre."""
    return _nearest(points, key, centres).select(
        *key, "player", F.col("_b.cluster").cast("int").alias("cluster"), F.col("_b.distance").alias("distance")
    )


def _round_stats(points: DataFrame, key: Sequence[str], centres: Centres, dims: int) -> dict[tuple, dict[int, tuple]]:
    """One distributed pass: members and mean vector per (model, cluster)."""
    assigned = _nearest(points, key, centres).select(*key, F.col("_b.cluster").alias("cluster"), "features")
    stats = assigned.groupBy(*key, "cluster").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(F.col("features").getItem(i)).alias(f"m{i}") for i in range(dims)],
    )
    out: dict[tuple, dict[int, tuple]] = {}
    for r in stats.collect():
        out.setdefault(tuple(r[c] for c in key), {})[r["cluster"]] = (r["members"], [r[f"m{i}"] for i in range(dims)])
    return out


def shift(old: list[list[float]], new: list[list[float]]) -> float:
    """Sum over clusters of the squared distance each centre moved."""
    return float(sum(sum((a - b) ** 2 for a, b in zip(o, n)) for o, n in zip(old, new)))


_STATE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("done", T.BooleanType()),
        T.StructField("identity", T.StringType()),
    ]
)


def _model_name(values: tuple) -> str:
    return "\u0001".join(str(v) for v in values)


def _load_state(spark: SparkSession, state_dir: str, names: dict[str, tuple], expected_rows: int, identity: str):
    """The last complete round saved for these points, or None; raises for state of other points."""
    try:
        saved = spark.read.schema(_STATE_SCHEMA).parquet(state_dir)
    except AnalysisException:
        return None
    if saved.filter(~F.col("identity").eqNullSafe(F.lit(identity))).head(1):
        raise ValueError(f"{state_dir}: state of other data; name a new folder")
    counts = saved.groupBy("round").count().collect()
    finished = sorted(r["round"] for r in counts if r["count"] == expected_rows)
    if not finished:
        return None
    last = finished[-1]
    complete = saved.filter(F.col("round").isin(finished))
    first_done = {
        r["model"]: r["first"]
        for r in complete.filter("done").groupBy("model").agg(F.min("round").alias("first")).collect()
    }
    centres: Centres = {}
    rounds: dict[tuple, int] = {}
    for r in complete.filter(F.col("round") == last).orderBy("model", "cluster").collect():
        values = names[r["model"]]
        centres.setdefault(values, []).append(list(r["features"]))
        rounds[values] = first_done.get(r["model"], last)
    return last, centres, rounds


def _finished_at(spark: SparkSession, state_dir: str, round_no: int, names: dict[str, tuple]) -> set:
    saved = spark.read.schema(_STATE_SCHEMA).parquet(state_dir)
    rows = saved.filter((F.col("round") == round_no) & F.col("done")).select("model").distinct().collect()
    return {names[r["model"]] for r in rows}


def fit(
    points: DataFrame,
    key: Sequence[str],
    init: Centres,
    tol: float = 1e-4,
    max_iter: int = 100,
    state_dir: str | None = None,
) -> tuple[Centres, dict[tuple, int]]:
    """Lloyd iterations for every model in ``init`` at once.

    A round assigns every point to its nearest centre, then moves each
    centre to its members' mean (a centre without members stays).  A
    model stops after the first round whose summed squared centre
    movement is at most ``tol``, or after ``max_iter`` rounds; at least
    one round always runs.  Returns the final centres and the number of
    rounds each model ran.

    With ``state_dir`` the centres of every finished round are appended
    there, and a rerun resumes from the last complete round.  State that
    came from other points is refused.
    """
    spark = points.sparkSession
    dims = len(next(iter(init.values()))[0]) if init else 0
    centres = {m: [list(c) for c in cs] for m, cs in init.items()}
    rounds = {m: 0 for m in init}
    active = set(init)
    start = 1
    names = {_model_name(m): m for m in init}
    expected_rows = sum(len(cs) for cs in init.values())
    if state_dir is not None:
        identity = table_identity(points)
        resumed = _load_state(spark, state_dir, names, expected_rows, identity)
        if resumed is not None:
            last, centres, rounds = resumed
            active = {m for m in init if rounds[m] == last and m not in _finished_at(spark, state_dir, last, names)}
            start = last + 1
    owned = not points.is_cached
    cached = points.persist() if owned else points
    try:
        for r in range(start, max_iter + 1):
            if not active:
                break
            live = {m: centres[m] for m in active}
            stats = _round_stats(cached, key, live, dims)
            finished = set()
            for m in live:
                old = centres[m]
                moved = stats.get(m, {})
                new = [list(moved[i][1]) if i in moved else list(old[i]) for i in range(len(old))]
                centres[m] = new
                rounds[m] = r
                if shift(old, new) <= tol:
                    finished.add(m)
            if state_dir is not None:
                rows = [
                    (_model_name(m), r, i, [float(x) for x in c], m not in active or m in finished, identity)
                    for m, cs in centres.items()
                    for i, c in enumerate(cs)
                ]
                spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1).write.mode("append").parquet(state_dir)
            active -= finished
    finally:
        if owned:
            cached.unpersist()
    return centres, rounds


def update_step(assigned: DataFrame, points: DataFrame, seeds: DataFrame, key: Sequence[str], dims: int) -> DataFrame:
    """One update round as a table: members and mean per seed centre (empty keeps the seed)."""
    joined = assigned.join(points, [*key, "player"])
    means = joined.groupBy(*key, "cluster").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(F.col("features").getItem(i)).alias(f"m{i}") for i in range(dims)],
    )
    out = seeds.join(F.broadcast(means), [*key, "cluster"], "left")
    return out.select(
        *key,
        "cluster",
        F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
        F.when(F.col("members").isNull(), F.col("features"))
        .otherwise(F.array(*[F.col(f"m{i}") for i in range(dims)]))
        .alias("features"),
    )


def centre_shift(old: DataFrame, new: DataFrame, key: Sequence[str], dims: int) -> DataFrame:
    """Per model, the summed squared movement between two centre tables."""
    o = old.select(*key, "cluster", F.col("features").alias("_old"))
    n = new.select(*key, "cluster", F.col("features").alias("_new"))
    moved = o.join(n, [*key, "cluster"])
    return moved.groupBy(*key).agg(F.sum(squared_distance_cols(F.col("_old"), F.col("_new"), dims)).alias("shift"))


def profiles(assigned: DataFrame, points: DataFrame, key: Sequence[str], dims: int) -> DataFrame:
    """Per (model, cluster) with members: size, mean vector, and cost around that mean."""
    joined = assigned.select(*key, "player", "cluster").join(points, [*key, "player"])
    means = joined.groupBy(*key, "cluster").agg(
        F.count(F.lit(1)).alias("members"),
        F.array(*[F.avg(F.col("features").getItem(i)) for i in range(dims)]).alias("centre"),
    )
    # One row per (model, cluster): bounded by the number of segments.
    with_mean = joined.join(F.broadcast(means), [*key, "cluster"])
    cost = with_mean.groupBy(*key, "cluster").agg(
        F.sum(squared_distance_cols(F.col("features"), F.col("centre"), dims)).alias("cost")
    )
    return means.join(cost, [*key, "cluster"]).select(
        *key, "cluster", "members", F.col("centre").alias("features"), "cost"
    )
