"""Matrix-factorisation fallback: one ALS model per outcome over pair probabilities.

Each outcome's probabilities form a sparse batter x bowler rating
matrix; explicit-feedback ALS (``pyspark.ml.recommendation.ALS``) learns
rank-10 factors for every batter and bowler, and the dot product of two
players' factors predicts the probability for a pair never observed.
Predictions are computed by joining factor tables to request tables, so
unknown players surface as unresolved rows instead of NaN or errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.hashing import hash_uniform, table_identity
from crease.functions.vectors import dot
from crease.schemas import OUTCOMES, PROB_COLUMNS
from crease.session import keep

RANK = 10
ROUNDS = 10
REGULARISATION = 0.01
SEED = 1

#: Least number of groups that batters and bowlers are cut into for predictions, and the
#: number of players whose factors (560 bytes each) one task may hold before there are more.
PLAYER_GROUPS = 4
PLAYERS_PER_TASK = 400_000


def player_index(pairs: DataFrame) -> DataFrame:
    """Dense 0-based ids per role, most pairs first, ties by name (code point order).

    A distributed sort is written once with each row's place in its partition.  How many
    players of the role the partitions before hold gives the rest of the id; that table
    has a row per role and partition, so no role's players have to meet in a single task.
    """
    counts = (
        pairs.select(F.lit("bat").alias("role"), F.col("batter").alias("player"))
        .unionByName(pairs.select(F.lit("bowl").alias("role"), F.col("bowler").alias("player")))
        .groupBy("role", "player")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    ordered = counts.orderBy("role", F.col("pairs").desc(), "player")
    placed = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    placed = keep(pairs.sparkSession, placed, "player-order")
    before = Window.partitionBy("role").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("role", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_players"))
    parts = parts.select("role", "_part", "_first", F.coalesce(F.sum("_players").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(parts), ["role", "_part"]).select(
        "role", "player", (F.col("_before") + F.col("_place") - F.col("_first")).cast("int").alias("idx"), "pairs"
    )


def rating_triples(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """(outcome, user, item, rating): seven ratings per observed pair, zeros kept."""
    bat = index.filter(F.col("role") == "bat").select(F.col("player").alias("batter"), F.col("idx").alias("user"))
    bowl = index.filter(F.col("role") == "bowl").select(F.col("player").alias("bowler"), F.col("idx").alias("item"))
    keyed = pairs.join(bat, "batter").join(bowl, "bowler")
    return keyed.select(
        "user", "item",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(p).alias("rating")) for o, p in zip(OUTCOMES, PROB_COLUMNS)])).alias("_r"),
    ).select(F.col("_r.outcome").alias("outcome"), "user", "item", F.col("_r.rating").alias("rating"))


def _model_path(model_dir: str, outcome: str) -> str:
    return f"{model_dir}/outcome={outcome}"


def _claim(spark: SparkSession, folder: str, settings: tuple) -> None:
    """Save the settings of a new model folder; raise if they differ from those of an old one."""
    schema = "rank int, rounds int, regularisation double, seed int, identity string"
    try:
        saved = spark.read.schema(schema).parquet(folder).first()
    except AnalysisException:
        saved = None
    if saved is None:
        spark.createDataFrame([settings], schema).coalesce(1).write.mode("overwrite").parquet(folder)
    elif tuple(saved) != settings:
        raise ValueError(f"{folder}: models of other data or settings; name a new folder")


def _saved_model(path: str) -> ALSModel | None:
    try:
        return ALSModel.load(path)
    except (AnalysisException, Py4JJavaError) as error:
        if "not exist" in str(error):
            return None
        raise


def fit_models(ratings: DataFrame, model_dir: str | None = None, rank: int = RANK, rounds: int = ROUNDS,
               reg: float = REGULARISATION, seed: int = SEED, identity: str = "") -> dict[str, ALSModel]:
    """Seven independent explicit-feedback ALS fits, one per outcome.

    With ``model_dir`` each fitted model is saved, and a rerun loads the saved
    ones, refitting only outcomes whose models are missing.  Rank, rounds,
    regularisation, seed and ``identity``, which names the training data, are saved
    with them; a folder of other settings or data is refused.
    """
    spark = ratings.sparkSession
    if model_dir is not None:
        _claim(spark, f"{model_dir}/settings", (rank, rounds, float(reg), seed, identity))
    blocks = max(10, spark.sparkContext.defaultParallelism)
    cached = ratings.persist()
    models: dict[str, ALSModel] = {}
    try:
        for o in OUTCOMES:
            saved = _saved_model(_model_path(model_dir, o)) if model_dir is not None else None
            if saved is not None:
                models[o] = saved
                continue
            als = ALS(
                rank=rank, maxIter=rounds, regParam=reg, seed=seed, userCol="user", itemCol="item",
                ratingCol="rating", numUserBlocks=blocks, numItemBlocks=blocks, implicitPrefs=False, nonnegative=False, coldStartStrategy="nan",
            )
            model = als.fit(cached.filter(F.col("outcome") == o).select("user", "item", "rating"))
            if model_dir is not None:
                model.write().overwrite().save(_model_path(model_dir, o))
            models[o] = model
    finally:
        cached.unpersist()
    return models


def factor_table(models: dict[str, ALSModel], index: DataFrame) -> DataFrame:
    """(outcome, role, player, features) for every indexed player of every model."""
    parts = []
    for o, model in models.items():
        for role, frame in (("bat", model.userFactors), ("bowl", model.itemFactors)):
            names = index.filter(F.col("role") == role).select("player", F.col("idx").alias("id"))
            parts.append(
                frame.join(names, "id").select(
                    F.lit(o).alias("outcome"), F.lit(role).alias("role"), "player",
                    F.col("features").cast("array<double>").alias("features"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def factors_of_pairs(pairs: DataFrame, model_dir: str | None = None):
    """(factor table, ratings, index) from seven ALS fits over a written table of pair probabilities."""
    spark = pairs.sparkSession
    index = keep(spark, player_index(pairs), "players")
    ratings = keep(spark, rating_triples(pairs, index), "ratings")
    models = fit_models(ratings, model_dir, identity=table_identity(pairs) if model_dir is not None else "")
    return factor_table(models, index), ratings, index


def hashed_factors(players: DataFrame, dims: int = RANK, seed: int = SEED, shift: float = 0.25) -> DataFrame:
    """Repeatable stand-in factors: (outcome, role, player, features) from name hashes.

    Element d for outcome o is ``hash_uniform(seed, o:role:player:d) - shift``.
    ``players`` has role and player.
    """
    return players.select(
        "role", "player", F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome")
    ).select(
        "outcome", "role", "player",
        F.array(
            *[
                hash_uniform(seed, F.concat_ws(":", F.col("outcome"), F.col("role"), F.col("player"), F.lit(str(d))))
                - F.lit(shift)
                for d in range(dims)
            ]
        ).alias("features"),
    )


def wide_factors(factors: DataFrame) -> DataFrame:
    """One row per (role, player) with one factor array column ``f_<outcome>`` per outcome."""
    return factors.groupBy("role", "player").agg(
        *[F.max(F.when(F.col("outcome") == o, F.col("features"))).alias(f"f_{o}") for o in OUTCOMES]
    )


def _dot_products(dims: int, names: list[str]):
    """A task's work for ``predict``: players' factors come first, then the pairs that need them."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, dict[str, int]] = {"batter": {}, "bowler": {}}
        parts: list[np.ndarray] = [np.empty((0, dims, len(OUTCOMES)))]
        known = 0
        for batch in batches:
            is_pair = batch.column("features").is_null()
            players, pairs = batch.filter(pc.invert(is_pair)), batch.filter(is_pair)
            if players.num_rows:
                values = players.column("features").flatten().to_numpy(zero_copy_only=False)
                parts.append(values.reshape(-1, dims, len(OUTCOMES)))
                for place, row in enumerate(zip(*(players.column(role).to_pylist() for role in places)), known):
                    for of_role, player in zip(places.values(), row):
                        if player is not None:
                            of_role[player] = place
                known += players.num_rows
            if not pairs.num_rows:
                continue
            if len(parts) > 1:
                parts = [np.concatenate(parts)]
            bat, bowl = (
                np.array([of_role.get(p, -1) for p in pairs.column(role).to_pylist()]) for role, of_role in places.items()
            )
            scored = np.flatnonzero((bat >= 0) & (bowl >= 0))
            products = parts[0][bat[scored]] * parts[0][bowl[scored]]
            ratings = products[:, 0].copy()
            for d in range(1, dims):
                ratings += products[:, d]
            # Factors that are null have become NaN, and are null again in the result.
            columns = [pairs.column(role).take(pa.array(scored)) for role in places]
            columns += [pa.array(ratings[:, i], pa.float64(), from_pandas=True) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=[*places, *names])

    return score


def predict(requests: DataFrame, factors: DataFrame, dims: int = RANK, prefix: str = "r") -> DataFrame:
    """Raw predicted ratings ``<prefix>0 .. <prefix>w`` for requested pairs whose players both have factors.

    A player's factors are many times longer than a pair's names, and players meet many
    others.  So factors don't travel with the pairs: batters and bowlers are each cut into
    groups, every two groups meet in one task, and a pair moves once, by name, to the task
    that has both players' factors.
    """
    features = F.array(*[F.get(f"f_{o}", F.lit(d)) for d in range(dims) for o in OUTCOMES])
    wide = wide_factors(factors.filter(F.col("role").isin("bat", "bowl") & F.col("player").isNotNull()))
    players = keep(requests.sparkSession, wide.select("role", "player", features.alias("features")), "player-factors")
    groups = max(PLAYER_GROUPS, -(-players.count() // PLAYERS_PER_TASK))

    def group(player: str) -> F.Column:
        return F.pmod(F.xxhash64(player), F.lit(groups)).cast("int")

    is_bat = F.col("role") == F.lit("bat")
    copies = players.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    copies = copies.select(
        F.when(is_bat, group("player") * groups + F.col("other")).otherwise(F.col("other") * groups + group("player")).alias("task"),
        F.when(is_bat, F.col("player")).alias("batter"), F.when(~is_bat, F.col("player")).alias("bowler"), "features",
    )
    pairs = requests.filter(F.col("batter").isNotNull() & F.col("bowler").isNotNull()).select(
        (group("batter") * groups + group("bowler")).alias("task"), "batter", "bowler", F.lit(None).cast("array<double>").alias("features")
    )
    met = copies.unionByName(pairs).repartitionById(groups * groups, "task").sortWithinPartitions(F.col("features").isNull())
    names = [f"{prefix}{o}" for o in OUTCOMES]
    schema = ", ".join(["batter string", "bowler string", *[f"{n} double" for n in names]])
    return met.select("batter", "bowler", "features").mapInArrow(_dot_products(dims, names), schema)


def fit_error(ratings: DataFrame, factors: DataFrame, index: DataFrame, dims: int = RANK) -> DataFrame:
    """Per outcome: ratings, mean rating, constant-baseline RMSE and model RMSE on the training pairs."""
    bat = index.filter(F.col("role") == "bat").select(F.col("idx").alias("user"), F.col("player").alias("_b"))
    bowl = index.filter(F.col("role") == "bowl").select(F.col("idx").alias("item"), F.col("player").alias("_w"))
    fb = factors.filter(F.col("role") == "bat").select("outcome", F.col("player").alias("_b"), F.col("features").alias("fb"))
    fw = factors.filter(F.col("role") == "bowl").select("outcome", F.col("player").alias("_w"), F.col("features").alias("fw"))
    scored = (
        ratings.join(bat, "user").join(bowl, "item")
        .join(fb, ["outcome", "_b"]).join(fw, ["outcome", "_w"])
        .withColumn("pred", dot(F.col("fb"), F.col("fw"), dims))
    )
    stats = scored.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2))).alias("rmse"),
        F.var_pop("rating").alias("_var"),
    )
    return stats.select("outcome", "ratings", "mean_rating", F.sqrt("_var").alias("baseline_rmse"), "rmse")
