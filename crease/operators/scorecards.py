"""Scorecards over many innings at once: totals, results, overs, wickets, survival.

Every operator here groups or orders within a match, so it runs on the
``match_id`` partitioning that ``deliveries`` already produced; the
windows are partitioned by innings (a few hundred rows each) and never
span the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import outcomes as O

INNINGS = ["match_id", "innings"]


def innings_totals(deliveries_df: DataFrame) -> DataFrame:
    """Runs (off the bat plus extras), wickets and legal balls per innings.

    ``batting_team`` is the innings' most frequent non-null batting team,
    the smallest name on ties.
    """
    return deliveries_df.groupBy(*INNINGS).agg(
        F.mode("batting_team", deterministic=True).alias("batting_team"),
        F.sum(O.total_runs(F.col("runs_off_bat"), F.col("extras"))).cast("long").alias("runs"),
        F.count_if(O.is_dismissal(F.col("wicket_kind"))).alias("wickets"),
        F.count_if(O.is_legal(F.col("extra_kind"))).alias("legal_balls"),
    )


def result_label(runs1: F.Column, runs2: F.Column) -> F.Column:
    """'Team1', 'Team2' or 'Draw' by total runs; null when either side is missing."""
    return (
        F.when(runs1.isNull() | runs2.isNull(), F.lit(None).cast("string"))
        .when(runs1 > runs2, F.lit("Team1"))
        .when(runs1 < runs2, F.lit("Team2"))
        .otherwise(F.lit("Draw"))
    )


def match_results(totals: DataFrame) -> DataFrame:
    """One row per match: both sides' teams and runs, and the result.

    Innings numbers other than 1 and 2 are ignored.  The side batting
    second is scored on every delivery it has, even past the target.
    """
    def side(n: int, column: str) -> F.Column:
        return F.max(F.when(F.col("innings") == F.lit(n), F.col(column)))

    per_match = totals.groupBy("match_id").agg(
        side(1, "batting_team").alias("team1"),
        side(1, "runs").alias("runs1"),
        side(2, "batting_team").alias("team2"),
        side(2, "runs").alias("runs2"),
    )
    return per_match.withColumn("result", result_label(F.col("runs1"), F.col("runs2")))


def forecast_results(balls: DataFrame) -> DataFrame:
    """Per match forecast totals from scored deliveries (``runs`` and ``status``).

    runs1/wickets1 and runs2/wickets2 are innings 1 and 2 sums (null
    runs count 0; wickets are 'out' rows), null when the innings has no
    rows.
    """
    per_innings = balls.groupBy(*INNINGS).agg(
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.count_if(F.col("status") == F.lit("out")).alias("wickets"),
    )

    def side(n: int, column: str) -> F.Column:
        return F.max(F.when(F.col("innings") == F.lit(n), F.col(column)))

    per_match = per_innings.groupBy("match_id").agg(
        side(1, "runs").alias("runs1"),
        side(1, "wickets").alias("wickets1"),
        side(2, "runs").alias("runs2"),
        side(2, "wickets").alias("wickets2"),
    )
    return per_match.withColumn("result", result_label(F.col("runs1"), F.col("runs2")))


def over_progression(deliveries_df: DataFrame) -> DataFrame:
    """Runs and wickets per over and the running score at its end, partial overs included."""
    overs = (
        deliveries_df.filter(F.col("over_no").isNotNull())
        .groupBy("match_id", "innings", "over_no")
        .agg(
            F.sum(O.total_runs(F.col("runs_off_bat"), F.col("extras"))).cast("long").alias("over_runs"),
            F.count_if(O.is_dismissal(F.col("wicket_kind"))).alias("over_wickets"),
        )
    )
    running = Window.partitionBy(*INNINGS).orderBy("over_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return overs.select(
        "match_id", "innings", "over_no", "over_runs", "over_wickets",
        F.sum("over_runs").over(running).cast("long").alias("total_runs"),
        F.sum("over_wickets").over(running).cast("long").alias("total_wickets"),
    )


def fall_of_wickets(deliveries_df: DataFrame) -> DataFrame:
    """Each dismissal in order with its wicket number and the score when it fell."""
    running = Window.partitionBy(*INNINGS).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = deliveries_df.select(
        "match_id", "innings", "seq", "line_no", "striker", "player_out", "bowler", "wicket_kind", "over_ball",
        F.sum(O.total_runs(F.col("runs_off_bat"), F.col("extras"))).over(running).cast("long").alias("score"),
    )
    wickets = scored.filter(O.is_dismissal(F.col("wicket_kind")))
    order = Window.partitionBy(*INNINGS).orderBy("seq")
    return wickets.select(
        "match_id", "innings",
        F.row_number().over(order).cast("int").alias("wicket_no"),
        "line_no",
        F.coalesce(F.col("player_out"), F.col("striker")).alias("batter"),
        "bowler", "wicket_kind", "over_ball", "score",
    )


def survival_status(balls: DataFrame, threshold: float = 0.5, batter: str = "batter") -> DataFrame:
    """Add ``survival`` and ``status`` for each batter through each innings.

    ``balls`` needs match_id, innings, seq, the batter column and ``pw``.
    Survival is 1 minus the running sum of ``pw`` (null adds 0) rounded to
    9 decimals, so the threshold is not crossed early by rounding error.
    ``status`` is 'in' while survival stays at or above ``threshold``,
    'out' on the first ball below it and 'after' on every later ball; a
    null batter gives null survival and status.
    """
    per_batter = Window.partitionBy("match_id", "innings", batter).orderBy("seq")
    running = per_batter.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_survival = balls.withColumn(
        "survival",
        F.when(
            F.col(batter).isNotNull(),
            F.lit(1.0) - F.round(F.sum(F.coalesce(F.col("pw"), F.lit(0.0))).over(running), 9),
        ),
    )
    below = F.coalesce(F.col("survival") < F.lit(threshold), F.lit(False))
    crossed = F.sum(below.cast("int")).over(running)
    return with_survival.withColumn(
        "status",
        F.when(F.col(batter).isNull(), F.lit(None).cast("string"))
        .when(crossed == 0, F.lit("in"))
        .when((crossed == 1) & below, F.lit("out"))
        .otherwise(F.lit("after")),
    )


def over_of_legal_ball(seq: F.Column, first_over_balls: int = 6) -> F.Column:
    """Over number of the ``seq``-th legal ball when the first over has ``first_over_balls`` balls."""
    return (F.floor((seq + F.lit(5 - first_over_balls)) / F.lit(6)) + F.lit(1)).cast("int")
