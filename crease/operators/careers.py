"""Career statistics: typed loading, feature vectors, and careers rebuilt from the feed.

Scraped career files repeat their header line inside the data, repeat
rows, and sometimes hold two different rows for one name.  Loading drops
every header row, counts identical rows once and leaves out names whose
rows disagree, since there is no way to tell which is right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import outcomes as O
from crease.functions.vectors import all_finite
from crease.schemas import BATTING_HEADER, BOWLING_HEADER

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Typed column -> source text column, per role.
BATTING_FIELDS = {
    "matches": "mat", "average": "ave", "strike_rate": "strike_rate",
    "fifties": "fifties", "fours": "fours", "sixes": "sixes",
}
BOWLING_FIELDS = {
    "matches": "mat", "maidens": "maidens", "wickets": "wickets",
    "average": "ave", "economy": "economy", "strike_rate": "strike_rate",
}


def parse_decimal(text: F.Column) -> F.Column:
    """Trimmed text read as a plain decimal number; anything else is null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.cast("double"))


def drop_header_rows(raw: DataFrame, header: list[str]) -> DataFrame:
    """Remove every row equal in all columns to ``header``, wherever it recurs."""
    same = None
    for column, value in zip(raw.columns, header):
        cond = F.col(column).eqNullSafe(F.lit(value))
        same = cond if same is None else same & cond
    return raw.filter(~same)


def unique_career_rows(raw: DataFrame, header: list[str]) -> DataFrame:
    """Header rows dropped; one row per player with ``variants`` distinct rows.

    Columns: player, variants, and the text fields of the row when
    ``variants`` is 1 (null otherwise).  Careers are one row per player,
    so the per-player aggregation is small and never hot.
    """
    rows = drop_header_rows(raw, header)
    others = [c for c in raw.columns if c != "player"]
    per_row = rows.groupBy(*raw.columns).agg(F.lit(1).alias("_one"))
    per_player = per_row.groupBy("player").agg(
        F.count(F.lit(1)).alias("variants"), F.first(F.struct(*others)).alias("_row")
    )
    return per_player.select(
        "player", "variants",
        *[F.when(F.col("variants") == 1, F.col(f"_row.{c}")).alias(c) for c in others],
    )


def typed_careers(raw: DataFrame, header: list[str], fields: dict[str, str]) -> DataFrame:
    """One row per player with a single distinct row, numeric fields typed as DOUBLE."""
    unique = unique_career_rows(raw, header).filter(F.col("variants") == 1)
    return unique.select("player", *[parse_decimal(F.col(src)).alias(name) for name, src in fields.items()])


def batting_careers(raw: DataFrame) -> DataFrame:
    return typed_careers(raw, BATTING_HEADER, BATTING_FIELDS)


def bowling_careers(raw: DataFrame) -> DataFrame:
    return typed_careers(raw, BOWLING_HEADER, BOWLING_FIELDS)


def career_quarantine(raw: DataFrame, header: list[str], fields: dict[str, str]) -> DataFrame:
    """Rows whose read fields hold '' (or nothing) or text that is neither a number nor '-'.

    One row per (player, field) with the offending value.  Header rows
    are not reported.
    """
    rows = drop_header_rows(raw, header)
    cells = rows.select(
        "player",
        F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(src).alias("value")) for name, src in fields.items()])).alias("_c"),
    ).select("player", "_c.field", "_c.value")
    bad = F.col("value").isNull() | (
        (F.trim(F.col("value")) != F.lit("-")) & ~F.trim(F.col("value")).rlike(_DECIMAL)
    )
    return cells.filter(bad).distinct()


def _vector(values: list[F.Column]) -> F.Column:
    return F.when(all_finite(values), F.array(*values))


def _per_match(column: str) -> F.Column:
    return F.try_divide(F.col(column), F.col("matches"))


def batting_features(careers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """[average, strike rate, fifties, fours and sixes per match], null if any is unusable."""
    per_match = _per_match
    values = [F.col("average"), F.col("strike_rate"), per_match("fifties"), per_match("fours"), per_match("sixes")]
    return careers.select(*by, "player", _vector(values).alias("features"))


def bowling_features(careers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """[maidens and wickets per match, average, economy, strike rate], null if any is unusable."""
    per_match = _per_match
    values = [per_match("maidens"), per_match("wickets"), F.col("average"), F.col("economy"), F.col("strike_rate")]
    return careers.select(*by, "player", _vector(values).alias("features"))


def batting_from_feed(deliveries_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Batting careers recomputed from deliveries, one row per striker (and value of the columns ``by``).

    Aggregated first per (striker, match) on the feed's ``match_id``
    partitioning, then per striker, so the shuffle carries one row per
    player-match rather than one per delivery.
    """
    runs = F.coalesce(F.col("runs_off_bat"), F.lit(0))
    per_match = (
        deliveries_df.filter(F.col("striker").isNotNull())
        .groupBy(*by, "striker", "match_id")
        .agg(
            F.sum(runs).cast("long").alias("runs"),
            F.count_if(~O.is_wide(F.col("extra_kind"))).alias("balls"),
            F.count_if(O.is_dismissal(F.col("wicket_kind")) & (F.col("player_out") == F.col("striker"))).alias("dismissals"),
            F.count_if(F.col("runs_off_bat") == 4).alias("fours"),
            F.count_if(F.col("runs_off_bat") == 6).alias("sixes"),
        )
    )
    totals = per_match.groupBy(*by, F.col("striker").alias("player")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("dismissals").cast("long").alias("dismissals"),
        F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"),
    )
    return totals.select(
        *by, "player", "matches", "runs", "balls", "dismissals",
        F.try_divide(F.col("runs").cast("double"), F.col("dismissals")).alias("average"),
        F.try_divide(F.lit(100.0) * F.col("runs"), F.col("balls")).alias("strike_rate"),
        F.floor(F.col("runs") / F.lit(50)).cast("long").alias("fifties"),
        "fours", "sixes",
    )


def bowling_from_feed(deliveries_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Bowling careers recomputed from deliveries, one row per bowler (and value of the columns ``by``).

    A maiden is an over of an innings in which the bowler sent down six
    legal balls and conceded nothing.  Aggregated per (bowler, match,
    innings, over) on the ``match_id`` partitioning, then per bowler.
    """
    illegal = ~O.is_legal(F.col("extra_kind"))
    conceded = F.coalesce(F.col("runs_off_bat"), F.lit(0)) + F.when(illegal, F.coalesce(F.col("extras"), F.lit(0))).otherwise(0)
    per_over = (
        deliveries_df.filter(F.col("bowler").isNotNull())
        .groupBy(*by, "bowler", "match_id", "innings", "over_no")
        .agg(
            F.count_if(O.is_legal(F.col("extra_kind"))).alias("balls"),
            F.sum(conceded).cast("long").alias("conceded"),
            F.count_if(O.is_bowler_wicket(F.col("wicket_kind"))).alias("wickets"),
        )
    )
    totals = per_over.groupBy(*by, F.col("bowler").alias("player")).agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("conceded").cast("long").alias("conceded"),
        F.sum("wickets").cast("long").alias("wickets"),
        F.count_if((F.col("balls") == 6) & (F.col("conceded") == 0)).alias("maidens"),
    )
    return totals.select(
        *by, "player", "matches", "balls", "conceded", "wickets", "maidens",
        F.try_divide(F.col("conceded").cast("double"), F.col("wickets")).alias("average"),
        F.try_divide(F.lit(6.0) * F.col("conceded"), F.col("balls")).alias("economy"),
        F.try_divide(F.col("balls").cast("double"), F.col("wickets")).alias("strike_rate"),
    )


def career_status(raw: DataFrame, header: list[str], features_of) -> DataFrame:
    """player -> 'conflicting', 'no_features' or 'ok' for every name in a career table."""
    unique = unique_career_rows(raw, header)
    fields = BATTING_FIELDS if header == BATTING_HEADER else BOWLING_FIELDS
    typed = unique.select(
        "player", "variants", *[parse_decimal(F.col(src)).alias(name) for name, src in fields.items()]
    )
    feats = features_of(typed).withColumnRenamed("player", "_p")
    joined = typed.join(feats, typed.player == feats._p).select("player", "variants", "features")
    return joined.select(
        "player",
        F.when(F.col("variants") > 1, F.lit("conflicting"))
        .when(F.col("features").isNull(), F.lit("no_features"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def coverage(deliveries_df: DataFrame, bat_status: DataFrame, bowl_status: DataFrame) -> DataFrame:
    """Per (role, player) named in the feed: deliveries and career status."""
    bat_names = deliveries_df.select(
        F.explode(F.array_distinct(F.array_compact(F.array("striker", "non_striker")))).alias("player")
    )
    bat = bat_names.groupBy("player").agg(F.count(F.lit(1)).alias("deliveries")).withColumn("role", F.lit("bat"))
    bowl = (
        deliveries_df.filter(F.col("bowler").isNotNull())
        .groupBy(F.col("bowler").alias("player"))
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("role", F.lit("bowl"))
    )
    status = bat_status.withColumn("role", F.lit("bat")).unionByName(bowl_status.withColumn("role", F.lit("bowl")))
    named = bat.unionByName(bowl)
    return named.join(status, ["role", "player"], "left").select(
        "role", "player", "deliveries", F.coalesce(F.col("status"), F.lit("no_career")).alias("status")
    )
