"""From raw feed lines to one typed row per delivery and one row per match.

The feed re-sends lines and later sends corrected copies of some of them.
A line is identified by ``(match_id, line_no)`` and its true value is the
copy with the latest ``ingested_at`` (copies sharing that time are
identical).  Settling copies is a per-match operation, so the feed is
hash-partitioned on ``match_id`` once; the de-duplication, the per-innings
``seq`` window and every later per-match aggregate reuse that
partitioning instead of shuffling again.  A match file holds a few
hundred lines, so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import outcomes as O

BALL_COLUMNS = [
    "innings", "over_ball", "batting_team", "striker", "non_striker", "bowler",
    "runs_off_bat", "extras", "extra_kind", "wicket_kind", "player_out",
]

DELIVERY_COLUMNS = [
    "match_id", "line_no", "innings", "seq", "over_ball", "over_no", "legal", "batting_team",
    "striker", "non_striker", "bowler", "runs_off_bat", "extras", "extra_kind", "wicket_kind",
    "player_out", "ingested_at",
]

_OVER_BALL = r"^[0-9]+\.[0-9]+$"


def by_match(feed: DataFrame) -> DataFrame:
    """Hash-partition feed rows on ``match_id`` so per-match work needs no further shuffle."""
    return feed.repartition("match_id")


def latest_copies(feed: DataFrame, tag: str, columns: list[str]) -> DataFrame:
    """Rows tagged exactly ``tag``, one per ``(match_id, line_no)``: the latest copy.

    Keeps ``columns`` plus the keys and ``ingested_at``.  Copies sharing the latest time
    are identical rows in this feed.  Columns that the caller doesn't use are dropped
    before the rows move.
    """
    rows = by_match(feed.filter(F.col("tag") == F.lit(tag)))
    copies = Window.partitionBy("match_id", "line_no").orderBy(F.desc("ingested_at"))
    latest = rows.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")
    return latest.select("match_id", "line_no", "ingested_at", *columns)


def over_number(over_ball) -> F.Column:
    """Over number (1-based) from an ``over.ball`` label; null when it does not parse."""
    return F.when(
        over_ball.rlike(_OVER_BALL), F.substring_index(over_ball, ".", 1).try_cast("int") + F.lit(1)
    )


def deliveries(feed: DataFrame) -> DataFrame:
    """One typed row per delivery: settled copies, ``seq``, ``over_no`` and ``legal``.

    ``seq`` is the 1-based rank of ``line_no`` within ``(match_id, innings)``.
    Text passes through unchanged.  The result stays partitioned by
    ``match_id``.
    """
    latest = latest_copies(feed, "ball", BALL_COLUMNS)
    order = Window.partitionBy("match_id", "innings").orderBy("line_no")
    return latest.select(
        "match_id",
        "line_no",
        "innings",
        F.row_number().over(order).cast("int").alias("seq"),
        "over_ball",
        over_number(F.col("over_ball")).alias("over_no"),
        O.is_legal(F.col("extra_kind")).alias("legal"),
        "batting_team",
        "striker",
        "non_striker",
        "bowler",
        "runs_off_bat",
        "extras",
        "extra_kind",
        "wicket_kind",
        "player_out",
        "ingested_at",
    )


def superseded_counts(feed: DataFrame) -> DataFrame:
    """How many feed rows loading drops: other tags, and superseded ball copies.

    One row with ``other_tags``, ``superseded`` and ``deliveries``.
    """
    tagged = feed.select(
        (F.col("tag") == F.lit("ball")).alias("is_ball"), "match_id", "line_no"
    )
    return tagged.agg(
        F.count_if(~F.coalesce(F.col("is_ball"), F.lit(False))).alias("other_tags"),
        (F.count_if(F.col("is_ball")) - F.count_distinct(F.when(F.col("is_ball"), F.struct("match_id", "line_no")))).alias(
            "superseded"
        ),
        F.count_distinct(F.when(F.col("is_ball"), F.struct("match_id", "line_no"))).alias("deliveries"),
    )


INFO_SINGLE_KEYS = ["season", "event", "venue", "city", "toss_winner", "toss_decision", "notes"]


def match_info(feed: DataFrame) -> DataFrame:
    """One row of match facts per match with info lines.

    For every key the values are read in ``line_no`` order: the first two
    'team' and 'umpire' values and the first value of each other key.
    ``match_date`` parses the first 'date' value as yyyy-MM-dd (null when
    it does not parse).  Values are passed through untrimmed.
    """
    info = latest_copies(feed, "info", ["info_key", "info_value"])
    nth = Window.partitionBy("match_id", "info_key").orderBy("line_no")
    ranked = info.withColumn("_n", F.row_number().over(nth))

    def pick(key: str, n: int = 1) -> F.Column:
        return F.max(F.when((F.col("info_key") == F.lit(key)) & (F.col("_n") == F.lit(n)), F.col("info_value")))

    facts = ranked.groupBy("match_id").agg(
        pick("team", 1).alias("team1"),
        pick("team", 2).alias("team2"),
        pick("date").alias("_date"),
        *[pick(k).alias(k) for k in INFO_SINGLE_KEYS],
        pick("umpire", 1).alias("umpire1"),
        pick("umpire", 2).alias("umpire2"),
    )
    return facts.select(
        "match_id",
        "team1",
        "team2",
        F.try_to_date(F.col("_date"), "yyyy-MM-dd").alias("match_date"),
        "season",
        "event",
        "venue",
        "city",
        "toss_winner",
        "toss_decision",
        "umpire1",
        "umpire2",
        "notes",
    )


def dated_deliveries(feed: DataFrame) -> DataFrame:
    """Deliveries of matches with a date, with the calendar ``year`` they were played in."""
    years = match_info(feed).select("match_id", F.year("match_date").alias("year")).filter(F.col("year").isNotNull())
    return deliveries(feed).join(years, "match_id")


def latest_year_apart(dated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deliveries of all earlier years, deliveries of the latest year) of a written table."""
    latest = F.lit(dated.agg(F.max("year")).first()[0])
    return dated.filter(F.col("year") < latest), dated.filter(F.col("year") == latest)


def classify(deliveries_df: DataFrame, min_kind_length: int = 1) -> DataFrame:
    """Label each delivery with its model outcome and whether it is modelled.

    ``batter`` is the striker.  Keeps ``match_id``, ``line_no``,
    ``innings`` and ``seq`` for callers that need the order of play.
    """
    outcome = O.outcome(F.col("wicket_kind"), F.col("runs_off_bat"), min_kind_length)
    return deliveries_df.select(
        "match_id",
        "line_no",
        "innings",
        "seq",
        F.col("striker").alias("batter"),
        "bowler",
        outcome.alias("outcome"),
    ).withColumn("modelled", O.is_modelled(F.col("outcome"), F.col("batter"), F.col("bowler")))


def modelled_deliveries(deliveries_df: DataFrame, min_kind_length: int = 1) -> DataFrame:
    """Classified deliveries that enter matchup statistics."""
    return classify(deliveries_df, min_kind_length).filter(F.col("modelled"))
