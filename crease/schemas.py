"""Explicit schemas and the fixed vocabularies of the cricket domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw match-file feed: one row per line of a match file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("innings", T.IntegerType()),
        T.StructField("over_ball", T.StringType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("striker", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("runs_off_bat", T.IntegerType()),
        T.StructField("extras", T.IntegerType()),
        T.StructField("extra_kind", T.StringType()),
        T.StructField("wicket_kind", T.StringType()),
        T.StructField("player_out", T.StringType()),
        T.StructField("info_key", T.StringType()),
        T.StructField("info_value", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Batting and bowling orders, one row per listed slot.
TEAM_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("innings", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# Scraped career tables keep every field as text, in file order.
BATTING_CAREER_COLUMNS = [
    "player", "span", "mat", "inns", "not_outs", "runs", "high_score", "ave",
    "balls_faced", "strike_rate", "hundreds", "fifties", "ducks", "fours", "sixes",
]
BOWLING_CAREER_COLUMNS = [
    "player", "span", "mat", "inns", "overs", "maidens", "runs", "wickets", "best",
    "ave", "economy", "strike_rate", "four_w", "five_w",
]
BATTING_CAREER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BATTING_CAREER_COLUMNS])
BOWLING_CAREER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BOWLING_CAREER_COLUMNS])

# The header line of each scraped file, which recurs inside the data.
BATTING_HEADER = ["Player", "Span", "Mat", "Inns", "NO", "Runs", "HS", "Ave", "BF", "SR", "100", "50", "0", "4s", "6s"]
BOWLING_HEADER = ["Player", "Span", "Mat", "Inns", "Overs", "Mdns", "Runs", "Wkts", "BBI", "Ave", "Econ", "SR", "4", "5"]

# Modelled ball outcomes: runs off the bat 0-4 and 6, or a wicket.  Five
# and seven runs are rare enough that the model leaves them out.
OUTCOMES = ["0", "1", "2", "3", "4", "6", "w"]
# Probability column for each outcome, in the same order.
PROB_COLUMNS = ["p0", "p1", "p2", "p3", "p4", "p6", "pw"]

# Dismissal kinds that end an innings without crediting the bowler's
# side of the matchup: the batter is not beaten by the delivery.
NON_BOWLER_DISMISSALS = ["run out", "retired hurt"]

# Extras that do not count as a legal ball.
ILLEGAL_EXTRAS = ["wides", "noballs"]

# Headerless CSV layouts of the model tables.
PAIR_LAYOUT = T.StructType(
    [T.StructField("batter", T.StringType()), T.StructField("bowler", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PROB_COLUMNS]
)
CLUSTER_LAYOUT = T.StructType(
    [T.StructField("bat_cluster", T.IntegerType()), T.StructField("bowl_cluster", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PROB_COLUMNS]
)
MATCHUP_LAYOUT = T.StructType(
    [
        T.StructField("bat_cluster", T.IntegerType()),
        T.StructField("bowl_cluster", T.IntegerType()),
        T.StructField("batter", T.StringType()),
        T.StructField("bowler", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PROB_COLUMNS]
)
ASSIGNMENT_LAYOUT = T.StructType(
    [T.StructField("player", T.StringType()), T.StructField("cluster", T.IntegerType())]
)
