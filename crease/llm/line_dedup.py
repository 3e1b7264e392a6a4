"""Repeated runs of lines, found by prefix doubling over line ids.

Every suffix of a document's line sequence gets a name for its first line, then for
its first 2, 4, 8, ... lines, each from two names of half the length, so that equal
names mean equal beginnings.  From the names follow the keys of two runs per line:
the shortest that starts there and the shortest that ends there with at least
``RUN_WORDS`` words.  Suffixes with one key form an interval of the suffix array that
share so long a common prefix; the first occurrence stays, and the lines of the others
are deleted.  A maximal repeated run is the sum of such runs: those that start in it
reach from its first line to where too few words are left, and the one that ends at
its last line covers the rest.

Names are hashes, not ranks: what is deleted depends on which prefixes are equal,
not on how unequal ones are ordered, and no round needs a sort of all suffixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.mixing import word_count
from crease.llm.tables import keep, read_table

#: Shortest run that counts, in words.
RUN_WORDS = 50


def _extended_by(level: int, backwards: bool = False):
    """Lengthen a run by ``2 ** level`` lines where it then still has too few words.

    ``at`` is the line after the run, or ``backwards`` the one before it.
    """

    def extend(run: Column) -> Column:
        start = run["at"] - ((1 << level) - 1) if backwards else run["at"]
        words = run["words"] + F.get(F.col(f"words_{level}"), start)
        longer = F.struct(
            run["from"].alias("from"),
            (run["at"] + (-(1 << level) if backwards else 1 << level)).alias("at"),
            words.alias("words"),
            F.xxhash64(run["key"], F.get(F.col(f"name_{level}"), start)).alias("key"),
        )
        return F.when(words < RUN_WORDS, longer).otherwise(run)

    return extend


def _suffix_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line``, ``last_line`` and ``key`` of the shortest long enough runs from and up to each line."""
    line = F.transform(
        F.split("text", "\n", -1),
        lambda t, i: F.struct(i.alias("line"), F.xxhash64(F.trim(t)).alias("name"), word_count(t).alias("words")),
    )
    df = docs.select("doc_id", F.filter(line, lambda x: x["words"] > 0).alias("lines"))
    df = df.select("doc_id", "lines", F.col("lines.name").alias("name_0"), F.col("lines.words").alias("words_0"))
    # A run of RUN_WORDS words has at most that many lines that are not blank.
    levels = RUN_WORDS.bit_length()

    def doubled(column: str, level: int, combine) -> Column:
        n, half = F.size(column), 1 << level
        first = F.slice(column, F.lit(1), F.greatest(F.lit(0), n - half))
        second = F.slice(column, F.lit(half + 1), F.greatest(F.lit(0), n - half))
        return F.when(n > half, F.zip_with(first, second, combine)).otherwise(F.array().cast("array<bigint>"))

    for level in range(levels - 1):
        df = df.withColumns(
            {
                f"name_{level + 1}": doubled(f"name_{level}", level, lambda a, b: F.xxhash64(a, b)),
                f"words_{level + 1}": doubled(f"words_{level}", level, lambda a, b: a + b),
            }
        )
    start = lambda x, i: F.struct(i.alias("from"), i.alias("at"), F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("key"))
    df = df.withColumns({"runs": F.transform("lines", start), "back": F.transform("lines", start)})
    for level in reversed(range(levels)):
        df = df.withColumns(
            {"runs": F.transform("runs", _extended_by(level)), "back": F.transform("back", _extended_by(level, backwards=True))}
        )
    # A run that is the shortest from both ends needs one key only.
    back = F.filter("back", lambda run: (run["at"] >= 0) & (F.get("runs", run["at"])["at"] != run["from"]))
    df = df.withColumns({"runs": F.filter("runs", lambda run: run["at"] < F.size("lines")), "back": back})

    def keyed(first: str, last: str):
        return lambda run: F.struct(
            F.get("lines", run[first])["line"].alias("line"),
            F.get("lines", run[last])["line"].alias("last_line"),
            F.xxhash64(run["key"], F.get("name_0", run["at"]), F.lit(first)).alias("key"),
        )

    both = F.concat(F.transform("runs", keyed("from", "at")), F.transform("back", keyed("at", "from")))
    # The outer form: with explode, Spark infers a filter on the runs and copies all steps above into it.
    return df.select("doc_id", F.explode_outer(both).alias("run")).where("run is not null").select("doc_id", "run.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Delete later copies of runs of lines that hold 50 words or more.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_removed`` and ``text``
    with what is left.  The first copy is that of the smallest ``doc_id``, then of the
    earliest line.  Lines are equal when they agree but for spaces around them.  Blank lines are neither
    compared nor counted in a run, and go with the run they lie in.  A null text has no
    lines and stays null; a row without ``doc_id`` stays as it is.  Rows that repeat a
    ``doc_id`` lose the lines that any of them loses.  An empty table gives an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    keys = keep(spark, _suffix_keys(docs.where("doc_id is not null and text is not null")), "suffixes")
    first = F.min(F.struct("doc_id", "line", "last_line")).alias("first")
    repeated = keys.groupBy("key").agg(first, F.count("*").alias("copies")).where("copies > 1").select("key", "first")
    repeated = keep(spark, repeated, "intervals")
    later = keys.join(repeated, "key").where(F.struct("doc_id", "line") > F.struct("first.doc_id", "first.line"))
    # A copy that begins within the first one, in a passage that repeats itself, leaves that one whole.
    begin = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("line", F.col("first.last_line") + 1)).otherwise(F.col("line"))
    later = later.withColumn("line", begin).where("line <= last_line")
    cuts = later.select("doc_id", F.explode(F.sequence("line", "last_line")).alias("line")).distinct()
    cuts = cuts.groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("cut"))
    rows = docs.join(cuts, "doc_id", "left").withColumn("lines", F.split("text", "\n", -1))
    # ``cut`` is in order: what stays lies between neighbours of it.
    edges = F.concat(F.array(F.lit(-1)), "cut", F.array(F.size("lines")))
    between = F.zip_with(F.slice(edges, F.lit(1), F.size("cut") + 1), F.slice(edges, F.lit(2), F.size("cut") + 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    left = F.flatten(F.transform(between, lambda g: F.slice("lines", g["a"] + 2, g["b"] - g["a"] - 1)))
    return rows.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` without later copies of repeated runs of lines."""
    return drop_repeated_lines(spark, read_table(spark, tables, "documents"))
