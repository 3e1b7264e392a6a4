"""Quality rules: figures of each text, and lines that too many documents of a source share.

Navigation, licence notes and other page furniture recur in many documents of one
source.  Every line is hashed in a normal form (small letters, no white space, digits
as 0), and for each source and line the different texts that hold it are counted.  A text
that occurs often counts once, so copies of a good document don't make its lines common.
Common lines are removed, and a document that loses most of its characters with them is
rejected.

Everything is a built-in expression, an aggregation or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.group_values import attach_group_values
from crease.llm.tables import keep, read_table

#: A line that more different texts of one source hold is removed.
TEXTS_PER_LINE = 50
#: A document is rejected if a smaller share of its characters is left.
LEAST_LEFT = 0.5
#: Documents of fewer words, or with a larger share of their words in repeated phrases, are rejected.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
PHRASE_WORDS = 3

SYMBOL = "[#*$%&|<>]"
_IN_WORD = r"[^\x20\x09-\x0D]"
_BLANKS = " \t\x0b\x0c\r"


def normal_form(text: Column) -> Column:
    """A text or line as lines are compared; only line feeds are left of its white space."""
    return F.translate(F.lower(text), "123456789" + _BLANKS, "0" * 9)


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in phrases that occur twice or more.

    Phrases are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """
    hashed = F.transform(
        F.when(F.col("n_words") >= PHRASE_WORDS, F.sequence(F.lit(0), F.col("n_words").cast("int") - PHRASE_WORDS)),
        lambda at: F.struct(F.xxhash64(*[F.get("words", at + i) for i in range(PHRASE_WORDS)]).alias("phrase"), at.alias("at")),
    )

    def recurs(entry: Column, place: Column) -> Column:
        before, after = (F.get("phrases", place + step)["phrase"] for step in (-1, 1))
        return (entry["phrase"] == before) | (entry["phrase"] == after)

    def cover(state: Column, at: Column) -> Column:
        return F.struct(at.alias("last"), (state["total"] + F.least(F.lit(PHRASE_WORDS), at - state["last"])).alias("total"))

    start = F.struct(F.lit(-PHRASE_WORDS).alias("last"), F.lit(0).alias("total"))
    return (
        texts.withColumn("phrases", F.sort_array(hashed))
        .withColumn("repeated", F.sort_array(F.transform(F.filter("phrases", recurs), lambda entry: entry["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate("repeated", start, cover, lambda s: s["total"]), F.lit(0)).cast("bigint"))
        .drop("phrases", "repeated")
    )


def _measured(docs: DataFrame) -> DataFrame:
    """Per row ``doc`` (its columns), its figures, and ``lines``: hash and length of each line with a word."""
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    raw_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_IN_WORD))
    lines = F.filter(F.split(normal_form(text), "\n"), lambda line: line != "")
    measured = (
        docs.select(F.struct(*docs.columns).alias("doc"))
        .select("doc", F.regexp_extract_all(text, F.lit(f"{_IN_WORD}+"), F.lit(0)).alias("words"), raw_lines.alias("raw_lines"),
                lines.alias("normal_lines"), F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("bigint"))
        .withColumn("n_dup_lines", (F.size("raw_lines") - F.size(F.array_distinct("raw_lines"))).cast("bigint"))
    )
    hashed = F.transform("normal_lines", lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")))
    return _with_repeated_words(measured).select(
        F.monotonically_increasing_id().alias("row"), "doc", F.col("doc.source").alias("source"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.xxhash64("normal_lines").alias("content"), hashed.alias("lines"),
    )


def common_lines(measured: DataFrame, most_texts: int = TEXTS_PER_LINE) -> DataFrame:
    """``source``, ``line`` and ``occurs`` (in so many rows) of the lines that more than ``most_texts`` texts hold."""
    distinct = F.array_distinct(F.transform("lines", lambda entry: entry["line"]))
    once = measured.groupBy("source", "content").agg(F.count("*").alias("rows"), F.first(distinct).alias("lines"))
    per_line = once.select("source", F.explode("lines").alias("line"), "rows").groupBy("source", "line")
    return per_line.agg(F.count("*").alias("texts"), F.sum("rows").alias("occurs")).where(F.col("texts") > most_texts).drop("texts")


def assess(spark: SparkSession, docs: DataFrame, texts: bool = True) -> DataFrame:
    """Figures and verdict of every row of ``docs``.

    Columns: ``doc`` (the row's own columns, without ``texts`` all but the text), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``common`` (hashes of its common
    lines), ``common_chars`` and ``kept``.  A null text counts as empty and so fails the base
    rules; rows with a null source form a source of their own.  Rows that repeat an id are
    judged one by one.  An empty table gives an empty result.
    """
    measured = _measured(docs)
    measured = keep(spark, measured if texts else measured.withColumn("doc", F.col("doc").dropFields("text")), "measured")
    common = keep(spark, common_lines(measured), "common-lines")
    held = measured.select("row", "source", F.explode("lines").alias("entry")).select("row", "source", "entry.*")
    lost = (
        attach_group_values(held, common, ["source", "line"], "occurs")
        .groupBy("row")
        .agg(F.collect_set("line").alias("common"), F.sum("chars").alias("common_chars"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("word_chars") - F.col("common_chars")
    return (
        measured.join(lost, "row", "left")
        .withColumn("common_chars", F.coalesce("common_chars", F.lit(0)))
        .withColumn("base_failed", failed)
        .select("doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "common",
                "common_chars", (~F.col("base_failed") & (left >= LEAST_LEFT * F.col("word_chars"))).alias("kept"))
    )


def clean_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, their texts without common lines."""
    kept = assess(spark, docs).where("kept")
    rest = F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("common", F.xxhash64(normal_form(line))))
    text = F.when(F.col("common").isNull(), F.col("doc.text")).otherwise(F.array_join(rest, "\n"))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict of all ``documents``."""
    return assess(spark, read_table(spark, tables, "documents"), texts=False).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "common_chars", "kept"
    )
