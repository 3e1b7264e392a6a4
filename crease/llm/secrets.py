"""Secrets in text, with a random forest that removes false positives.

Words end at white space and at the marks that separate values in code, links and
tables.  Any long word, or shorter one with a digit or behind a word like "password",
is a candidate.  A forest trained on
labelled findings decides by the candidate's length, how often it changes between
kinds of characters, how much of it the corpus's common words cover, whether it is
part of a path or address, and by the words next to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import keep

THRESHOLD = 0.5
#: Common words of the corpus that candidates are held against.
DICTIONARY_WORDS = 500

_CUE = r"(?i)passw|secret|token|key|credential|bearer|auth|pwd"
# Below, a look at the mark itself comes before any look behind it, which would else be taken at every character.
#: Behind an assignment to a name with a cue.
_NAMED = rf"(?:{_CUE})[\w.-]{{0,20}}[\"'`]?\s{{0,3}}[=:]"
#: A quoted value of such a name, which may hold any mark, unless it is a list of long values or assignments.
_WHOLE = rf"(?=[\"'`])(?<={_NAMED}\s{{0,3}})([\"'`])(?![^\s\"'`]*[,;&|](?:[^\s\"'`,;&|]{{16}}|[\w.-]+[=:]))[^\s\"'`]{{8,}}\1"
#: Where a word ends without white space: at a separator, a quote between two words, and an assignment.
#: ``=`` at the end of a value is padding, and one within the value of a name with a cue belongs to it.
_END = (
    r"[,;&{}()<>|\[\]]|[\"'`](?<=\w.)(?=\w)"
    rf"|(?=[=:])(?<!{_NAMED}[^\s\"'`,;&{{}}()<>|\[\]]{{1,40}})(?:=(?=[\"'`]?[^\s\"'`=,;&{{}}()<>|\[\]])"
    r"|(?=:)(?<=[\"'`]|(?<![\w.-])[A-Za-z_][\w.-]{0,40}):(?!//))"
)
#: A name that something is assigned to.
_NAME = r"^[\"'`]?[A-Za-z_.-]+[\"'`]?[=:]$"
_PATH = r"://|^[~.]{0,2}/|/\w+/|@|\.[a-z]{2,4}$"

FEATURES = ("length", "changes", "variety", "digits", "covered", "path", "cue", "assigned", "quoted")


def common_words(docs: DataFrame) -> list[str]:
    """The lower-case words of 3 to 10 ASCII letters that most documents have, over the whole corpus."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{3,10}(?!\S)"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]


def in_words(text: str) -> Column:
    """The words of ``text``."""
    return F.split(F.trim(F.regexp_replace(text, f"{_WHOLE}|{_END}", "$0 ")), r"\s+")


def _finding(words: str, at: Column) -> Column:
    """The word at place ``at`` and up to two words before it."""
    before = F.concat_ws(" ", F.get(words, at - 2), F.get(words, at - 1))
    return F.struct(before.alias("before"), F.get(words, at).alias("word"))


def candidates(df: DataFrame) -> DataFrame:
    """``doc_id``, ``finding_no``, ``before`` and ``word`` of every candidate in ``text``."""

    def is_candidate(word: Column, at: Column) -> Column:
        long = (F.length(word) >= 16) | word.rlike("[0-9]")
        return (F.length(word) >= 8) & (long | _finding("words", at)["before"].rlike(_CUE)) & ~word.rlike(_NAME)

    df = df.select("doc_id", in_words("text").alias("words"))
    places = F.filter(F.transform("words", lambda word, at: F.when(is_candidate(word, at), at)), lambda at: at.isNotNull())
    df = df.select("doc_id", "words", F.posexplode(places).alias("finding_no", "at"))
    return df.select("doc_id", "finding_no", _finding("words", F.col("at")).alias("finding")).select("doc_id", "finding_no", "finding.*")


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` with the ``value`` of each ``word`` and the features of the forest.

    The value is what stands in quotes, or else the word without marks around it.
    """
    bare = F.regexp_replace("word", r"^[^A-Za-z0-9/~]+|[^A-Za-z0-9/=]+$", "")
    quoted = F.regexp_extract("word", r"^([\"'`])([^\"'`]+)\1", 2)
    findings = findings.withColumn("value", F.when(quoted != "", quoted).otherwise(bare))
    length = F.greatest(F.length("value"), F.lit(1))
    # Longer words first, so that a short word inside a long one does not hide it.
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"(?!)"
    kinds = F.regexp_extract_all("value", F.lit(r"\p{Ll}+|\p{Lu}+|[0-9]+|[^\p{L}0-9]+"), F.lit(0))
    return findings.withColumns(
        {
            "length": length.cast("double"),
            "changes": (F.size(kinds) - 1) / length,
            "variety": F.size(F.array_distinct(F.split("value", ""))) / length,
            "digits": F.length(F.regexp_replace("value", "[^0-9]", "")) / length,
            "covered": 1 - F.length(F.regexp_replace(F.lower("value"), words, "")) / length,
            "path": F.col("word").rlike(_PATH).cast("double"),
            "cue": F.col("before").rlike(_CUE).cast("double"),
            "assigned": F.col("before").rlike("[=:]$").cast("double"),
            "quoted": F.col("word").rlike(r"[\"'`]").cast("double"),
        }
    )


def train(labelled: DataFrame, dictionary: list[str]) -> PipelineModel:
    """A forest from ``finding`` and ``label`` (1 for a secret)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=30, maxDepth=7, seed=11)
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    words = labelled.select(in_words("finding").alias("words"), F.col("label").cast("double"))
    findings = words.select(_finding("words", F.size("words") - 1).alias("finding"), "label").select("finding.*", "label")
    return Pipeline(stages=stages).fit(with_features(findings, dictionary))


def scan_secrets(spark: SparkSession, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """All candidates of ``docs`` with the forest's verdict.

    ``labelled`` has findings as ``finding`` (the candidate and up to two words before
    it) and ``label``, with both labels present.  Returns one row per candidate:
    ``doc_id``, ``finding_no`` within the text, ``value_start`` (its first four
    characters), ``value_length``, ``value_sha256``, ``score`` and ``is_secret``.
    Secrets themselves are not returned.  Null and empty texts have no candidates.
    Without any labelled findings nothing is told apart, and every candidate counts as a secret.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    dictionary = common_words(docs)
    labelled = keep(spark, labelled, "labelled")
    findings = with_features(keep(spark, candidates(docs), "findings"), dictionary)
    if labelled.isEmpty():
        scored = findings.withColumn("score", F.lit(1.0))
    else:
        scored = train(labelled, dictionary).transform(findings).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "doc_id",
        "finding_no",
        F.expr("left(value, 4)").alias("value_start"),
        F.length("value").alias("value_length"),
        F.sha2("value", 256).alias("value_sha256"),
        "score",
        (F.col("score") >= THRESHOLD).alias("is_secret"),
    )
