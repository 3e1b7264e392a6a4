"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame; it works on all
that the stage before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm.exact_dedup import drop_exact_duplicates
from crease.llm.mixing import apply_mix
from crease.llm.near_duplicates import drop_near_duplicates
from crease.llm.packing import pack_texts
from crease.llm.tables import keep, read_table
from crease.llm.toxicity import drop_toxic, fit_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    labels = read_table(spark, tables, "labels")
    return drop_toxic(docs, fit_toxicity(docs, labels))


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(spark, docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(spark, docs)


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return apply_mix(spark, docs)


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise and pack into sequences."""
    return pack_texts(spark, docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixture", mixture),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in turn over ``documents``, each result written and read back."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
