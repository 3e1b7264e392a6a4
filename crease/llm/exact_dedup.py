"""Exact duplicates: a tree-merge of sorted digest runs.

Texts are equal when the same characters remain after deleting white space.
Every input partition makes a run of its distinct digests.  The runs are then
merged in rounds: in round ``r`` a partition keeps the digests whose ``r``-th
digit is its own and hands the others to its partners, so each partition ends
with one part of the digest range, merged from all runs.  A run has one entry
for a digest however often the text occurs, so a text that fills a third of
the corpus is as cheap to merge as any other.

Entries are ordered by the first 64 bits of a SHA-256 and merged only when all
256 bits agree.  At every level the entry of the best row is retained: most
code points in the original text, then smallest ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import keep, read_table, shuffle_width

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Binary steps of the merge tree that one exchange does at once.
STEP_BITS = 3


def _digests(docs: DataFrame, nodes: int) -> DataFrame:
    """Per row: doc_id, length in code points, digest, and the merge-tree node it starts from."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId() % nodes
        for batch in batches:
            text = batch.column("text")
            bare = ((t or b"").translate(None, WHITE_SPACE) for t in text.cast(pa.binary()).to_pylist())
            full = [hashlib.sha256(t).digest() for t in bare]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64()),
                    pa.array([node] * len(full), pa.int32()),
                    pa.array([int.from_bytes(d[:8], "big", signed=True) for d in full], pa.int64()),
                    pa.array(full, pa.binary()),
                ],
                names=["doc_id", "length", "node", "digest", "sha"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id bigint, length bigint, node int, digest bigint, sha binary"
    )


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group equal texts and name the row of each group that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space.  A null text counts as empty, and empty texts are equal to
    one another.  A null ``doc_id`` stays only where every row of its group has
    none.  Rows that repeat a ``doc_id`` with equal text are marked alike.
    An empty table gives an empty result.
    """
    levels = max(1, -(-(shuffle_width(spark) - 1).bit_length() // STEP_BITS))
    nodes = 1 << (levels * STEP_BITS)
    rows = keep(spark, _digests(docs, nodes), "digests")

    key = ["digest", "sha"]
    best = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    first_runs = rows.groupBy("node", *key).agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    runs = first_runs
    for level in range(levels):
        digit = ((1 << STEP_BITS) - 1) << (level * STEP_BITS)
        partner = F.col("node").bitwiseAND(~digit).bitwiseOR(F.col("digest").bitwiseAND(digit).cast("int"))
        runs = (
            runs.withColumn("node", partner)
            .repartition(nodes, "node")
            .sortWithinPartitions("node", *key)
            .groupBy("node", *key)
            .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"))
        )

    # Answers go back to each starting node first, so that no single key gathers all copies of a text.
    answers = first_runs.select("node", *key).join(
        runs.select(*key, F.col("best.doc_id").alias("keep_id"), "group_size"), key
    )
    return rows.join(answers, ["node", *key]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    copies = exact_duplicates(spark, docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def find_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(spark, read_table(spark, tables, "documents"))
