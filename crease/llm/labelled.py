"""Bounded samples of labelled documents, for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of so many equal parts of the documents, one is never learned from.
HELD_OUT_PARTS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PARTS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, most_chars: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``rows_per_class`` documents of each class.

    Rows are taken in the order of a hash of their id, so every run learns from
    the same ones.  The ids are picked from the labels alone; only those, a
    number of rows that the parameters bound, are broadcast to the texts.
    Documents of over ``most_chars`` characters are not learned from.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out(F.col("doc_id")))
    usable = usable.where("doc_id is not null").withColumn("turn", F.xxhash64("doc_id"))
    picked = [usable.where(F.col("label") == c).orderBy("turn", "doc_id").limit(rows_per_class) for c in (0, 1)]
    ids = picked[0].unionByName(picked[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.select("doc_id", F.col("text").cast("string")).where(F.length("text") <= most_chars)
    return texts.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "label").orderBy("doc_id")
