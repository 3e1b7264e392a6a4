"""Text quality by votes of the nearest labelled documents.

A document is described by how often its three-byte sequences occur and by its
shape: how many of its words repeat, and its shares of capitals, marks and
digits.  Latent semantic analysis of a bounded labelled sample turns that into a
short vector.  The vectors of the sample are broadcast; every document is compared
with all of them by blocked matrix products, and its nearest neighbours vote with
their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.labelled import held_out, training_sample
from crease.llm.shingles import mix, word_hashes
from crease.llm.tables import read_table

THRESHOLD = 0.3
#: The labelled vectors come from at most so many documents of each class, none longer than this.
ROWS_PER_CLASS = 1500
MOST_CHARS = 20_000

NEIGHBOURS = 15
DIMENSIONS = 48
TERMS = 4096
#: Each measure of a text's shape is one of so many terms, by the range it falls into.
SHAPE_LEVELS = 10

_TEXTS_AT_ONCE = 200
_KIND = np.zeros(256, dtype=np.int64)
_KIND[65:91] = 1
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = 2
_KIND[48:58] = 3
_SHAPES = 4


def term_counts(texts: list[str | None]) -> np.ndarray:
    """One row per text: damped counts of hashed three-byte sequences, then its shape."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" ".join([*raw, b"  "]), dtype=np.uint8).astype(np.uint64)
    lengths = np.array([len(r) + 1 for r in raw])
    owner = np.repeat(np.arange(len(raw)), lengths)
    n = len(owner)
    triples = joined[:n] | joined[1 : n + 1] << np.uint64(8) | joined[2 : n + 2] << np.uint64(16)
    terms = (mix(triples + np.uint64(1)) % np.uint64(TERMS)).astype(np.int64)
    counts = np.bincount(owner * TERMS + terms, minlength=len(raw) * TERMS).reshape(len(raw), TERMS)

    kinds = np.bincount(owner * _SHAPES + _KIND[joined[:n].astype(np.int64)], minlength=len(raw) * _SHAPES)
    shares = kinds.reshape(len(raw), _SHAPES) / lengths[:, None]
    words, per_text = word_hashes(raw)
    word_owner = np.repeat(np.arange(len(raw)), per_text)
    order = np.lexsort((words, word_owner))
    fresh = np.ones(len(words), dtype=bool)
    fresh[1:] = (np.diff(words[order]) != 0) | (np.diff(word_owner[order]) != 0)
    distinct = np.bincount(word_owner[order][fresh], minlength=len(raw))
    # Long texts repeat words anyway, so distinct words are held against the square root of all.
    shares[:, 0] = np.minimum(1, distinct / np.maximum(per_text, 1) ** 0.75 / 4)
    levels = np.minimum(np.sqrt(shares) * SHAPE_LEVELS, SHAPE_LEVELS - 1e-9)
    shape = np.maximum(0, 1 - np.abs(levels[:, :, None] - np.arange(SHAPE_LEVELS) - 0.5)).reshape(len(raw), -1)
    damped = np.log1p(counts)
    damped /= np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-9)
    return np.hstack([damped, shape]).astype(np.float32)


@dataclass
class NeighbourModel:
    """A projection to latent vectors, and the labelled vectors that vote."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, texts: list[str | None]) -> np.ndarray:
        blocks = [
            (term_counts(texts[at : at + _TEXTS_AT_ONCE]) - self.centre) @ self.projection for at in range(0, len(texts), _TEXTS_AT_ONCE)
        ]
        latent = np.vstack([np.zeros((0, self.projection.shape[1]), np.float32), *blocks])
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of class 1 among the nearest labelled vectors, by similarity."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        latent, out = self.latent(texts), np.zeros(len(texts))
        near = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            cosines = latent[at : at + _TEXTS_AT_ONCE] @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
            out[at : at + _TEXTS_AT_ONCE] = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(out, 0, 1)


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> NeighbourModel:
    """Latent semantic analysis of the sample by a randomised singular value decomposition."""
    width = TERMS + _SHAPES * SHAPE_LEVELS
    blocks = [term_counts(texts[at : at + _TEXTS_AT_ONCE]) for at in range(0, len(texts), _TEXTS_AT_ONCE)]
    terms = np.vstack([np.zeros((0, width), np.float32), *blocks])
    centre = terms.mean(axis=0) if len(terms) else np.zeros(width, np.float32)
    terms = terms - centre
    basis = np.random.default_rng(seed).normal(size=(width, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
    _, _, turn = np.linalg.svd(terms @ basis, full_matrices=False)
    model = NeighbourModel(centre, (basis @ turn.T)[:, :DIMENSIONS].astype(np.float32), np.zeros((0, DIMENSIONS)), labels)
    model.vectors = model.latent(texts)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Learn from the labelled documents that are not held out."""
    sample = training_sample(docs, labels, "quality", ROWS_PER_CLASS, MOST_CHARS).toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.float64))


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    A null text counts as empty.  Without any labelled document all scores are 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(score, "doc_id bigint, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels.quality``."""
    docs = read_table(spark, tables, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, tables, "labels")))
