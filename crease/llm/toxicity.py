"""Toxicity by subword embeddings, averaged and fed to a linear softmax.

A document is the mean of the vectors of all character n-grams of its words.
The vectors and the softmax are trained together in numpy, from a bounded sample
of labelled documents.  A misspelt or newly coined word still has most of the
n-grams of the word it resembles, and so most of its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.labelled import held_out, training_sample
from crease.llm.shingles import mix
from crease.llm.tables import read_table

THRESHOLD = 0.5
#: Training reads at most so many documents of each class, none longer than this.
ROWS_PER_CLASS = 2500
MOST_CHARS = 20_000

N_GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 8
#: Texts in a step of training, and texts that an n-gram must occur in to be learned.
BATCH = 128
SEEN_IN = 5

_TEXTS_AT_ONCE = 200
_TRAINED_AT_ONCE = 20

# Letters keep their byte, capitals as small letters; other ASCII characters part words.
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = mix(np.arange(301, 301 + max(N_GRAMS), dtype=np.uint64)) | np.uint64(1)


def subwords(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, word ends included, and the text each belongs to."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    letters = _LETTER[np.frombuffer(b" " + b" ".join([*raw, b""]) + b" " * max(N_GRAMS), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(raw)), [len(r) + 1 for r in raw])
    codes, gaps = _CODE[letters], np.cumsum(letters == 0)
    rolled = codes[: len(owner)] * _PLACE[0]
    buckets, owners = [], []
    for n in range(2, max(N_GRAMS) + 1):
        rolled = rolled + codes[n - 1 : n - 1 + len(owner)] * _PLACE[n - 1]
        if n in N_GRAMS:
            # A gap may be the first or last character, never one between them.
            within = np.flatnonzero(gaps[n - 2 : n - 2 + len(owner)] == gaps[: len(owner)])
            buckets.append((mix(rolled[within]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            owners.append(owner[within])
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class SubwordModel:
    """``weights`` has, per bucket, what its vector adds to the log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = texts[at : at + _TEXTS_AT_ONCE]
            buckets, owner = subwords(some)
            total = np.bincount(owner, weights=self.weights[buckets], minlength=len(some))
            mean = total / np.maximum(np.bincount(owner, minlength=len(some)), 1)
            out.append(1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def _subword_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: text, bucket and share of the text's n-grams for each distinct pair, in the order of the texts."""
    for at in range(0, len(texts), _TRAINED_AT_ONCE):
        some = texts[at : at + _TRAINED_AT_ONCE]
        found, owner = subwords(some)
        pairs, counts = np.unique((owner << BUCKET_BITS) + found, return_counts=True)
        row = pairs >> BUCKET_BITS
        yield row, pairs & ((1 << BUCKET_BITS) - 1), counts / np.bincount(owner, minlength=len(some))[row]


def _shares_of_frequent(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that enough texts have, and of each text in turn: where its pairs end, their buckets and shares.

    Buckets are counted first, so that only pairs that are learned from are ever held, eight bytes each.
    """
    seen_in = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for _, bucket, _ in _subword_counts(texts):
        seen_in += np.bincount(bucket, minlength=len(seen_in))
    often = (seen_in >= min(SEEN_IN, seen_in.max())) & (seen_in > 0)
    number = (np.cumsum(often) - 1).astype(np.int32)
    sizes, columns, shares = [], [], []
    for row, bucket, share in _subword_counts(texts):
        learned = often[bucket]
        sizes.append(np.bincount(row[learned], minlength=_TRAINED_AT_ONCE))
        columns.append(number[bucket[learned]])
        shares.append(share[learned].astype(np.float32))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes)[: len(texts)])])
    return np.flatnonzero(often), ends, np.concatenate(columns), np.concatenate(shares)


def train(texts: list[str], labels: np.ndarray, steps: int = 600, rate: float = 16.0, shrink: float = 0.1, seed: int = 3) -> SubwordModel:
    """Fit vectors and softmax together by gradient descent on batches with as many texts of each class.

    Buckets are scaled to equal mean squares, so that the rare n-grams of telling
    words count beside those of common ones.  After each step all vectors get shorter by the
    same amount: those that only some texts explain go back to zero, which
    lets a few dozen texts of a class suffice.

    Without documents of both classes the model gives every text the share of
    class 1 among them, or 0 without any.
    """
    size = 1 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(size), 30.0 if len(labels) and labels[0] else -30.0)
    vocabulary, ends, columns, shares = _shares_of_frequent(texts)
    squares, lengths = np.zeros(len(vocabulary)), np.zeros(len(texts))
    for text in range(len(texts)):
        squares[columns[ends[text] : ends[text + 1]]] += shares[ends[text] : ends[text + 1]] ** 2
    scale = 1 / np.sqrt(squares / len(texts))
    for text in range(len(texts)):
        shares[ends[text] : ends[text + 1]] *= scale[columns[ends[text] : ends[text + 1]]]
        lengths[text] = np.sum(shares[ends[text] : ends[text + 1]] ** 2)
    rate /= max(1.0, float(np.median(lengths)))

    random = np.random.default_rng(seed)
    vectors = np.zeros((len(vocabulary), DIMENSIONS), dtype=np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2)
    classes = [np.flatnonzero(labels == c) for c in (0, 1)]
    for _ in range(steps):
        chosen = np.concatenate([random.choice(c, BATCH // 2) for c in classes])
        sizes = ends[chosen + 1] - ends[chosen]
        owner = np.repeat(np.arange(BATCH), sizes)
        at = np.arange(len(owner)) + np.repeat(ends[chosen] - np.cumsum(sizes) + sizes, sizes)
        # Of two classes, only the difference of their logits matters.
        apart = softmax[:, 1] - softmax[:, 0]
        logit = np.bincount(owner, shares[at] * (vectors @ apart)[columns[at]], BATCH) + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) / BATCH
        slope = np.bincount(columns[at], shares[at] * error[owner], len(vocabulary)).astype(np.float32)
        softmax_slope = slope @ vectors
        vectors -= rate * np.outer(slope, apart)
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors *= np.maximum(0, 1 - rate * shrink / np.maximum(lengths, 1e-12))
        softmax += 0.01 * np.outer(softmax_slope, [1, -1])
        bias += 0.1 * error.sum() * np.array([1, -1])
    weights = np.zeros(size)
    weights[vocabulary] = (vectors @ (softmax[:, 1] - softmax[:, 0])) * scale
    return SubwordModel(weights, float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train on the labelled documents that are not held out."""
    sample = training_sample(docs, labels, "toxic", ROWS_PER_CLASS, MOST_CHARS).toPandas()
    return train(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.int64))


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every row.

    A null or empty text has no n-grams and gets the score of the bias alone.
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


def drop_toxic(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, in one pass and with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield batch.filter(pa.array(scores < THRESHOLD, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def classify_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels.toxic``."""
    docs = read_table(spark, tables, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, tables, "labels")))
