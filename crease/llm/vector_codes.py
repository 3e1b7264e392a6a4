"""Short codes for vectors: a codebook for each part of the vector.

Components become integers, so that sums, distances and therefore codes are exact and
the same on every cluster.  A part's nearest entry is found by equal-average search:
the entries are sorted by the sum of their components, and the search expands outward
from the part's own sum.  The squared gap between the sums, over the number of components,
never exceeds the squared distance, so a side is finished as soon as that bound strictly
exceeds the best distance found; entries that might tie are still compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.group_values import attach_group_values
from crease.llm.tables import keep, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Scaled components are held within these bounds, so that all sums of squares fit into 64 bits.
MOST = 1 << 26


def to_integers(values: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -MOST, MOST).astype(np.int64)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one of equals, and the squared distance."""
    width = entries.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums, ordered = entries.sum(axis=1)[order], entries[order]
    sums = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.zeros(len(parts), dtype=np.int64)
    above = np.searchsorted(entry_sums, sums)
    sides = [(np.arange(len(parts)), above, 1), (np.arange(len(parts)), above - 1, -1)]
    while any(len(rows) for rows, _, _ in sides):
        for side, (rows, at, step) in enumerate(sides):
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            gap = entry_sums[at] - sums[rows]
            open_ = -(-gap * gap // width) <= best[rows]
            rows, at = rows[open_], at[open_]
            distance = ((parts[rows] - ordered[at]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
            best[rows[closer]], index[rows[closer]] = distance[closer], order[at[closer]]
            sides[side] = (rows, at + step, step)
    return index, best


@dataclass
class Codebooks:
    """``entries`` has, for each part of a vector, the integer components of its entries."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry indexes (row by part) and squared distances (row by part) of integer vectors."""
        parts = vectors.reshape(len(vectors), *self.entries.shape[::2])
        found = [nearest_entries(parts[:, p], book) for p, book in enumerate(self.entries)]
        return np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that the codes stand for."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1) / SCALE

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % PARTS == 0) & finite, F.lit(False))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the rows that can be coded.

    Left out are null vectors, those with null or non-finite components, and those that
    don't divide into equal parts or differ in length from the one with the smallest id.
    """
    usable = vectors.select("vec_id", "embedding", "label").where(_is_usable(F.col("embedding")))
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    return usable.where(F.size("embedding") == (first[0] if first else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return to_integers(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _sums(books: Codebooks):
    """Per task and entry: how many parts chose it, and their sum at each place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = books.entries.shape
        counts = np.zeros((n_parts, n_entries), dtype=np.int64)
        sums = np.zeros_like(books.entries)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("embedding"))
                codes, _ = books.encode(vectors)
                for part in range(n_parts):
                    counts[part] += np.bincount(codes[:, part], minlength=n_entries)
                    np.add.at(sums[part], codes[:, part], vectors[:, part * width : (part + 1) * width])
        part, entry = np.nonzero(counts)
        totals = pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals], names=["part", "entry", "n", "total"])

    return add


def fit_codebooks(usable: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start from the vectors with the smallest ids, moved to the means of their parts.

    Each round is one pass: tasks send one row per entry, and only those totals reach the driver.
    A mean is rounded down, and an entry that no part chose stays.
    """
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    start = to_integers(np.array([r[0] for r in first], dtype=np.float64).reshape(len(first), PARTS, -1)) if first else np.zeros((0, PARTS, 1), np.int64)
    books = Codebooks(np.ascontiguousarray(start.transpose(1, 0, 2)))
    width = books.entries.shape[2]
    for _ in range(rounds if first else 0):
        sums = usable.select("embedding").mapInArrow(_sums(books), "part bigint, entry bigint, n bigint, total array<bigint>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(width)])
        moved = books.entries.copy()
        for part, entry, n, *total in totals.collect():
            moved[part, entry] = [t // n for t in total]
        books = Codebooks(moved)
    return books


def encode_vectors(usable: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance to what it stands for)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = books.encode(_matrix(batch.column("embedding")))
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                columns = [batch.column("vec_id"), batch.column("label"), pa.array(texts, pa.string()), pa.array(errors.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    ids = usable.schema
    return usable.mapInArrow(encode, f"vec_id {ids['vec_id'].dataType.simpleString()}, label {ids['label'].dataType.simpleString()}, code string, error bigint")


def compress_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Codes of all usable ``vectors``, with the error summed over their label.

    Returns ``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.  Null
    labels count as one label.  Rows that repeat an id are coded one by one.  Without usable
    vectors the result is empty.
    """
    usable = usable_vectors(vectors)
    books = fit_codebooks(usable)
    coded = keep(spark, encode_vectors(usable, books), "codes")
    labels = keep(spark, coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")), "label-errors")
    return attach_group_values(coded, labels, ["label"], "rows").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def compress_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all ``embeddings``."""
    return compress_vectors(spark, read_table(spark, tables, "embeddings"))
