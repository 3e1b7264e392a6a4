"""Best-fit packing of tokenised documents into fixed-length sequences.

Each partition packs its own pieces best-fit, largest first, and emits the
sequences that are nearly full.  Sequences with more room left become items
themselves: those of many partitions meet in fewer tasks, where they are packed
again, until one task holds what is left.  A task passes on at most half of what
it received, the emptiest sequences first, so each round is at most half as large
as the one before and no task gets more than ``ITEMS_PER_TASK`` items.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.tables import keep, read_table

SEQUENCE_TOKENS = 2048
#: Token that ends every document.
END_ID = 0
#: A sequence with at most this much room is emitted at once.
SLACK = 16
ITEMS_PER_TASK = 200_000

#: Texts and new words tokenised at a time, and words remembered by a worker before it starts afresh.
_TEXTS_AT_ONCE = 500
_WORDS_AT_ONCE = 1000
_REMEMBERED_WORDS = 1_000_000
_MARKS = ".,;:!?"
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


class WordMemo:
    """Token ids of texts, as little-endian 32-bit bytes, tokenising each distinct word once.

    Byte-level BPE splits a text before every single space that a visible
    character follows, so the ids of such parts, joined, are the ids of the text.
    A text with other white space after a space is tokenised whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes | None] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._starts_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._starts_with_space[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space, tokenised as one text: only a word's first token starts with a space."""
        (ids,) = self._ids(["".join([f" {w}" for w in words])])
        starts = (4 * np.flatnonzero(self._starts_with_space[np.frombuffer(ids, dtype="<u4")])).tolist()
        if len(starts) != len(words):
            return self._ids([f" {w}" for w in words])
        return [ids[start:stop] for start, stop in zip(starts, [*starts[1:], len(ids)])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        parts = [t.split(" ") for t in texts]
        heads = self._ids([p.pop(0) for p in parts])
        # Marks after a letter or digit are a token group of their own, so the bare word serves for all of them.
        marked, unseen = [], set()
        for word in set().union(*parts):
            if word in known:
                continue
            if not word or word[0].isspace():
                known[word] = None
                continue
            bare = word.rstrip(_MARKS)
            if bare and len(bare) < len(word) and bare[-1].isalnum():
                marked.append((word, bare, word[len(bare) :]))
                word = bare
            unseen.add(word)
        unseen = [w for w in unseen if w not in known]
        # The tokeniser keeps far more for a text than its ids, so it gets few words at a time.
        for at in range(0, len(unseen), _WORDS_AT_ONCE):
            some = unseen[at : at + _WORDS_AT_ONCE]
            known.update(zip(some, self._word_ids(some)))
        tails = list({tail for _, _, tail in marked})
        marks = dict(zip(tails, self._ids(tails)))
        for word, bare, tail in marked:
            known[word] = known[bare] + marks[tail]
        out = []
        for text, head, words in zip(texts, heads, parts):
            try:
                out.append(head + b"".join(map(known.__getitem__, words)))
            except TypeError:  # a part has no ids of its own
                out.append(self._ids([text])[0])
        return out


@lru_cache(maxsize=2)
def _memo(tokenizer_json: str) -> WordMemo:
    return WordMemo(tokenizer_json)


def cut_points(length: int, most: int = SEQUENCE_TOKENS) -> list[int]:
    """Where the pieces of a document start; only its first piece may be shorter than ``most``."""
    return [0, *range((length - 1) % most + 1, length, most)]


def token_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID``, and cut those longer than a sequence."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, key = _memo(tokenizer_json), TaskContext.get().partitionId() << 33
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows = []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), memo.encode(texts)):
                    ids += end
                    starts = cut_points(len(ids) // 4)
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                        rows.append((key, doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        key += 1
                names = ["piece_key", "doc_id", "piece", "start", "length", "ids_crc32"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        tokenise, "piece_key bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def best_fit(sizes: np.ndarray, room: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Put items of 1 to ``room`` into bins, largest first, each into the fullest bin it fits.

    ``with_room`` has bit ``r`` set while some bin has ``r`` left, so the
    fullest fitting bin is the lowest set bit from the item's size on.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    with_room = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = with_room >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[left].pop()
            if not by_room[left]:
                with_room ^= 1 << left
            bins[chosen].append(item)
        else:
            left, chosen = room, len(bins)
            bins.append([item])
        left -= size
        if left:
            by_room[left].append(chosen)
            with_room |= 1 << left
    return bins


_BINS = "filled bigint, pieces array<bigint>, offsets array<bigint>, done boolean"


def _pack(items: DataFrame, last: bool) -> DataFrame:
    """Pack each partition's items; ``done`` marks the sequences that later rounds leave alone."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        filled = np.concatenate([b.column("filled").to_numpy(zero_copy_only=False) for b in table])
        pieces = [p for b in table for p in b.column("pieces").to_pylist()]
        offsets = [p for b in table for p in b.column("offsets").to_pylist()]
        out = []
        for members in best_fit(filled):
            keys, places, at = [], [], 0
            for m in members:
                keys += pieces[m]
                places += [at + o for o in offsets[m]]
                at += int(filled[m])
            out.append((at, keys, places))
        out.sort(key=lambda b: b[0])
        passed_on = 0 if last else len(filled) // 2
        done = [i >= passed_on or b[0] >= SEQUENCE_TOKENS - SLACK for i, b in enumerate(out)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.bool_()]
        for at in range(0, len(out), 10_000):
            columns = [*zip(*out[at : at + 10_000]), done[at : at + 10_000]]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=["filled", "pieces", "offsets", "done"])

    return items.select("filled", "pieces", "offsets").mapInArrow(pack, _BINS)


def pack_pieces(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """``piece_key``, ``sequence_id`` and ``offset`` for pieces of 1 to ``SEQUENCE_TOKENS`` tokens."""
    items = pieces.select(
        F.col("length").alias("filled"), F.array("piece_key").alias("pieces"), F.array(F.lit(0).cast("bigint")).alias("offsets")
    )
    whole = F.col("filled") == SEQUENCE_TOKENS
    packed = [items.where(whole)]
    items = items.where(~whole)
    while True:
        tasks = -(-items.count() // ITEMS_PER_TASK)
        if not tasks:
            break
        bins = keep(spark, _pack(items.repartition(tasks), last=tasks == 1), "bins")
        packed.append(bins.where("done").drop("done"))
        items = bins.where("not done").drop("done")
    sequences = packed[0]
    for more in packed[1:]:
        sequences = sequences.unionByName(more)
    return sequences.select(
        F.array_min("pieces").alias("sequence_id"), F.explode(F.arrays_zip("pieces", "offsets")).alias("at")
    ).select(F.col("at.pieces").alias("piece_key"), "sequence_id", F.col("at.offsets").alias("offset"))


def pack_texts(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers, ``sequence_id`` and ``offset``, its
    place there.  A null or empty text is a piece of the end token alone.
    Repeated rows are packed as often as they occur.  An empty table gives an
    empty result.  ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        pieces = keep(spark, token_pieces(docs, file.read()), "pieces")
    return pieces.join(pack_pieces(spark, pieces), "piece_key").drop("piece_key")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All ``documents`` packed into sequences."""
    return pack_texts(spark, read_table(spark, tables, "documents"))
