"""Runs of words that repeat with a period, found by string synchronising sets.

A run is a stretch whose words recur ``period`` words on, four times or more, and that
no neighbouring word extends.  For every scale ``t`` = 1, 2, 4, ... some positions are
selected by hash: those where the smallest hash of any ``t`` words, among the starts from there to ``t``
words on, is at either end.  The choice depends on the next ``2 t`` words alone, so equal
stretches are selected alike, and a run with a period of 1.5 to 3 ``t`` has two selected
positions one period apart.  Selected positions with equal next ``2 t`` words thus
propose periods, and each proposal is extended to both sides as far as it holds.

Starts within stretches of a period up to ``t / 4`` are not selected, which would choose them
all.  Those periods are known by then from smaller scales, and the period of one word from
comparing neighbours.

Stretches of ``2 ** k`` words are compared by 64-bit hashes made of two halves' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import mix

#: A run has this many periods or more, and this many words.
LEAST_PERIODS = 4
LEAST_WORDS = 6

_WORDS_AT_ONCE = 400_000
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Stretches:
    """Hashes of all stretches of ``2 ** k`` words, of the texts with so many words.

    Texts lie end to end from the longest to the shortest, each followed by a number that
    occurs nowhere else, so that no stretch equals one that crosses the end of a text.
    """

    def __init__(self, numbers: np.ndarray, lengths: np.ndarray):
        self.ends = np.cumsum(lengths + 1)
        self.lengths = lengths
        self.hashes = [mix(numbers.astype(np.uint64) + np.uint64(1))]
        while len(lengths) and 1 << len(self.hashes) <= lengths[0]:
            half = 1 << (len(self.hashes) - 1)
            shorter = self.hashes[-1]
            end = self.end_of_texts(2 * half)
            second = np.zeros(end, dtype=np.uint64)
            second[: max(0, min(end, len(shorter) - half))] = shorter[half : half + end]
            self.hashes.append(mix(shorter[:end] * _LEFT + second * _RIGHT))

    def end_of_texts(self, words: int) -> int:
        """Where the texts with at least so many words end."""
        texts = int(np.searchsorted(-self.lengths, -words, side="right"))
        return int(self.ends[texts - 1]) if texts else 0

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` (``a`` < ``b``) on, or ``backwards`` before them."""
        agree = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.hashes) - 1, -1, -1):
            hashes, size = self.hashes[level], 1 << level
            first, second = (a - agree - size, b - agree - size) if backwards else (a + agree, b + agree)
            at = np.flatnonzero((first >= 0) & (second < len(hashes)))
            agree[at[hashes[first[at]] == hashes[second[at]]]] += size
        return agree


def _selected(hashes: np.ndarray, size: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set of scale ``size`` among the starts of ``hashes``."""
    values = np.where(periodic, _NEVER, hashes)
    least = values
    for step in (1 << k for k in range(size.bit_length() - 1)):
        least = np.minimum(least[:-step], least[step:])
    least = np.minimum(least[:-1], values[size:][: len(least) - 1])
    return np.flatnonzero((least != _NEVER) & ((least == values[: len(least)]) | (least == values[size:][: len(least)])))


def _proposals(stretches: _Stretches, level: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that the scale ``2 ** level`` proposes."""
    size = 1 << level
    end = stretches.end_of_texts(6 * size)
    marks = np.zeros(end + 1, dtype=np.int64)
    known = runs[(runs[:, 2] * 4 <= size) & (runs[:, 1] >= size) & (runs[:, 0] < end)]
    np.add.at(marks, known[:, 0], 1)
    np.add.at(marks, known[:, 0] + known[:, 1] - size + 1, -1)
    at = _selected(stretches.hashes[level][:end], size, np.cumsum(marks[:-1]) > 0)
    context = stretches.hashes[level + 1][at]
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    starts, periods = [], []
    near = np.arange(len(at))
    for step in range(1, len(at)):
        # Those that have no partner near at this step have none at the next.
        near = near[near + step < len(at)]
        gap = at[near + step] - at[near]
        close = (context[near + step] == context[near]) & (gap < 3 * size)
        near, gap = near[close], gap[close]
        if not len(near):
            break
        wide = 2 * gap >= 3 * size
        starts.append(at[near[wide]])
        periods.append(gap[wide])
    return np.concatenate([np.zeros(0, np.int64), *starts]), np.concatenate([np.zeros(0, np.int64), *periods])


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as numbers for its words, the runs as rows of start, length and period, in that order."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    unused = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    numbers = np.concatenate([np.zeros(0, np.int64), *[part for i, t in enumerate(order) for part in (texts[t], [unused + i])]])
    stretches = _Stretches(numbers, lengths[order])

    edges = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1], [True]]))
    runs = np.stack([edges[:-1], np.diff(edges), np.ones(len(edges) - 1, np.int64)], axis=1)
    runs = runs[runs[:, 1] >= LEAST_PERIODS]
    level = 0
    while stretches.end_of_texts(6 << level):
        start, period = _proposals(stretches, level, runs)
        before = stretches.common(start, start + period, backwards=True)
        after = stretches.common(start, start + period)
        found = np.stack([start - before, before + period + after, period], axis=1)
        runs = np.concatenate([runs, np.unique(found[found[:, 1] >= LEAST_PERIODS * period], axis=0)])
        level += 1

    # A stretch that repeats by a period also repeats by its multiples; the smallest one counts.
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(stretches.ends, runs[:, 0], side="right")
    runs[:, 0] -= (stretches.ends - stretches.lengths - 1)[text]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    out: list[np.ndarray] = [runs[:0]] * len(texts)
    for i, t in enumerate(order):
        out[t] = runs[bounds[i] : bounds[i + 1]]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by spaces, without those that only repeat a run's first period."""
    if not len(runs):
        return b" ".join(words)
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def _found(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    coded = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)) for words in texts]
    runs = find_runs(coded)
    entries = pa.array(np.concatenate([np.zeros((0, 3), np.int64), *runs]).ravel())
    spans = pa.StructArray.from_arrays([entries[i::3] if len(entries) else entries for i in range(3)], names=["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(r) for r in runs])]), pa.int32())
    collapsed = pa.array([collapse(w, r) for w, r in zip(texts, runs)], pa.string())
    return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, spans), collapsed], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All runs of every text of ``docs`` and the text without their repetitions.

    Returns per row ``doc_id``, ``runs`` (``start`` word, ``length`` in words, ``period``;
    by start, then period) and ``collapsed``.  Words are parted by space and 0x09-0x0D and
    compared as they are.  A null or empty text has no runs and collapses to an empty one.
    Rows are handled one by one, whatever their ids.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[list[bytes]] = []
            first, size = 0, 0
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= _WORDS_AT_ONCE or row == batch.num_rows - 1:
                    yield _found(batch.column("doc_id").slice(first, len(texts)), texts)
                    texts, first, size = [], row + 1, 0

    runs = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(find, f"doc_id bigint, runs {runs}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each row of ``periodic_runs`` (the first of equals), and digests of all runs and of the text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
