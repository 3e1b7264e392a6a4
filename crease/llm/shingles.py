"""Word shingles of whole texts as 64-bit hashes, computed with numpy over a batch.

The texts of a batch are laid end to end as UTF-8 bytes, so that finding
words, hashing them and combining neighbours are a few array operations for
the batch instead of a Python step per word.  A word is a maximal run of
bytes other than space and 0x09-0x0D; ASCII capitals count as small letters.
Hashes do not depend on the machine, the batch or the process.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that equal inputs alone give equal outputs."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = mix(_LOWER.astype(np.uint64) * _ODD + np.uint64(1))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_PLACE = mix(np.arange(1, _POSITIONS + 1, dtype=np.uint64) * _ODD) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    joined = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    inside = _IS_WORD[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    lengths = ends - starts
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A byte's weight depends on its place; past the table, also on how often the table was passed.
    weight = _PLACE[place % _POSITIONS]
    if lengths.max() > _POSITIONS:
        weight = weight * ((place // _POSITIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    codes = _BYTE_CODE[joined[at]] * weight
    return mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64)), counts


def shingle_sets(texts: list[bytes], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has the empty set.
    """
    words, counts = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    rolled = np.zeros(len(words), dtype=np.uint64)
    for i in range(width):
        rolled += padded[i : i + len(words)] * _PLACE[i]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts:
        if n >= width:
            one = np.sort(rolled[at : at + n - width + 1])
            out.append(one[np.concatenate([[True], one[1:] != one[:-1]])])
        elif n:
            whole = (words[at : at + n] * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)
            out.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
        at += n
    return out
