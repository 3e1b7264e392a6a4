"""A prefix tree over ordered sets that finds how much each overlaps a query."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np


def needed_overlap(sizes: int, percent: int) -> int:
    """Smallest overlap of two sets, of ``sizes`` members together, whose similarity reaches ``percent``."""
    return -(-percent * sizes // (100 + percent))


@dataclass
class _Node:
    """``run`` is the stretch of members that leads here; the bounds are over all sets below."""

    run: np.ndarray
    ends: list[tuple[int, int]] = field(default_factory=list)
    next: dict[int, _Node] = field(default_factory=dict)
    smallest: int = 1 << 62
    longest: int = 0


class PrefixTree:
    """Sets whose members are listed in one global order; sets with the same start share its nodes."""

    def __init__(self, percent: int):
        self._root = _Node(np.zeros(0, dtype=np.int64))
        self._percent = percent

    def add(self, key: int, members: np.ndarray, size: int) -> None:
        """``size`` counts also members that no other set has and that ``members`` may leave out."""
        node, rest = self._root, members
        while True:
            node.smallest = min(node.smallest, size)
            node.longest = max(node.longest, len(rest))
            if not len(rest):
                node.ends.append((key, size))
                return
            child = node.next.get(int(rest[0]))
            if child is None:
                node.next[int(rest[0])] = _Node(rest, [(key, size)], {}, size, 0)
                return
            common = min(len(child.run), len(rest))
            differ = np.flatnonzero(child.run[:common] != rest[:common])
            common = int(differ[0]) if len(differ) else common
            if common < len(child.run):
                tail = child.run[common:]
                lower = _Node(tail, child.ends, child.next, child.smallest, child.longest)
                child.run, child.ends, child.next = child.run[:common], [], {int(tail[0]): lower}
                child.longest += len(tail)
            node, rest = child, rest[common:]

    def similar(self, members: np.ndarray, size: int) -> Iterator[int]:
        """Keys of the sets similar to the query.

        The overlap counted on the way to a node holds for every set below it.  A
        branch is left when even its longest remainder can't bring the overlap to
        what its smallest set needs.
        """
        query = np.sort(members)
        branches = [(self._root, 0)]
        while branches:
            node, overlap = branches.pop()
            if len(node.run) and len(query):
                at = np.minimum(np.searchsorted(query, node.run), len(query) - 1)
                overlap += int((query[at] == node.run).sum())
            for key, other in node.ends:
                if overlap and overlap >= needed_overlap(size + other, self._percent):
                    yield key
            if overlap + node.longest >= needed_overlap(size + node.smallest, self._percent):
                branches += [(child, overlap) for child in node.next.values()]
