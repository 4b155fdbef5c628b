"""Suffix order of a text by induced sorting, with queues that go to disk.

Positions whose suffix is smaller than the next one, after one that is larger, are sorted
first: the substrings between them are named in order, and the sequence of names, several
times shorter than the text, is sorted in turn.  All other suffixes follow from these by
induction.  A scan through the order so far puts each position's predecessor into the queue
of its own first sign, first for the larger suffixes, upwards, then for the smaller ones,
downwards.  A queue hands its positions out in the order they came, by sign, which is what a
priority queue on (sign, time) does.

Per sign of the text, memory holds the sign and a few bits.  The queues, with 4 or 8 bytes
for each position, move to unnamed files of the task beyond ``QUEUE_BYTES``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np

QUEUE_BYTES = 128 << 20


class SignQueues:
    """Positions queued by sign, kept in order of arrival; on disk once they are many."""

    def __init__(self, signs: int, kind: np.dtype, limit: int = QUEUE_BYTES):
        self.kind = kind
        self.parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(signs)]
        self.limit, self.held, self.file = limit, 0, None

    def put(self, signs: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(signs, kind="stable")
        signs, positions = signs[order], positions[order]
        cuts = np.flatnonzero(np.diff(signs)) + 1
        for at, part in zip([0, *cuts], np.split(positions, cuts), strict=True):
            if len(part):
                self.add(int(signs[at]), part)

    def add(self, sign: int, positions: np.ndarray) -> None:
        self.parts[sign].append(positions)
        self.held += positions.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = self.file.seek(0, 2), len(part)
                    self.file.write(part.tobytes())
        self.held = 0

    def take(self, sign: int) -> np.ndarray:
        """All positions of ``sign``, which is then empty."""
        out = []
        for part in self.parts[sign]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(self.kind.itemsize * part[1]), self.kind)
            else:
                self.held -= part.nbytes
            out.append(part)
        self.parts[sign] = []
        return np.concatenate(out) if out else np.zeros(0, self.kind)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, limit: int) -> np.ndarray:
    """Order of all suffixes from that of the ``seeds``, the leftmost small suffix of each run."""
    signs = int(text.max()) + 1
    ordered = SignQueues(signs, seeds.dtype, limit)
    ordered.put(text[seeds], seeds)
    queues, large = SignQueues(signs, seeds.dtype, limit), SignQueues(signs, seeds.dtype, limit)
    last = np.array([len(text) - 1], seeds.dtype)
    queues.put(text[last], last)

    def follow(wave: np.ndarray, sign: int, kind: bool) -> np.ndarray:
        """Queue the predecessors of the wanted kind; returns those with the same sign."""
        before = wave[wave > 0] - 1
        before = before[small[before] == kind]
        own = text[before]
        queues.put(own[own != sign], before[own != sign])
        return before[own == sign]

    for sign in range(signs):
        wave = queues.take(sign)
        while len(wave):
            large.add(sign, wave)
            wave = follow(wave, sign, False)
        follow(ordered.take(sign), sign, False)
    done: list[np.ndarray] = []
    for sign in range(signs - 1, -1, -1):
        wave = queues.take(sign)
        while len(wave):
            done.append(wave)
            wave = follow(wave, sign, True)
        wave = large.take(sign)[::-1]
        done.append(wave)
        follow(wave, sign, True)
    return np.concatenate(done)[::-1]


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names``, compared by their first ``depth`` names, by doubling."""
    rank, reach = names, 1
    order = np.argsort(rank)
    while reach < depth and rank[order[-1]] < len(rank) - 1:
        later = np.zeros(len(rank), np.int64)
        later[:-reach] = rank[reach:] + 1
        key = rank * (len(rank) + 1) + later
        order = np.argsort(key)
        sorted_key = key[order]
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(np.diff(sorted_key, prepend=sorted_key[0]) != 0)
        reach *= 2
    return order


def suffix_order(text: np.ndarray, hashes: Callable[[np.ndarray, np.ndarray], np.ndarray], depth: int, limit: int = QUEUE_BYTES) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, which are compared by ``depth`` signs at least.

    ``text`` holds small non-negative integers.  ``hashes(starts, ends)`` gives equal
    numbers for equal substrings.
    """
    n, text = len(text), text.astype(np.uint16)  # which numpy sorts by digits
    if n < 2:
        return np.arange(n)
    kind = np.dtype(np.int32 if n < 2**31 else np.int64)
    at = np.where(text[:-1] != text[1:], np.arange(n - 1, dtype=kind), kind.type(n))
    at = np.minimum.accumulate(at[::-1])[::-1]
    small = np.zeros(n, bool)
    known = at < n
    small[:-1][known] = text[at[known]] < text[at[known] + 1]
    seeds = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(kind)
    del at, known
    if len(seeds) > 1:
        number = np.full(n, -1, np.int32)
        number[seeds] = np.arange(len(seeds))
        by_part = number[_induce(text, small, seeds, limit)]
        by_part = by_part[by_part >= 0]
        same = hashes(seeds[by_part], np.append(seeds[1:] + 1, n)[by_part])
        name = np.zeros(len(seeds), np.int64)
        name[by_part] = np.cumsum(np.diff(same, prepend=same[:1]) != 0)
        seeds = seeds[_order_names(name, depth // 2 + 1)]
    return _induce(text, small, seeds, limit)
