"""Weighted acyclic automata that map sequences of up to ``DEPTH`` symbols to counts.

A sequence is read from the one start state, an arc for each symbol; its count is the weight of the
last arc.  States from which the same sequences go on with the same counts are one state, so common
beginnings and endings are stored once.  Symbols are 64-bit numbers other than 0.

Sequences come and go as tables of ``DEPTH`` columns, filled with 0 behind the last symbol, in
sorted order.  All steps work on whole arrays.
"""

from __future__ import annotations

import numpy as np

from comptide.llm.text_blocks import mix

DEPTH = 4


def add_up(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` in sorted order, with the sums of their counts."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[first], np.add.reduceat(counts[order], first)


class Transducer:
    """For each depth, the number of arcs of every state, and the arcs: symbol, count and next state."""

    def __init__(self, fans: list[np.ndarray], symbols: list[np.ndarray], counts: list[np.ndarray], targets: list[np.ndarray]):
        self.fans, self.symbols, self.counts, self.targets = fans, symbols, counts, targets
        self._keys: list[tuple[np.ndarray, np.ndarray]] | None = None

    @classmethod
    def build(cls, rows: np.ndarray, counts: np.ndarray) -> Transducer:
        """From distinct sorted ``rows``."""
        length = (rows != 0).sum(axis=1)
        new = np.zeros(len(rows), bool)
        new[:1] = True
        arcs: list[np.ndarray] = []
        fans: list[np.ndarray] = []
        for d in range(DEPTH):
            new[1:] |= rows[1:, d] != rows[:-1, d]
            arcs.append(np.flatnonzero(new & (length > d)))
            starts = np.searchsorted(arcs[d], arcs[d - 1]) if d else np.zeros(1, np.int64)
            fans.append(np.diff(np.append(starts, len(arcs[d]))))
        symbols = [rows[a, d] for d, a in enumerate(arcs)]
        weights = [np.where(length[a] == d + 1, counts[a], 0) for d, a in enumerate(arcs)]
        targets = [np.zeros(len(a), np.int64) for a in arcs]
        for d in range(DEPTH - 1, 0, -1):  # join equal states, the last ones first
            content = mix(symbols[d] + mix(weights[d].astype(np.uint64) << np.uint64(24) ^ targets[d].astype(np.uint64)))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(content, dtype=np.uint64)])
            ends = np.cumsum(fans[d])
            state = mix(sums[ends] - sums[ends - fans[d]] + fans[d].astype(np.uint64))
            _, first, targets[d - 1] = np.unique(state, return_index=True, return_inverse=True)
            kept = _ranges((ends - fans[d])[first], fans[d][first])
            fans[d], symbols[d], weights[d], targets[d] = fans[d][first], symbols[d][kept], weights[d][kept], targets[d][kept]
        return cls(fans, symbols, weights, targets)

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """All sequences and their counts."""
        found, sums = [], []
        at, path = np.zeros(1, np.int64), np.zeros((1, 0), np.uint64)
        for d in range(DEPTH):
            ends = np.cumsum(self.fans[d])
            fan = self.fans[d][at]
            arcs = _ranges((ends - self.fans[d])[at], fan)
            path = np.column_stack([np.repeat(path, fan, axis=0), self.symbols[d][arcs]])
            final = self.counts[d][arcs] > 0
            found.append(np.pad(path[final], ((0, 0), (0, DEPTH - d - 1))))
            sums.append(self.counts[d][arcs][final])
            at = self.targets[d][arcs]
            if not len(at):
                break
        return np.concatenate(found), np.concatenate(sums)

    def counts_of(self, rows: np.ndarray) -> np.ndarray:
        """The count of each of ``rows``; 0 for unknown ones."""
        if self._keys is None:
            keys = [mix(s + mix(np.repeat(np.arange(len(f)), f).astype(np.uint64))) for s, f in zip(self.symbols, self.fans, strict=True)]
            self._keys = [(k[order], order) for k in keys for order in [np.argsort(k)]]
        state, known = np.zeros(len(rows), np.int64), np.ones(len(rows), bool)
        found = np.zeros(len(rows), np.int64)
        for d, (keys, order) in enumerate(self._keys):
            on = np.flatnonzero(known & (rows[:, d] != 0))
            if not len(on) or not len(keys):
                found[on] = 0
                break
            wanted = mix(rows[on, d] + mix(state[on].astype(np.uint64)))
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit, arc = keys[at] == wanted, order[at]
            found[on] = np.where(hit, self.counts[d][arc], 0)
            known[on], state[on] = hit, self.targets[d][arc]
        return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, ``sizes`` of them."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
