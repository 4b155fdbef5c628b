"""Words, lines and their hashes for many texts at once, as numpy arrays.

A block holds the UTF-8 bytes of some texts end to end.  Words are runs of
bytes other than space and \\t \\n \\v \\f \\r, or other than those a caller names.  Hashes are 64 bits long and depend
on the hashed bytes alone, so they agree between tasks and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
ODD_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all bits."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base & (2**64 - 1), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = powers(ODD_BASE, BLOCK_BYTES)
_DOWN = powers(pow(ODD_BASE, -1, 2**64), BLOCK_BYTES)
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD_BASE))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[ASCII_LOWER]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class TextBlock:
    """Texts end to end: ``data`` (bytes) and ``bounds`` (where each text begins, and the last one ends)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_space: np.ndarray = IS_SPACE):
        self.data, self.bounds = data, bounds
        space = is_space[data]
        before = np.concatenate(([True], space[:-1])) if len(data) else space
        before[bounds[:-1][bounds[:-1] < len(data)]] = True
        after = np.concatenate((space[1:], [True])) if len(data) else space
        after[bounds[1:][bounds[1:] > 0] - 1] = True
        self.space = space
        self.word_starts = np.flatnonzero(~space & before)
        self.word_ends = np.flatnonzero(~space & after) + 1
        #: Index of each text's first word, and the number of words at the end.
        self.first_word = np.searchsorted(self.word_starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """Hashes of the bytes in each span; spans are in order and do not overlap."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
            size = int(ends[to - 1] - base)
            up, down = (_UP, _DOWN) if size <= BLOCK_BYTES else (powers(ODD_BASE, size), _DOWN)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(values[self.data[base : base + size]] * up[:size], out=sums[1:])
            low, high = starts[at:to] - base, ends[at:to] - base
            out[at:to] = mix((sums[high] - sums[low]) * down[np.minimum(low, len(down) - 1)] + (high - low).astype(np.uint64))
            at = to
        return out

    def windows(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the indices of their first words."""
        last = np.repeat(self.first_word[1:], np.diff(self.first_word)) - n
        first = np.flatnonzero(np.arange(len(hashes)) <= last)
        joined = np.zeros(len(first), np.uint64)
        for k in range(n):
            joined = mix(joined + hashes[first + k])
        return joined, first

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, marks: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Marked bytes in each text, or in each span between ``bounds``."""
        return span_sums(marks, self.bounds if bounds is None else bounds)


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``; empty spans give 0."""
    if len(bounds) < 2:
        return np.zeros(0, np.int64)
    padded = np.append(values, values.dtype.type(0))
    kind = np.int64 if values.dtype.kind in "bui" else values.dtype
    sums = np.add.reduceat(padded, bounds[:-1], dtype=kind)
    if bounds[-1] < len(values):
        sums[-1] = values[bounds[-2] : bounds[-1]].sum()
    return np.where(np.diff(bounds) > 0, sums, kind(0) if kind is np.int64 else 0)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES, is_space: np.ndarray = IS_SPACE) -> Iterator[tuple[slice, TextBlock]]:
    """Cut a column of texts into blocks of about ``size`` bytes, never within a text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        to = min(to, len(texts))
        yield slice(at, to), TextBlock(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], is_space)
        at = to
