"""Packing tokenised documents into windows of fixed length, with no padding.

Documents are placed one after another.  A document fills whole windows with
its first tokens, and its remainder goes on top of a partially filled window,
or into a new one.  Which fill level it joins is decided by the sum of
squares: with N(h) windows filled to level h, the remainder goes where it makes
the sum of N(h)^2 smallest.  That keeps the levels varied, so that later
remainders find windows that they complete exactly.  An array of counts by level
is all the state the choice needs.

The newest documents wait in a reserve with as many tokens as the open windows
have room.  When the input ends, the reserve is cut to fill them, and what is left
of it ends in windows whose lengths are powers of two.  So no window needs
padding, and only the last few documents of a task are cut for it.

Every task packs the documents of its own partition: nothing is shuffled, and the
open windows and the reserve are small whatever the size of the input.

Defined results: a null or empty text has the closing id alone.  Each id of each
row lies in exactly one piece, repeated rows included; a null ``doc_id`` is carried
along.  An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 1024
CLOSING_ID = 0
#: How the vocabulary's byte-level texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long is split off first: ``SPLIT`` looks back over it, for which the library's memory is limited.
LONG_RUN = 100_000
WHITE_RUN = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


class WindowPacker:
    """Places documents (arrays of ids) in windows of ``size``; ``first`` is the first window's number."""

    def __init__(self, size: int = WINDOW, first: int = 0):
        self.size, self.next = size, first
        self.open: list[list[int]] = [[] for _ in range(size)]
        # What N(h)^2 grows by when a window comes to level h, and falls by when one leaves it.
        self.coming = np.ones(size + 1, np.int64)
        self.leaving = np.full(size, np.iinfo(np.int64).min // 2)
        self.coming[size] = self.leaving[0] = 0
        self.room = self.held = 0
        self.reserve: deque[tuple[object, np.ndarray]] = deque()

    def _count(self, level: int) -> None:
        if 0 < level < self.size:
            n = len(self.open[level])
            self.coming[level] = 2 * n + 1
            self.leaving[level] = 2 * n - 1 if n else np.iinfo(np.int64).min // 2

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def _place(self, n: int) -> tuple[int, int]:
        """Window and offset for ``n`` tokens, fewer than a window's."""
        growth = self.coming[n:] - self.leaving[: self.size - n + 1]
        level = self.size - n - int(growth[::-1].argmin())  # of equals, the fullest
        window = self.open[level].pop() if level else self._new()
        self._count(level)
        if level + n < self.size:
            self.open[level + n].append(window)
            self._count(level + n)
        self.room += (0 if level else self.size) - n
        return window, level

    def _settle(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.size * self.size
        for at in range(0, whole, self.size):
            yield doc, at, ids[at : at + self.size], len(ids), self._new(), 0
        if whole < len(ids):
            yield doc, whole, ids[whole:], len(ids), *self._place(len(ids) - whole)

    def add(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document in; yields (doc, start, ids, doc's tokens, window, offset) of those placed."""
        self.reserve.append((doc, ids))
        self.held += len(ids)
        while self.reserve and self.held - len(self.reserve[0][1]) >= self.room + self.size:
            doc, ids = self.reserve.popleft()
            self.held -= len(ids)
            yield from self._settle(doc, ids)

    def finish(self) -> Iterator[tuple]:
        """Cut the reserve to fill the open windows; the rest goes to windows of its own."""
        gaps = [(window, level) for level in range(self.size - 1, 0, -1) for window in self.open[level]]
        left = self.held - self.room
        gaps += [(self._new(), 0) for _ in range(left // self.size)]
        sizes = [self.size - level for _, level in gaps]
        for bit in range(self.size.bit_length(), -1, -1):
            if left % self.size >> bit & 1:
                gaps.append((self._new(), 0))
                sizes.append(1 << bit)
        places = zip(gaps, sizes, strict=True)
        free = 0
        for doc, ids in self.reserve:
            at = 0
            while at < len(ids):
                if not free:
                    (window, offset), free = next(places)
                n = min(free, len(ids) - at)
                yield doc, at, ids[at : at + n], len(ids), window, offset
                at, offset, free = at + n, offset + n, free - n


@lru_cache(maxsize=4)
def byte_encoding(vocabulary: str, split: str = SPLIT) -> tiktoken.Encoding:
    """Encoding for a file of base64 tokens and their ranks; strings of special tokens are ordinary text."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text of any length, whatever white space it holds."""
    encode = byte_encoding(vocabulary).encode_to_numpy
    if len(text) < LONG_RUN:
        return encode(text)
    parts, at = [], 0
    for run in WHITE_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last sign goes with what follows
        parts += [encode(text[at : run.start()]), byte_encoding(vocabulary, r"\s+").encode_to_numpy(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, encode(text[at:])])


def pack(docs: DataFrame, vocabulary: str, size: int = WINDOW) -> DataFrame:
    """Pieces of all documents, each with its window (``sequence_id``) and its place in it.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers.  The
    number of ids is at most ``size`` in a window, and exactly that but for the last
    windows of a task, whose lengths are powers of two if ``size`` is one.
    ``vocabulary`` is a file that every executor can open.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(size, TaskContext.get().partitionId() << 40)
        pieces: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), np.uint32(CLOSING_ID))
                pieces += packer.add(doc.as_py(), ids)
                held += len(ids)
                if held > 1_000_000:
                    yield _batch(pieces)
                    pieces, held = [], 0
        yield _batch(pieces + [*packer.finish()])

    return docs.select("doc_id", "text").mapInArrow(place, PIECES)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    doc, start, ids, tokens, window, offset = zip(*pieces, strict=True) if pieces else [()] * 6
    longs = [pa.array(x, pa.int64()) for x in (doc, start, [len(x) for x in ids], tokens, window, offset)]
    packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
    return pa.RecordBatch.from_arrays([*longs, packed], names=[c.split()[0] for c in PIECES.split(", ")])


def run_packed_sequences(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
