"""Encoding texts as sentencepiece ids, and decoding them, with a prefix table.

A merge-type (BPE) model gives every prefix of a text exactly one last piece.
An Aho-Corasick automaton over the vocabulary finds the pieces that end at
each position; the one that belongs there is the one whose predecessor, read
from the table, would stay next to it when the two are merged from scratch.
With the table filled, the ids are read off backwards from the end, in time
linear in the text.  Ids and decoded texts equal those of the sentencepiece
library for the same model file.

Texts are cut where no piece of the vocabulary can reach across (before a word
boundary mark that follows another character, and between letters and other
signs), and the parts seen before come from a bounded memory.

Defined results: a null or empty text has the end id alone and decodes to an
empty text.  Characters outside the vocabulary become byte ids, or the unknown
id in a model without bytes.  Each row is handled on its own, so repeated
rows, null ids and other columns of any name change nothing.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: Ways to cut a text, the finest first; the first that keeps every piece whole is used.
CUTS = (rf"{MARK}*[^\W\d_²]+|{MARK}*(?:[^\w{MARK}]|[\d_²])+|{MARK}+", rf"{MARK}*[^{MARK}]+|{MARK}+", r".+")
#: Parts kept for good (the first seen, so most of the frequent ones), and others kept for a while.
FREQUENT, MEMORY = 30_000, 500_000
#: A part, and the highest rank merged before it came and before it went.
Edge = tuple[str, float, float]


class PrefixTableCodec:
    """Encoder and decoder for one model file."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i)}
        self.text = [self.model.id_to_piece(i) for i in ids]
        self.id = {self.text[i]: i for i in ids if i not in special}
        #: Merges with a lower rank go first.
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.id.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = self.model.is_byte(self.bytes[0])
        #: What a piece decodes to by itself; None for those that need their neighbours.
        self.plain = [None if i in special else self.text[i].replace(MARK, " ") for i in ids]
        self.cut = self._finest_cut()
        shared = Counter(rank for piece, rank in self.rank.items() if len(piece) > 1)
        tied = [piece for piece, rank in self.rank.items() if len(piece) > 1 and shared[rank] > 1]
        #: Pieces of equal score are merged from the left, which no table of last pieces can tell.
        self.tied = re.compile("|".join(map(re.escape, sorted(tied, key=len)))) if tied else None
        self.automaton = ahocorasick.Automaton()
        self.edges: dict[int, tuple[list[Edge], list[Edge]]] = {}
        for piece, i in self.id.items():
            edges: tuple[list[Edge], list[Edge]] = [], []
            if self.merge(piece, edges) == [piece]:
                self.edges[i] = edges
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.together: dict[int, bool] = {}
        self.frequent: dict[str, tuple[bytes, str]] = {}
        self.seen: dict[str, tuple[bytes, str]] = {}
        self.before: dict[str, tuple[bytes, str]] = {}

    def _finest_cut(self) -> re.Pattern:
        for pattern in CUTS:
            cut = re.compile(pattern, re.S)
            if all(cut.fullmatch(piece) for piece in self.rank):
                return cut
        raise ValueError("a piece of the vocabulary is empty")

    def merge(self, text: str, edges: tuple[list[Edge], list[Edge]] | None = None) -> list[str]:
        """Pieces of ``text`` by merging the best-ranked neighbours first, from the left.

        ``edges`` gets what stood at the left and at the right end meanwhile: each
        part with the highest rank merged before it came, and before it went.
        """
        parts = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        best = [(self.rank[a + b], i, len(a + b)) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                if a + b in self.rank]
        heapify(best)
        time, came, end = -inf, [-inf, -inf], len(parts)
        while best:
            rank, i, size = heappop(best)
            j = after[i]
            if not parts[i] or j >= end or len(parts[i]) + len(parts[j]) != size:
                continue
            time = max(time, rank)
            if edges is not None:
                for side, part, touched in ((0, parts[i], i == 0), (1, parts[j], after[j] == end)):
                    if touched:
                        edges[side].append((part, came[side], time))
                        came[side] = time
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (joined := parts[left] + parts[right]) in self.rank:
                    heappush(best, (self.rank[joined], left, len(joined)))
        parts = [p for p in parts if p]
        if edges is not None:
            edges[0].append((parts[0], came[0], inf))
            edges[1].append((parts[-1], came[1], inf))
        return parts

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging both pieces' characters from scratch leaves the two side by side."""
        return not any(
            (rank := self.rank.get(a + b)) is not None and max(a_came, b_came, rank) < a_went
            and max(a_came, b_came, rank) <= b_went
            for a, a_came, a_went in self.edges[left][1] for b, b_came, b_went in self.edges[right][0])

    def _unknown(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()] if self.has_bytes else [self.model.unk_id()]

    def _ids(self, part: str) -> list[int]:
        if self.tied and self.tied.search(part):
            return [i for p in self.merge(part) for i in ([self.id[p]] if p in self.id else self._unknown(p))]
        last: list[int | None] = [None] * len(part)
        together, done = self.together, -1
        for end, (piece, size) in self.automaton.iter(part):
            if end == done:
                continue
            if size <= end and (left := last[end - size]) is not None:
                pair = left << 32 | piece
                fits = together.get(pair)
                if fits is None:
                    fits = together[pair] = self._fits(left, piece)
                if not fits:
                    continue
            last[end] = piece
            done = end
        ids: list[int] = []
        end = len(part) - 1
        while end >= 0:
            piece = last[end]
            if piece is None:  # no piece holds this character
                ids += reversed(self._unknown(part[end]))
                end -= 1
            else:
                ids.append(piece)
                end -= len(self.text[piece])
        return ids[::-1]

    def _decoded(self, ids: list[int]) -> str:
        texts = [self.plain[i] for i in ids]
        if None not in texts:
            return "".join(texts)
        out, run = [], bytearray()
        for i, text in zip([*ids, None], [*texts, ""], strict=True):
            if text is None and self.has_bytes:
                run.append(int(self.text[i][3:5], 16))
                continue
            out.append(run.decode("utf-8", "replace"))
            run.clear()
            out.append(self.model.decode([i]) if text is None else text)
        return "".join(out)

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as 32-bit integers, with the end id, and the text they decode to."""
        parts = self.cut.findall(self.model.normalize(text)) if text else []
        coded = list(map(self.frequent.get, parts))
        if None in coded:
            coded = [known or self._remembered(part) for known, part in zip(coded, parts, strict=True)]
        coded.append((array("i", [self.model.eos_id()]).tobytes(), ""))
        return b"".join([ids for ids, _ in coded]), "".join([text for _, text in coded]).removeprefix(" ")

    def _remembered(self, part: str) -> tuple[bytes, str]:
        known = self.seen.get(part)
        if known is None:
            known = self.before.get(part)
            if known is None:
                ids = self._ids(part)
                known = array("i", ids).tobytes(), self._decoded(ids)
            if len(part) < 40:
                if len(self.frequent) < FREQUENT:
                    self.frequent[part] = known
                else:
                    self.seen[part] = known
                    if len(self.seen) >= MEMORY:
                        self.before, self.seen = self.seen, {}
        return known


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PrefixTableCodec:
    return PrefixTableCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (array of int, end id last) and decoded text of every row of ``docs``.

    ``model_file`` is a sentencepiece model of the merge type that every executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                coded = [codec.encode(text or "") for text in rows["text"].to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids, _ in coded)], dtype="i4")
                ids = pa.array(np.frombuffer(b"".join(ids for ids, _ in coded), "i4"))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(ends, ids), pa.array([t for _, t in coded], pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def run_piece_digests(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids and the decoded text of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
