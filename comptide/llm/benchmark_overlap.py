"""Finds passages of a benchmark's questions and answers in documents.

Texts are compared by their words: runs of digits, small letters (A to Z count as small) and
characters beyond ASCII.  Every run of ``n`` words of a benchmark item is a window; an item of
fewer words is one window.  One Aho-Corasick automaton holds all windows, with words as its
symbols, and reads each document once.  A match is a range of words, which is mapped back to
the characters of the document as it was.

The automaton is built in every task from a broadcast of the items.  A benchmark beyond
``PART_BYTES`` of text is cut by item into parts of about that size, each with its automaton;
the documents are then read once for each part, and every part adds to what the earlier ones
found.

Defined results: null and empty texts have no words, and an item without words is found nowhere.
Items that repeat an ``item_id`` count as one; a null one counts as found in no list of items, but
its words are hit.  Rows repeated in ``doc_id`` are judged each by its own text.  An empty
benchmark hits nothing, and an empty table of documents gives an empty result.  Other columns of
both tables are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read

WINDOW = 10
PART_BYTES = 2 << 20
#: Each byte as it counts in a word, or as a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20
                   for b in range(256))
FOUND = "doc_id long, text string, n_words long, items array<string>, passages array<struct<first long, last long, start long, end long>>"


class Windows:
    """The automaton over all windows of ``items`` (identifier and text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], n: int):
        self.number: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str | None]] = {}
        for name, text in items:
            words = tuple(self.number.setdefault(w, len(self.number) + 1) for w in words_of(text))
            for at in range(max(1, len(words) - n + 1) if words else 0):
                windows.setdefault(words[at : at + n], set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, names in windows.items():
            self.automaton.add_word(window, (len(window), names))
        self.automaton.make_automaton()
        self.empty = not windows

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """First and last word of each window found, and the items that have it."""
        if words and not self.empty:
            for last, (size, names) in self.automaton.iter(tuple(map(self.number.get, words, repeat(0)))):
                yield last - size + 1, last, names


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``ranges`` of whole numbers, both ends included, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def character_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where each range of words begins and ends in ``text``, in characters."""
    data = text.encode()
    inside = np.frombuffer(data.translate(WORD_BYTES), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)])
    return [(int(characters[edges[2 * first]]), int(characters[edges[2 * last + 1]])) for first, last in ranges]


def _scan(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """Adds what the items of ``benchmark`` hit to the columns ``items`` and ``passages``."""
    items = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in benchmark.collect()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items.value, n)
        for batch in batches:
            rows: tuple[list, list, list] = [], [], []
            for text, names, passages in zip(batch["text"], batch["items"], batch["passages"], strict=True):
                words = words_of(text.as_py())
                found = list(windows.matches(words))
                names, passages = names.as_py() or [], passages.as_py() or []
                if found:
                    names = {*names}.union(*(more for _, _, more in found)) - {None}
                    ranges = merged([(first, last) for first, last, _ in found] + [(p["first"], p["last"]) for p in passages])
                    passages = [dict(zip(("first", "last", "start", "end"), (*r, *span), strict=True))
                                for r, span in zip(ranges, character_spans(text.as_py(), ranges), strict=True)]
                for column, value in zip(rows, (len(words), sorted(names), passages), strict=True):
                    column.append(value)
            kinds = pa.int64(), pa.list_(pa.string()), batch.schema.field("passages").type
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], *map(pa.array, rows, kinds)], ["doc_id", "text", "n_words", "items", "passages"])

    return docs.mapInArrow(read, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, n_words, n_hit (words inside a window), items and passages of every row of ``docs``.

    ``items`` are the identifiers, as text, of the items that have a window in the document.
    ``passages`` are its ranges of hit words: first and last word, start and end character.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    found = docs.selectExpr("doc_id", "text", "0L AS n_words", "CAST(NULL AS array<string>) AS items",
                            "CAST(NULL AS array<struct<first long, last long, start long, end long>>) AS passages")
    path = new_work_path(docs.sparkSession, "benchmark_overlap") if parts > 1 else ""
    for part in range(parts):
        found = _scan(found, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), n)
        if part < parts - 1:
            found = write_and_read(found, f"{path}/part={part}")
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["last"] - p["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "passages")


def run_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and of which items."""
    found = find_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
