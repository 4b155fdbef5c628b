"""Phrases of two to four words that belong together, for each language.

A phrase scores by how often it occurs against its two parts: 2,000,000 * a / (l + r), rounded down,
at the cut where that is lowest.  Phrases that mostly occur within a longer one are left out.

1. Words are counted first, then pairs of frequent words, then phrases of three and four words whose
   pairs are all frequent; no other phrase can be frequent.  A filter of ``FILTER_BITS`` bits tells
   frequent words and pairs.  It never misses one; those that it lets through wrongly fail the exact
   counts later.  Its size does not depend on the data.
2. Each task sorts the phrases of its texts and builds weighted acyclic automata of their counts
   (``count_transducer``), one for each range of first words.  The automata of a range meet in one
   task, which joins them and adds up their weights.
3. The parts of every frequent phrase are sent to the range that has their count, and looked up there.

Defined results: letters A to Z count as small.  Words end at spaces and tabs; phrases do not go beyond
. , ; : ! ? or line breaks.  Null texts are empty and a null language is ``und``.  Repeated rows count
each.  An empty table gives an empty result.  Other columns are ignored.  Words are told apart by
64-bit hashes of language and text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptide.llm.count_transducer import DEPTH, Transducer, add_up
from comptide.llm.text_blocks import ASCII_LOWER, LOWER_VALUES, TextBlock, blocks, mix
from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read

FILTER_BITS = 27
RANGES = 512
#: Phrases that a task holds before it builds automata of them.
HELD = 400_000
BREAKS = b".,;:!?\n\v\f\r"
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[9, 32]] = True
PARTS = ["states", "fans", "symbols", "counts", "targets"]
AUTOMATA = "range int, states array<long>, fans array<long>, symbols array<long>, counts array<long>, targets array<long>"
PHRASE = [f"w{i}" for i in range(1, DEPTH + 1)]
PART = [f"p{i}" for i in range(1, DEPTH + 1)]


class Words:
    """The words of a block's texts, as hashes of language and word, and which are followed by another in the same piece."""

    def __init__(self, block: TextBlock, langs: pa.Array):
        codes = langs.dictionary_encode()
        names = TextBlock(*_end_to_end(codes.dictionary), np.zeros(256, bool))
        own = np.zeros(len(names), np.uint64)
        full = np.diff(names.bounds) > 0
        # Mixed once more than words are: "en" as a word of the language "es" is not "es" as a word of "en".
        own[full] = mix(names.hashes(names.bounds[:-1][full], names.bounds[1:][full]))
        self.text = np.repeat(np.arange(len(block)), np.diff(block.first_word))
        self.hashes = mix(block.hashes(block.word_starts, block.word_ends, LOWER_VALUES)
                          + own[codes.indices.to_numpy(zero_copy_only=False)][self.text])
        self.hashes[self.hashes == 0] = 1
        piece = np.cumsum(IS_BREAK[block.data])[block.word_starts] if len(block.data) else np.zeros(0, np.int64)
        self.goes_on = np.zeros(len(piece), bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])


def _end_to_end(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = [t.encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def _word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[TextBlock, Words, pa.Array]]:
    for batch in batches:
        for part, block in blocks(batch["text"], is_space=IS_GAP):
            langs = batch["lang"][part]
            yield block, Words(block, langs), langs


def count_words(docs: DataFrame) -> DataFrame:
    """word hash ``w1``, lang, word and how often it occurs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, langs in _word_blocks(batches):
            hashes, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            # Each word with what follows up to the next one; only gaps do, and they are trimmed.
            data = ASCII_LOWER[block.data].tobytes()
            cuts = np.append(block.word_starts, len(data)).astype(np.int64)
            spans = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
            texts = pc.utf8_rtrim(spans.take(pa.array(first)).cast(pa.large_string()), (BREAKS + b"\t ").decode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), langs.take(pa.array(words.text[first])), texts.cast(pa.string()), pa.array(counts)],
                ["w1", "lang", "word", "n"])

    found = docs.mapInArrow(read, "w1 long, lang string, word string, n long")
    return found.groupBy("w1", "lang", "word").agg(F.sum("n").alias("n"))


def path_hashes(rows: np.ndarray) -> np.ndarray:
    return reduce(lambda joined, column: mix(joined + column), rows.T, np.zeros(len(rows), np.uint64))


def _passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(hashes: DataFrame) -> Broadcast:
    """One bit for each value of the first ``FILTER_BITS`` bits of ``hash``: whether any row has it."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    slots = hashes.groupBy(F.shiftright(bit, 6).alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 AS int))")).alias("bits"))
    table = slots.toArrow()  # at most 2 ** (FILTER_BITS - 6) rows, whatever the data
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(known)


def _automata(rows: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The automata of distinct ``rows``, one for each range of first words."""
    ranges = (path_hashes(rows[:, :2]) % np.uint64(RANGES)).astype(np.int64)
    order = np.lexsort((*rows.T[::-1], ranges))
    rows, counts, ranges = rows[order], counts[order], ranges[order]
    cuts = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
    found = [Transducer.build(rows[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    if found:
        columns = [[list(map(len, t.fans)) for t in found],
                   *([np.concatenate(getattr(t, part)).astype(np.uint64).view(np.int64) for t in found] for part in PARTS[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(ranges[cuts[:-1]], pa.int32()), *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
                                         ["range", *PARTS])


def _transducer(row: dict[str, np.ndarray]) -> Transducer:
    states = np.cumsum(row["states"])[:-1]
    fans = np.split(row["fans"], states)
    arcs = np.cumsum([f.sum() for f in fans])[:-1]
    return Transducer(fans, np.split(row["symbols"].view(np.uint64), arcs), np.split(row["counts"], arcs), np.split(row["targets"], arcs))


class Sums:
    """Counts of phrases that come in portions, added up whenever as many have come as there were."""

    def __init__(self) -> None:
        self.portions: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.settled = 0

    def add(self, rows: np.ndarray, counts: np.ndarray) -> None:
        self.portions.append((rows, counts))
        self.size += len(rows)
        if self.size > 2 * self.settled + HELD // 4:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        rows, counts = (np.concatenate(c) for c in zip((np.zeros((0, DEPTH), np.uint64), np.zeros(0, np.int64)), *self.portions, strict=True))
        self.portions = [add_up(rows, counts)]
        self.size = self.settled = len(self.portions[0][0])
        return self.portions[0]


def _build(portions: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Automata of all counts of a task, built whenever it holds many."""
    sums = Sums()
    for rows, counts in portions:
        sums.add(rows, counts)
        if sums.settled > HELD:
            yield from _automata(*sums.settle())
            sums = Sums()
    yield from _automata(*sums.settle())


def _join(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One automaton for each range of automata that come sorted by range, without counts below ``least``."""
    now, sums = None, Sums()

    def done() -> Iterator[pa.RecordBatch]:
        rows, counts = sums.settle()
        yield from _automata(rows[counts >= least], counts[counts >= least])

    for number, machine in _received(batches):
        if now is not None and number != now:
            yield from done()
            sums = Sums()
        now = number
        sums.add(*machine.rows())
    yield from done()


def _received(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Transducer]]:
    for batch in batches:
        for i, number in enumerate(batch["range"].to_pylist()):
            yield number, _transducer({c: batch[c][i].values.to_numpy() for c in PARTS})


def count_phrases(docs: DataFrame, lengths: tuple[int, ...], known: Broadcast, least: int) -> DataFrame:
    """Automata of all phrases of these lengths that occur ``least`` times, by range.

    ``known`` tells frequent words when pairs are counted, and frequent pairs for longer phrases.
    """
    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, words, _ in _word_blocks(batches):
            w, links = words.hashes, words.goes_on
            if min(lengths) > 2:
                links[:-1] &= _passes(known.value, path_hashes(np.column_stack([w[:-1], w[1:]])))
            else:
                frequent = _passes(known.value, path_hashes(np.column_stack([w, np.zeros_like(w)])))
                links[:-1] &= frequent[:-1] & frequent[1:]
            for n in lengths:
                starts = np.flatnonzero(reduce(np.logical_and, (links[k : len(w) - n + 1 + k] for k in range(n - 1))) if len(w) >= n else [])
                rows = np.zeros((len(starts), DEPTH), np.uint64)
                for k in range(n):
                    rows[:, k] = w[starts + k]
                _, first, counts = np.unique(path_hashes(rows), return_index=True, return_counts=True)
                yield rows[first], counts

    found = docs.mapInArrow(lambda batches: _build(portions(batches)), AUTOMATA)
    return found.repartition("range").sortWithinPartitions("range").mapInArrow(partial(_join, least), AUTOMATA)


def _word_automata(words: DataFrame) -> DataFrame:
    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            rows = np.zeros((len(batch), DEPTH), np.uint64)
            rows[:, 0] = batch["w1"].to_numpy().view(np.uint64)
            yield rows, batch["n"].to_numpy()

    return words.select("w1", "n").mapInArrow(lambda batches: _build(portions(batches)), AUTOMATA)


def _phrase_hashes(automata: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, machine in _received(batches):
            rows, _ = machine.rows()
            yield pa.RecordBatch.from_arrays([pa.array(path_hashes(rows[:, :2]).view(np.int64))], ["hash"])

    return automata.mapInArrow(read, "hash long")


def _phrase_parts(automata: DataFrame) -> DataFrame:
    """Every phrase with each of its parts: its words, its count ``a``, the ``cut``, whether the part is the ``head``, and the part's range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, machine in _received(batches):
            rows, counts = machine.rows()
            length = (rows != 0).sum(axis=1)
            for cut in range(1, DEPTH):
                phrases, a = rows[length > cut], counts[length > cut]
                heads, tails = phrases.copy(), np.zeros_like(phrases)
                heads[:, cut:] = 0
                tails[:, : DEPTH - cut] = phrases[:, cut:]
                for part, head in ((heads, True), (tails, False)):
                    where = (path_hashes(part[:, :2]) % np.uint64(RANGES)).astype(np.int32)
                    columns = [where, *part.view(np.int64).T, *phrases.view(np.int64).T, a, np.full(len(a), cut, np.int32), np.full(len(a), head)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                                     ["range", *PART, *PHRASE, "a", "cut", "head"])

    longs = ", ".join(f"{c} long" for c in (*PART, *PHRASE, "a"))
    return automata.mapInArrow(read, f"range int, {longs}, cut int, head boolean")


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count ``f`` of each part.  Of each range the automata come first, then the parts."""
    now, machines = None, []
    for batch in batches:
        ranges = batch["range"].to_numpy()
        asks = pc.is_valid(batch["a"]).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.concatenate([[True], (ranges[1:] != ranges[:-1]) | (asks[1:] != asks[:-1]), [True]]))
        for at, to in zip(cuts, cuts[1:], strict=False):
            rows = batch.slice(at, to - at)
            if ranges[at] != now:
                now, machines = ranges[at], []
            if not asks[at]:
                machines += [machine for _, machine in _received([rows])]
                continue
            part = np.column_stack([rows[c].to_numpy() for c in PART]).view(np.uint64)
            found = sum((m.counts_of(part) for m in machines), np.zeros(len(part), np.int64))
            kept = [*PART, *PHRASE, "a", "cut", "head"]
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in kept), pa.array(found)], [*kept, "f"])


def _times(column: str, factor: int) -> Column:
    """An exact product, which may need more than 64 bits."""
    return F.col(column).cast("decimal(20,0)") * F.lit(factor)


def find_phrases(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``most`` best phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the telling cut, ``n`` all words of the
    language.  Phrases occur ``least`` times.  Ties in score go to the more frequent phrase, then
    to the one that comes first in byte order.
    """
    work = new_work_path(docs.sparkSession, "phrases")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = write_and_read(count_words(docs), f"{work}/words")
    frequent = words.where(F.col("n") >= least)
    word_automata = write_and_read(_word_automata(frequent), f"{work}/words_by_range")
    pairs = write_and_read(count_phrases(docs, (2,), _filter(_phrase_hashes(word_automata)), least), f"{work}/pairs")
    longer = write_and_read(count_phrases(docs, (3, 4), _filter(_phrase_hashes(pairs)), least), f"{work}/longer")

    asked = _phrase_parts(pairs.union(longer))
    both = word_automata.union(pairs).union(longer).unionByName(asked, allowMissingColumns=True)
    longs = ", ".join(f"{c} long" for c in (*PART, *PHRASE, "a"))
    parts = both.repartition("range").sortWithinPartitions("range", F.col("a").isNotNull()).mapInArrow(
        _look_up, f"{longs}, cut int, head boolean, f long")
    parts = write_and_read(parts, f"{work}/parts")

    cuts = [F.struct(F.expr(f"CAST(a AS decimal(20,0)) * 2000000 div (l{k} + r{k})").alias("score"), F.lit(k).alias("cut"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, DEPTH)]
    sides = [F.sum(F.when((F.col("cut") == k) & (F.col("head") == head), F.col("f"))).alias(f"{side}{k}")
             for k in range(1, DEPTH) for side, head in (("l", True), ("r", False))]
    scored = parts.groupBy(*PHRASE, "a").agg(*sides).withColumn(
        "best", F.array_min(F.filter(F.array(*cuts), lambda c: c["score"].isNotNull())))
    # Every phrase within a longer one is within one of a single word more, and more frequent than it.
    length = reduce(lambda total, c: total + (F.col(c) != 0).cast("int"), PHRASE, F.lit(0))
    whole = F.when(F.col("head"), length - F.col("cut")).otherwise(F.col("cut")) == 1
    within = parts.where(whole & (length > 2) & (_times("a", 100) >= _times("f", 80))).select(
        *(F.col(p).alias(w) for p, w in zip(PART, PHRASE, strict=True))).distinct()
    named = words.select("w1", "lang", "word")
    best = scored.join(within, PHRASE, "left_anti").join(named, "w1").select(*PHRASE, "lang", "word", "a", "best.*")
    order = [F.col("score").desc(), F.col("a").desc()]
    best = write_and_read(best.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
                          .where(F.col("rank") <= most).drop("rank"), f"{work}/best")
    for c in PHRASE[1:]:
        best = best.join(named.select(F.col("w1").alias(c), F.col("word").alias(f"{c}_word")), c, "left")
    phrase = F.concat_ws(" ", "word", *(f"{c}_word" for c in PHRASE[1:]))
    ranked = best.withColumn("phrase", phrase).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def run_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
