"""Removes every passage of ``LENGTH`` bytes that occurs anywhere else in the corpus.

A shard sorts its suffixes (``suffix_order``), and strings that occur twice lie side by side.
Equal strings must meet in one shard, so the corpus is dealt out by content:

1. In each string of ``LENGTH`` bytes one anchor is chosen: the place whose next ``GRAM`` bytes
   have the smallest hash.  Equal strings have equal anchors.  Successive strings mostly share
   theirs and form a piece.  So a document is a row of pieces, one for about 150 bytes.
2. A piece whose anchor occurs once in the corpus holds nothing repeated.  Where all pieces of an
   anchor are equal, all of it is repeated.  Neither needs its text.
3. The other pieces, each different text once, are cut out of the documents.  Strings can only be
   equal if the anchor is at the same place in both, so each piece is cut again by that place, into
   ``RANGE`` places each.  All strings of such a part share their middle, by which the parts are dealt
   out.  So a common phrase does not bring all of its surroundings into one shard.  The suffix order
   of a shard shows which strings occur twice.

Then each document gets the stretches to remove.  Its text is shuffled once for both purposes.

Defined results: a null text counts as empty.  Texts below ``LENGTH`` bytes keep everything.  All
strings are judged on the input: of two copies neither stays.  Rows repeated in ``doc_id`` and text
are copies of one another.  Null ids are handled like others.  An empty table gives an empty result.
``remove_repeats`` keeps ``doc_id`` alone; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptide.llm.suffix_order import suffix_order
from comptide.llm.text_blocks import BYTE_VALUES, ODD_BASE, TextBlock, blocks, mix, powers
from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read

LENGTH = 400
GRAM = 32
RANGE = 93
SHARD_BYTES = 1 << 20
KEY = ["doc_id", "text_key"]
LOW = np.uint64(2**32 - 1)


@lru_cache(maxsize=1)
def _scales(size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(ODD_BASE, size), powers(pow(ODD_BASE, -1, 2**64), size)


class Substrings:
    """Hashes of any substrings of some bytes, overlapping ones too."""

    def __init__(self, data: np.ndarray):
        up, self.down = _scales(1 << max(21, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width + width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def cut_pieces(block: TextBlock, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """The pieces of a block's texts: text, anchor, content, start, size, copies, reach and where the anchor is (at).

    A piece that repeats at once, as in a run of one character, is one piece with that
    many ``copies`` and the ``reach`` in bytes of them all.
    """
    names = ("text", "anchor", "content", "start", "size", "copies", "reach", "at")
    if len(block.data) < length:
        return {name: np.zeros(0, np.int64) for name in names}
    substring = Substrings(block.data)
    at = np.arange(len(block.data) - gram + 1)
    grams = substring(at, at + gram)
    chosen = (_smallest(grams & ~LOW | at.astype(np.uint64), length - gram + 1) & LOW).astype(np.int64)
    text = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= block.bounds[1:][text])
    chosen, text = chosen[inside], text[inside]
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    start = inside[first]
    end = inside[np.append(first[1:], len(inside))[: len(first)] - 1] + length
    text, anchor, content, at = text[first], grams[chosen[first]], substring(start, end), chosen[first] - start
    lead = np.flatnonzero((np.diff(content, prepend=~content[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
    last = np.append(lead[1:], len(start)) - 1
    found = (text[lead], anchor[lead].view(np.int64), content[lead].view(np.int64), start[lead] - block.bounds[text[lead]],
             (end - start)[lead], last - lead + 1, end[last] - start[lead], at[lead])
    return dict(zip(names, found, strict=True))


def pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents."""
    columns = ("anchor", "content", "start", "size", "copies", "reach", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in blocks(batch["text"]):
                found = cut_pieces(block)
                keys = [batch[name][part].take(pa.array(found["text"])) for name in KEY]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(found[c].astype(np.int64)) for c in columns)],
                                                 names=[*KEY, *columns])

    return docs.mapInArrow(cut, ", ".join(f"{c} long" for c in (*KEY, *columns)))


def repeated_stretches(texts: list[bytes], copies: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of all stretches of strings of ``length`` bytes that occur twice among ``texts``.

    A text with several ``copies`` is repeated as a whole.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.cumsum(size + 1) - size - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    signs = data.astype(np.uint16) + np.uint16(1)
    signs[start + size] = 0
    substring = Substrings(data)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), size + 1)
    whole = np.arange(len(data)) + length <= (start + size)[text]
    order = suffix_order(signs, substring, length)
    order = order[whole[order]]
    strings = substring(order, order + length)
    same = strings[1:] == strings[:-1]
    twice = whole & (copies > 1)[text]
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(twice.astype(np.int8), prepend=0, append=0))
    first, last = edges[::2], edges[1::2] - 1
    return text[first], first - start[text[first]], last - start[text[first]] + length


def _judge(parts: DataFrame) -> DataFrame:
    """anchor, content and repeated stretches (begins, ends) of pieces whose parts are given, sorted by shared middle."""

    def shard(rows: pa.Table) -> pa.RecordBatch:
        _, place, count = np.unique(rows["middle"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows.filter(pa.array((count[place] > 1) | (rows["copies"].to_numpy() > 1)))
        text, begin, end = repeated_stretches(rows["part"].to_pylist(), rows["copies"].to_numpy()) if len(rows) else [np.zeros(0, np.int64)] * 3
        first = rows["first"].to_numpy()[text]
        found = [rows[c].combine_chunks().take(pa.array(text)) for c in ("anchor", "content")]
        return pa.RecordBatch.from_arrays([*found, pa.array(begin + first), pa.array(end + first)], ["anchor", "content", "begins", "ends"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        enough = SHARD_BYTES
        for batch in (b.slice(at, 500) for b in batches for at in range(0, len(b), 500)):
            held.append(batch)
            if (size := sum(b.nbytes for b in held)) > enough:
                rows = pa.Table.from_batches(held)
                middles = rows["middle"].to_numpy()
                cut_at = int(np.searchsorted(middles, middles[-1]))  # the last middle may have more parts
                if cut_at:
                    yield shard(rows[:cut_at])
                    held = rows[cut_at:].combine_chunks().to_batches()
                enough = SHARD_BYTES if cut_at else 2 * size
        if sum(map(len, held)):
            yield shard(pa.Table.from_batches(held))

    return parts.mapInArrow(judge, "anchor long, content long, begins long, ends long")


def _cut_out(texts: DataFrame) -> DataFrame:
    """The text of each wanted piece."""
    piece = F.substring(F.col("text").cast("binary"), F.col("w.start").cast("int") + 1, F.col("w.size").cast("int"))
    return texts.select("text", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.content", "w.copies", "w.at", piece.alias("piece"))


def cut_by_place(cut: DataFrame) -> DataFrame:
    """Parts of pieces whose strings have the anchor at ``RANGE`` successive places, and the ``middle`` that these strings share.

    ``first`` is where a part begins in its piece.
    """
    last = F.octet_length("piece") - LENGTH  # where the last string begins
    ranges = F.sequence(F.floor((F.col("at") - last) / RANGE), F.floor(F.col("at") / RANGE))
    nearest = F.col("at") - F.col("range") * RANGE  # where the string begins that has the anchor nearest to its start
    cut = cut.withColumn("range", F.explode(ranges)).withColumn("first", F.greatest(F.lit(0), nearest - RANGE + 1))
    bytes_of = lambda start, size: F.substring("piece", (start + 1).cast("int"), size.cast("int"))
    return cut.select(
        "anchor", "content", "copies", "first", bytes_of(F.col("first"), F.least(last, nearest) - F.col("first") + LENGTH).alias("part"),
        F.xxhash64("anchor", "range", bytes_of(nearest, F.lit(LENGTH - RANGE + 1))).alias("middle"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stretches out of the texts."""
    for batch in batches:
        spans, kept = [], []
        for text, found in zip(batch["text"], batch["spans"], strict=True):
            data, at, left, n = (text.as_py() or "").encode(), 0, [], 0
            for begin, end in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
                if begin > at or not n:
                    left.append(data[at:begin])
                    n += 1
                at = max(at, end)
            left.append(data[at:])
            kept.append(b"".join(left))
            spans.append(n)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.int64()), pa.array(kept, pa.binary()),
                                          batch["n_bytes"]], ["doc_id", "n_spans", "kept", "n_bytes"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_spans (stretches removed) and ``kept`` (the bytes that stay) of every row."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    path = new_work_path(docs.sparkSession, "repeated_text")
    found = write_and_read(pieces(docs), f"{path}/pieces")
    anchors = found.groupBy("anchor").agg(
        F.sum("copies").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").drop("n")
    shared = write_and_read(found.join(anchors, "anchor"), f"{path}/shared")

    place = F.struct(*KEY, "start", "size", "at")
    wanted = shared.where("mixed").groupBy("anchor", "content").agg(F.sum("copies").alias("copies"), F.min(place).alias("p"))
    wanted = wanted.groupBy(F.struct("p.doc_id", "p.text_key").alias("key")).agg(
        F.collect_list(F.struct("anchor", "content", "copies", "p.start", "p.size", "p.at")).alias("wanted"))
    texts = docs.select(F.struct(*KEY).alias("key"), "text")
    one = texts.join(wanted, "key")
    parts = cut_by_place(_cut_out(one)).repartition("middle").sortWithinPartitions("middle", "content")
    partly = write_and_read(_judge(parts), f"{path}/partly")

    begin = F.col("start")
    spans = shared.where("NOT mixed").select(*KEY, begin.alias("begin"), (begin + F.col("reach")).alias("end")).union(
        shared.where("mixed").join(partly, ["anchor", "content"]).select(
            *KEY, begin + F.col("begins"),
            F.when(F.col("copies") > 1, begin + F.col("reach")).otherwise(begin + F.col("ends"))))
    spans = spans.groupBy(F.struct(*KEY).alias("key")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = texts.join(spans, "key", "left").select("key.doc_id", "text", "spans", F.octet_length("text").cast("long").alias("n_bytes"))
    return rows.mapInArrow(_without, "doc_id long, n_spans long, kept binary, n_bytes long")


def run_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
