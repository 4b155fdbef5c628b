"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

Candidates come from PartEnum signatures.  Sets are grouped in bands of like size.  For
a band, the domain of n-grams is split by hash into groups of ``PARTS`` partitions.  There are so many
groups that two similar sets differ in at most one partition of some of them, whatever the places of
their differences.  A signature is the content of all partitions of a group but one; each choice gives
one, so similar sets share a signature in each such group.  Sets near a band's edge get the signatures
of the next band too.

There are more groups than needed for one common signature, so the number that similar sets share
is known.  If it is k, each set can do without its k - 1 most frequent signatures: those of passages
that many unrelated documents quote.

Equal sets are joined to one class first, so thousands of copies cost one set.  Within a
bucket of classes that share a signature, not all pairs are formed:

1. Each class is paired with the bucket's centre, the class whose signatures are the most frequent.
   Every difference from the others makes some signatures rare, so of a text and its altered copies
   that is the one most of them are similar to.  The pairs are checked against the sets themselves,
   and those that link give first components.
2. What is left are pairs across components.  The classes outside a bucket's largest
   component are joined with the bucket, and the pairs are checked in the same way.  Those
   that link join whole components.

Both steps leave out pairs by a condition on parity sketches that no similar pair fails: the sketches
of two sets never differ in more bits than the sets in n-grams.

So every link between different components is found, whatever the size of a bucket.

Defined results: letters A to Z count as small.  A text with fewer words than an n-gram
has one n-gram of all of them; a text without words, or a null one, has none and is linked
with nothing.  A component is named by its smallest ``doc_id``; rows repeated in ``doc_id``
are judged by their own texts.  Null ids are linked like others, but a component is named null
only if it has no other id.  An empty table gives an empty result.
``find_groups`` keeps ``doc_id`` alone; ``keep_one`` keeps all columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from math import exp
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptide.llm.components import connected_components
from comptide.llm.text_blocks import LOWER_VALUES, TextBlock, blocks, mix
from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read

BAND = 1.4
PARTS = 3
#: Groups beyond those that make similar sets share one signature, as a part of these.
SPARE = 0.1
SKETCH_WORDS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
SETS = f"doc_id long, text_key long, set_size long, set_id long, {', '.join(f'{s} long' for s in SKETCH)}"


def ngram_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts, in order of text, and where each text's begin."""
    words = block.hashes(block.word_starts, block.word_ends, LOWER_VALUES)
    grams, first = block.windows(words, n)
    text = np.searchsorted(block.first_word, first, "right") - 1
    count = np.diff(block.first_word)
    short = np.flatnonzero((count > 0) & (count < n))
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        more = count[short] > k
        whole[more] = mix(whole[more] + words[block.first_word[short[more]] + k])
    grams, text = np.concatenate([grams, mix(whole + count[short].astype(np.uint64))]), np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(block) + 1))


@lru_cache(maxsize=4)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each band the smallest size in it, its groups, and how many of them similar sets have with at most one difference."""
    low = [1]
    while low[-1] < 2**40:
        low.append(max(low[-1] + 1, int(low[-1] * BAND) + 1))
    groups, agree = [], []
    for start, end in zip(low, low[1:], strict=False):
        differ = 2 * (end - 1) * (100 - percent) // (100 + percent)
        needed = differ // 2 + 1
        spare = int(needed * SPARE)
        # Small sets leave partitions empty; of a group with two such, the empty choice says nothing.
        empty = exp(-start * percent / 100 / (PARTS * (needed + spare)))
        spare += int(1.3 * (needed + spare) * empty**2 * (3 - 2 * empty))
        groups.append(needed + spare)
        agree.append(1 + spare)
    return np.array(low), np.array(groups), np.array(agree)


def signatures(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each set in order of set, where each set's begin, and how many it shares with any similar set.

    The choices of a group whose partitions are all empty are left out, unless a set has so many of them
    that it could lose all it shares.
    """
    low, groups, least = _bands(percent)
    size = np.diff(bounds)
    band = np.searchsorted(low, size, "right") - 1
    found, owners = [], []
    agree = np.full(len(size), np.iinfo(np.int64).max)
    for shift in (0, 1):
        member = np.flatnonzero((size > 0) & ((shift == 0) | (size * 100 // percent >= low[np.minimum(band + 1, len(low) - 1)])))
        own = band[member] + shift
        counts = groups[own]
        starts = np.cumsum(counts) - counts
        sums = np.zeros((int(counts.sum()), PARTS), np.uint64)
        sizes = size[member]
        at = np.repeat(bounds[member] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        spread = mix(grams[at] + np.uint64(1))
        part = (spread % np.repeat(PARTS * counts, sizes).astype(np.uint64)).astype(np.int64)
        np.add.at(sums.ravel(), np.repeat(PARTS * starts, sizes) + part, mix(spread + np.uint64(7)) | np.uint64(1))
        # All partitions but one; a sum of 0 is an empty partition.
        choices = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
        filled = (sums != 0).sum(axis=1)[:, None] - (sums != 0) > 0
        owner = np.repeat(np.arange(len(member)), counts)
        shared = least[own] - np.bincount(owner, ~filled.all(axis=1), len(member)).astype(np.int64)
        keep = filled | (shared < 1)[owner][:, None]
        agree[member] = np.minimum(agree[member], np.maximum(1, shared))
        place = np.repeat(own, counts).astype(np.uint64) << np.uint64(40) | (np.arange(len(sums)) - np.repeat(starts, counts)).astype(np.uint64)
        key = mix(choices + mix(place[:, None] * np.uint64(PARTS) + np.arange(PARTS, dtype=np.uint64)))
        found.append(key[keep])
        owners.append(np.repeat(member[owner], keep.sum(axis=1)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(size) + 1)), agree


def _sketches(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its members falls to each of the sketch's bits."""
    bits = 64 * SKETCH_WORDS
    n = len(bounds) - 1
    slot = np.repeat(np.arange(n), np.diff(bounds)) * bits + (mix(grams + np.uint64(3)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(slot, minlength=n * bits) & 1).astype(np.uint8).reshape(n, bits)
    return np.packbits(odd, axis=1).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """Size, identity and sketch of every document's set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block in blocks(batch["text"]):
                grams, bounds = ngram_sets(block, n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], batch["text_key"][part], pa.array(np.diff(bounds)), _set_ids(grams, bounds),
                     *map(pa.array, np.ascontiguousarray(_sketches(grams, bounds).T))],
                    names=["doc_id", "text_key", "set_size", "set_id", *SKETCH])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(read, SETS)


def signature_rows(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(signature, set_id, agree) of all sets that others can be similar to; a task gives those of equal sets once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, block in blocks(batch["text"]):
                grams, bounds = ngram_sets(block, n)
                ids = _set_ids(grams, bounds).to_numpy()
                count = np.diff(bounds)
                new = np.array([i not in seen and not seen.add(i) for i in ids.tolist()], bool)
                new &= 100 * count >= percent * (count + 1)  # in smaller sets one n-gram more is too much
                size = np.where(new, count, 0)
                grams = grams[np.repeat(new, count)]
                found, owner, agree = signatures(grams, np.concatenate([[0], np.cumsum(size)]), percent)
                rows = (found.view(np.int64), np.repeat(ids, np.diff(owner)), np.repeat(agree, np.diff(owner)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], names=["signature", "set_id", "agree"])

    return docs.select("text").mapInArrow(read, "signature long, set_id long, agree long")


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One number for each set, whatever the order of its members."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(5)), out=sums[1:])
    return pa.array(mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64))


def _members(texts: DataFrame, n: int) -> DataFrame:
    """set_id and the n-gram hashes themselves."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                sets = ngram_sets(block, n)
                yield pa.RecordBatch.from_arrays([_set_ids(*sets), _lists(*sets)], names=["set_id", "grams"])

    return texts.select("text").mapInArrow(read, "set_id long, grams array<long>")


def _sketches_allow(percent: int, a: str, b: str) -> Column:
    """False only for sets that are too different: similarity bounds the n-grams two sets differ in."""
    differ = reduce(add, (F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH))
    one, other = F.col(f"{a}.set_size"), F.col(f"{b}.set_size")
    return ((100 * one >= percent * other) & (100 * other >= percent * one)
            & (differ * (100 + percent) <= (one + other) * (100 - percent)))


def _linked(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, and any other columns) whose sets are as similar as asked for."""
    both = (pairs.join(members.toDF("a", "grams_a"), "a").join(members.toDF("b", "grams_b"), "b")
            .withColumn("common", F.size(F.array_intersect("grams_a", "grams_b"))))
    union = F.size("grams_a") + F.size("grams_b") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select(*pairs.columns)


def centre_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each class (a) with the centre (b) of each of its buckets, if their sketches allow a link."""
    bucket = Window.partitionBy("signature").orderBy(F.col("frequency").desc(), "set_id")
    own = F.struct("set_id", "set_size", *SKETCH)
    pairs = shared.select(own.alias("x"), F.first(own).over(bucket).alias("y"))
    return pairs.where((F.col("x.set_id") != F.col("y.set_id")) & _sketches_allow(percent, "x", "y")).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``find_groups`` with the hash of each row's text, and whether the row is its component's first."""
    path = new_work_path(docs.sparkSession, "near_duplicates")
    sets = write_and_read(document_sets(docs, n), f"{path}/sets")
    classes = sets.where("set_size > 0").groupBy("set_id").agg(
        *(F.any_value(c).alias(c) for c in ("set_size", *SKETCH)), F.min("doc_id").alias("doc_id"))
    classes = write_and_read(classes, f"{path}/classes")
    bucket = Window.partitionBy("signature")
    several = signature_rows(docs, n, percent).withColumns(
        {"low": F.min("set_id").over(bucket), "high": F.max("set_id").over(bucket)}).where("low != high")
    several = write_and_read(several.select("signature", "set_id", "agree").distinct(), f"{path}/several")
    # Of each set, the most frequent signatures go that it can do without.
    sizes = several.groupBy("signature").agg(F.count("*").alias("bucket"))
    own = Window.partitionBy("set_id")
    several = several.join(sizes, "signature").withColumns({
        "nth": F.row_number().over(own.orderBy(F.col("bucket").desc(), "signature")),
        "frequency": F.sum("bucket").over(own)}).where("nth >= agree").select("signature", "set_id", "frequency")
    sketched = several.join(classes.drop("doc_id"), "set_id")
    # Only classes with a possible partner in the bucket go on.
    partner = (F.col("x.signature") == F.col("y.signature")) & (F.col("x.set_id") != F.col("y.set_id"))
    shared = write_and_read(sketched.alias("x").join(
        sketched.alias("y"), partner & _sketches_allow(percent, "x", "y"), "left_semi"), f"{path}/shared")

    # One text of each such class is read again for its set.
    chosen = shared.select("set_id").distinct()
    owners = classes.join(chosen, "set_id", "left_semi").select("doc_id")
    texts = docs.alias("d").join(owners.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")), "left_semi")
    members = _members(texts, n).join(chosen, "set_id", "left_semi").dropDuplicates(["set_id"])
    members = write_and_read(members, f"{path}/members")

    links = write_and_read(_linked(centre_pairs(shared, percent), members, percent), f"{path}/links=1")

    first = connected_components(links)
    sizes = first.groupBy("component").agg(F.count("*").alias("weight"))
    placed = shared.join(first.join(sizes, "component").withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "signature", "set_id", "set_size", *SKETCH, F.coalesce("component", "set_id").alias("component"),
        F.coalesce("weight", F.lit(1)).alias("weight"))
    placed = write_and_read(placed, f"{path}/placed")
    mixed = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max_by("component", F.struct("weight", "component")).alias("largest")).where("low != high")
    outside = placed.join(mixed.select("signature", "largest"), "signature").where("component != largest")
    across = outside.alias("x").join(placed.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                     & (F.col("x.component") != F.col("y.component"))
                                     & ((F.col("y.component") == F.col("x.largest")) | (F.col("x.set_id") < F.col("y.set_id")))
                                     & _sketches_allow(percent, "x", "y"))
    ends = [F.struct(f"{side}.set_id", f"{side}.component") for side in "xy"]
    more = across.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high")).distinct().select(
        F.col("low.set_id").alias("a"), F.col("high.set_id").alias("b"), F.col("low.component").alias("from"), F.col("high.component").alias("to"))
    links = write_and_read(_linked(more, members, percent), f"{path}/links=2")

    joined = connected_components(links.select(F.col("from").alias("a"), F.col("to").alias("b")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows = sets.select("doc_id", "text_key", F.col("set_size").alias("n_shingles"), "set_id", place.alias("place"))
    smallest = (rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("place").alias("place"))
                .join(first.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("node", F.coalesce("component", "set_id")).drop("component")
                .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = smallest.groupBy("component").agg(F.min("place").alias("first"))
    named = smallest.join(named, "component").select("set_id", "first")
    full = rows.where("n_shingles > 0").join(named, "set_id").select(
        "doc_id", "text_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
        (F.col("place") == F.col("first")).alias("stays"))
    return full.union(rows.where("n_shingles = 0").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True)))


def find_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Documents link when their sets of ``n``-word grams have a Jaccard similarity of at least
    ``percent`` hundredths; a component is what links reach.
    """
    return _grouped(docs, n, percent).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest ``doc_id`` stays.

    Rows that repeat both ``doc_id`` and text count as one.
    """
    gone = _grouped(docs, n, percent).where("NOT stays").select(F.struct("doc_id", "text_key").alias("key")).distinct()
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"),
                       F.struct(*docs.columns).alias("row"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(gone, "key", "left_anti").withColumn("nth", nth).where("nth = 1").select("row.*")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word sequences."""
    return find_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=3, percent=90)
