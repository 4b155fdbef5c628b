"""A quality classifier learnt without labels, from heuristics that overlap.

Each heuristic votes good, bad or nothing on a document.  No single one is right all
the time, so expectation-maximisation estimates how often each gives each vote on good
and on bad documents, from the vote patterns of all texts and nothing else.  There
are at most ``3 ** len(HEURISTICS)`` patterns; Spark counts them, and the driver works
on the counts.  The estimates turn a pattern into a probability, and a linear scorer over
hashed features of the text learns these probabilities from a sample of
``TRAINING_DOCUMENTS`` texts.  It then scores every document.  Both steps count equal texts
once, so one with many copies does not stand for all the others.

The features are three-sign sequences of the text's shape (small letters, capitals and
digits each count as one sign), and how much of the text repeats itself, so the scorer
does not depend on a language's words.

Defined results: a null or empty text, or one of white space alone, has quality 0 and
goes.  If no heuristic finds a bad document, all others stay.  Each row is scored by its
own text: repeated rows get equal scores, null ids are carried along, and an empty table
gives an empty result.  ``score`` keeps ``doc_id`` alone; ``keep_good`` keeps all
columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from comptide.llm.line_quality import CAPITALS, DIGITS, SMALL, SYMBOLS, repeated_words
from comptide.llm.text_blocks import TextBlock, blocks, mix, span_sums

TRAINING_DOCUMENTS = 2500
BUCKETS = 4096
KEEP = 0.5
#: The heuristics' limits are strict: at most this share of good documents gets any one's bad vote.
FALSE_ALARMS = 0.001
#: Texts are scored as if this many bytes of average text came with them, so a few signs decide nothing.
AVERAGE_BYTES = 60

#: Measure, the value up to which it tells of good text, and the one from which of bad text.
HEURISTICS = (
    ("symbols a word", 0.05, 0.3),
    ("share of capitals", 0.15, 0.5),
    ("bars a word", 0.0, 0.1),
    ("exclamation marks a word", 0.05, 0.4),
    ("share of words like the one before", 0.03, 0.15),
    ("share of words in repeated runs", 0.05, 0.3),
    ("digits a word", 0.3, 2.0),
)

_SHAPE = np.arange(256)
_SHAPE[SMALL] = _SHAPE[128:] = ord("a")
_SHAPE[CAPITALS] = ord("A")
_SHAPE[DIGITS] = ord("0")
_SHAPE[[9, 10, 11, 12, 13]] = ord(" ")


def _repeats(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Shares of words that equal the one before, and that lie in repeated runs."""
    hashes = block.hashes(block.word_starts, block.word_ends)
    like = np.zeros(len(hashes), bool)
    like[1:] = hashes[1:] == hashes[:-1]
    first = block.first_word[:-1]
    like[first[first < len(like)]] = False
    words = np.maximum(1, np.diff(block.first_word))
    return span_sums(like, block.first_word) / words, repeated_words(block) / words


def votes(block: TextBlock) -> np.ndarray:
    """One number per text: its votes as digits 0 (none), 1 (good) and 2 (bad) to the base 3."""
    data = block.data
    words = np.maximum(1, np.diff(block.first_word))
    letters = np.maximum(1, block.count((CAPITALS | SMALL)[data]))
    measures = (block.count(SYMBOLS[data]) / words, block.count(CAPITALS[data]) / letters,
                block.count(data == ord("|")) / words, block.count(data == ord("!")) / words, *_repeats(block),
                block.count(DIGITS[data]) / words)
    pattern = np.zeros(len(block), np.int64)
    for k, (measure, (_, good, bad)) in enumerate(zip(measures, HEURISTICS, strict=True)):
        pattern += 3**k * np.where(measure >= bad, 2, np.where(measure <= good, 1, 0))
    return pattern


def _digits(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document is good, for each vote pattern, by expectation-maximisation."""
    cast = _digits(patterns)
    good = np.where((cast == 2).any(1), 0.1, 0.95)
    for _ in range(rounds):
        odds = np.log(counts @ good + 1) - np.log(counts @ (1 - good) + 1)
        for k in range(cast.shape[1]):
            given = np.array([[np.sum(counts * own * (cast[:, k] == vote)) + 1 for vote in range(3)]
                              for own in (good, 1 - good)])
            given /= given.sum(1, keepdims=True)
            given[0, 2] = min(given[0, 2], FALSE_ALARMS)
            odds = odds + np.log(given[0] / given[1])[cast[:, k]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def _shape_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashed bucket of every three-byte sequence within a text, and where each text's begin."""
    shape = np.concatenate([_SHAPE[block.data], [0, 0]]).astype(np.uint64)
    keys = shape[:-2] | shape[1:-1] << np.uint64(7) | shape[2:] << np.uint64(14)
    table = _BUCKET_OF.get("table")
    if table is None:
        table = _BUCKET_OF["table"] = (mix(np.arange(1 << 21, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.uint16)
    return table[keys], block.bounds


_BUCKET_OF: dict[str, np.ndarray] = {}


def _features(texts: pa.Array) -> np.ndarray:
    """For each text the share of its sequences in each bucket, then the two shares of repeats."""
    rows = []
    for _, block in blocks(texts):
        buckets, bounds = _shape_buckets(block)
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(block)), size)
        seen = np.bincount(owner * BUCKETS + buckets, minlength=len(block) * BUCKETS).reshape(-1, BUCKETS)
        rows.append(np.column_stack([seen / np.maximum(1, size)[:, None], *_repeats(block)]).astype(np.float32))
    return np.concatenate(rows) if rows else np.zeros((0, BUCKETS + 2), np.float32)


@dataclass(frozen=True)
class Scorer:
    """Logistic scorer: a weight for each feature, a constant, and the average text's sum of weights."""

    weights: np.ndarray
    constant: float
    average: float

    def rate(self, block: TextBlock) -> np.ndarray:
        """Probability of being good for each text; 0 for those without a word."""
        buckets, bounds = _shape_buckets(block)
        line = span_sums(self.weights[buckets], bounds) + AVERAGE_BYTES * self.average
        line = line / (np.diff(bounds) + AVERAGE_BYTES) + self.constant
        line += np.column_stack(_repeats(block)) @ self.weights[BUCKETS:]
        return np.where(np.diff(block.first_word) > 0, 1 / (1 + np.exp(-np.clip(line, -30, 30))), 0.0)


def fit_scorer(features: np.ndarray, good: np.ndarray, rounds: int = 300) -> Scorer:
    """Learn ``good`` (probabilities) from ``features`` by accelerated gradient steps."""
    used = np.flatnonzero(features.std(0) > 0)
    centre, spread = features[:, used].mean(0), features[:, used].std(0) + 1e-3
    scaled = np.column_stack([(features[:, used] - centre) / spread, np.ones(len(good))]).astype(np.float64)
    step = 4 / np.linalg.norm(scaled, 2) ** 2
    weights, ahead = np.zeros(scaled.shape[1]), np.zeros(scaled.shape[1])
    for k in range(rounds):
        error = good - 1 / (1 + np.exp(-np.clip(scaled @ ahead, -30, 30)))
        new = ahead + step * (scaled.T @ error - 0.5 * ahead)
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    full = np.zeros(features.shape[1])
    full[used] = weights[:-1] / spread
    return Scorer(full, float(weights[-1] - full[used] @ centre), float(features[:, :BUCKETS].mean(0) @ full[:BUCKETS]))


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Scorer | None:
    """A scorer learnt from the votes on all different texts and from ``documents`` of them; None for an empty table."""
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"), "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cast = [votes(block) for _, block in blocks(batch["text"])]
            found = pa.array(np.concatenate(cast) if cast else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch["hash"], found], ["hash", "pattern"])

    counted = texts.mapInArrow(vote, "hash long, pattern long").distinct().groupBy("pattern").count().toPandas()
    if not len(counted):
        return None
    counted = counted.sort_values("pattern")
    patterns, counts = counted["pattern"].to_numpy(), counted["count"].to_numpy(float)
    good = estimate(patterns, counts)
    last = texts.select("hash").distinct().orderBy("hash").limit(documents).collect()[-1]["hash"]
    chosen = texts.where(F.col("hash") <= last).groupBy("hash").agg(F.min("text").alias("text"))
    sample = chosen.toArrow().sort_by("hash")["text"].combine_chunks()
    own = np.concatenate([votes(block) for _, block in blocks(sample)])
    return fit_scorer(_features(sample), good[np.searchsorted(patterns, own)])


def with_quality(docs: DataFrame, scorer: Scorer | None, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` in a struct ``row``, with the probability ``quality`` of being good."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0), *(scorer.rate(block) for _, block in blocks(batch["text"]))]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate(found))], ["row", "quality"])

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    schema = StructType([rows.schema["row"], StructField("quality", DoubleType())])
    return rows.mapInArrow(rate, schema) if scorer else rows.select("row", F.lit(0.0).alias("quality"))


def score(docs: DataFrame) -> DataFrame:
    """doc_id, quality (0 to 1) and kept for every row of ``docs``."""
    return with_quality(docs, train(docs), ["doc_id"]).select("row.doc_id", "quality", (F.col("quality") >= KEEP).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns."""
    return with_quality(docs, train(docs), docs.columns).where(F.col("quality") >= KEEP).select("row.*")


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and verdict of every document."""
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"))
