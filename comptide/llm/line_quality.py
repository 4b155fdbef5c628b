"""Quality rules: base counts, and lines labelled as content or boilerplate.

A linear-chain conditional random field with two labels reads a document line by
line.  What a line looks like (its length, the share of capitals, digits and
symbols, how it ends, whether it repeats) speaks for either label, and so does the
label of the line before.  Viterbi decoding finds the best sequence for the whole
document, and a document stays when at least ``CONTENT_SHARE`` of its words' characters
lie in content lines.  The field is trained on at most ``TRAINING_DOCUMENTS`` labelled
documents, whose lines share the document's label.

Defined results: a null or empty text has no words, so it fails the base rules.
Without documents of both qualities to learn from, lines count as content and the base
rules alone decide.  Each row is judged by its own text: repeated rows get equal
verdicts, null ids are carried along, and an empty table gives an empty result.
``judge`` keeps ``doc_id`` alone; ``keep_content`` keeps all columns, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from comptide.llm.text_blocks import TextBlock, blocks, span_sums

CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
SMALL = np.isin(np.arange(256), np.arange(97, 123))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
ENDINGS = np.isin(np.arange(256), list(b".?!:;\"')"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Lines:
    """The lines with a word of a block: their texts, features, and characters in words."""

    text: np.ndarray
    features: np.ndarray
    word_chars: np.ndarray
    repeats: np.ndarray


def _lines(block: TextBlock) -> Lines:
    data = block.data
    breaks = np.flatnonzero(data == 10) + 1
    bounds = np.union1d(breaks, block.bounds)
    starts, ends = bounds[:-1], bounds[1:]
    words = np.diff(np.searchsorted(block.word_starts, bounds))
    full = words > 0

    def per_line(marks: np.ndarray) -> np.ndarray:
        return span_sums(marks, bounds)[full]

    chars = per_line((data & 0xC0 != 0x80) & ~block.space)
    starts, ends, words = starts[full], ends[full], words[full]
    text = block.text_of(starts)
    # A line's break is not part of it, but the last line has none.
    hashes = block.hashes(starts, ends - (data[ends - 1] == 10))
    order = np.lexsort((starts, hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeats = np.zeros(len(starts), bool)
    repeats[order[1:]] = same
    letters = np.maximum(1, per_line(CAPITALS[data] | SMALL[data]))
    last = block.word_ends[np.searchsorted(block.word_starts, ends) - 1] - 1

    def ratio(marks: np.ndarray, of: np.ndarray) -> np.ndarray:
        return per_line(marks[data]) / of

    features = np.column_stack([
        np.ones(len(starts)), words < 4, words >= 12, ratio(CAPITALS, letters) > 0.5, ratio(SYMBOLS, words) > 0.1,
        ratio(SYMBOLS, words) > 0.4, ratio(DIGITS, chars) > 0.2, ENDINGS[data[last]], repeats, chars / words < 3,
        chars / words > 12, per_line(data == ord("!")) / words > 0.3,
    ]).astype(np.float64)
    return Lines(text, features, chars, repeats)


def repeated_words(block: TextBlock) -> np.ndarray:
    """For each text, the words inside runs of ``REPEAT_WINDOW`` words found twice or more in it."""
    runs, first = block.windows(block.hashes(block.word_starts, block.word_ends), REPEAT_WINDOW)
    text = block.text_of(block.word_starts[first])
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(runs) + 1, bool)
    again[1:-1] |= same
    again[:-2] |= same
    inside = np.zeros(len(block.word_starts), bool)
    hits = first[order[again[:-1]]]
    for k in range(REPEAT_WINDOW):
        inside[hits + k] = True
    return span_sums(inside, block.first_word)


class LineField:
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @staticmethod
    def _steps(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First line of each text, the longest text first, and how many texts have a k-th line."""
        first = np.flatnonzero(np.diff(text, prepend=-1))
        size = np.diff(np.append(first, len(text)))
        order = np.argsort(-size, kind="stable")
        active = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
        return first[order], size[order], active

    def decode(self, lines: Lines) -> np.ndarray:
        """The best label of every line, given all lines of its text."""
        first, size, active = self._steps(lines.text)
        gain = lines.features @ self.weights  # of content over boilerplate
        score = np.zeros((len(first), 2))
        came = np.zeros((len(gain), 2), np.int8)
        for k, n in enumerate(active):
            at = first[:n] + k
            if k:
                ways = score[:n, :, None] + self.moves
                came[at] = ways.argmax(1)
                score[:n] = ways.max(1)
            score[:n, 1] += gain[at]
        labels = np.zeros(len(gain), np.int8)
        state = score.argmax(1)
        for k in range(len(active) - 1, -1, -1):
            n = active[k]
            at = first[:n] + k
            labels[at] = state[:n]
            state[:n] = came[at, state[:n]]
        return labels

    @classmethod
    def fit(cls, lines: Lines, content: np.ndarray, rounds: int = 200, rate: float = 0.5) -> LineField:
        """Raise the likelihood of ``content`` (the label of each line) by gradient steps."""
        field = cls(np.zeros(lines.features.shape[1]), np.zeros((2, 2)))
        first, size, active = cls._steps(lines.text)
        inner = np.flatnonzero(np.diff(lines.text) == 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (content[inner], content[inner + 1]), 1)
        for _ in range(rounds):
            gain = lines.features @ field.weights
            ahead, behind = np.zeros((len(gain), 2)), np.zeros((len(gain), 2))
            emitted = np.column_stack([np.zeros(len(gain)), gain])
            for k, n in enumerate(active):
                at = first[:n] + k
                ahead[at] = emitted[at]
                if k:
                    ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + field.moves, axis=1)
            for k in range(len(active) - 2, -1, -1):
                at = first[: active[k + 1]] + k
                behind[at] = np.logaddexp.reduce(field.moves + (emitted + behind)[at + 1][:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead + behind, axis=1)
            expected = np.exp(ahead[:, 1] + behind[:, 1] - total)
            pairs = np.exp(ahead[inner][:, :, None] + field.moves + (emitted + behind)[inner + 1][:, None, :]
                           - total[inner][:, None, None]).sum(0)
            field.weights += rate * (lines.features.T @ (content - expected) / len(gain) - 1e-3 * field.weights)
            field.moves += rate * ((seen - pairs) / len(gain) - 1e-3 * field.moves)
        return field


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField | None:
    """A field learnt from ``documents`` labelled rows, or None unless both qualities occur among them."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(documents).select("text", "quality").toArrow())
    quality = rows["quality"].to_numpy()
    if len(set(quality)) < 2:
        return None
    texts = rows["text"].combine_chunks()
    found = [(_lines(block), quality[part]) for part, block in blocks(texts)]
    text = np.concatenate([lines.text + at * len(texts) for at, (lines, _) in enumerate(found)])
    lines = Lines(text, np.concatenate([lines.features for lines, _ in found]), np.zeros(0), np.zeros(0))
    return LineField.fit(lines, np.concatenate([own[lines.text] for lines, own in found]).astype(int))


def _judged(texts: pa.Array, field: LineField | None) -> dict[str, np.ndarray]:
    out: dict[str, list[np.ndarray]] = {name: [] for name in (*COUNTS, "content_chars")}
    for _, block in blocks(texts):
        lines = _lines(block)
        content = field.decode(lines) if field and len(lines.text) else np.ones(len(lines.text), np.int8)
        n = len(block)
        found = (np.diff(block.first_word), block.count((block.data & 0xC0 != 0x80) & ~block.space),
                 block.count(SYMBOLS[block.data]), np.bincount(lines.text, lines.repeats, n), repeated_words(block),
                 np.bincount(lines.text, lines.word_chars * content, n))
        for values, name in zip(found, out, strict=True):
            out[name].append(values.astype(np.int64))
    return {name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in out.items()}


def with_verdict(docs: DataFrame, field: LineField | None, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` in a struct ``row``, with the counts and the characters in content lines."""
    names = [*COUNTS, "content_chars"]

    def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judged(batch["text"], field)
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(found[n]) for n in names)], names=["row", *names])

    rows = docs.select(F.struct(*columns).alias("row"), "text")
    schema = StructType([rows.schema["row"], *(StructField(n, LongType()) for n in names)])
    judged = rows.mapInArrow(judge_batches, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_chars") >= CONTENT_SHARE * F.col("word_chars")))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs``."""
    judged = with_verdict(docs, train(docs, labels), ["doc_id"])
    return judged.select("row.doc_id", *COUNTS, "base_failed", "kept", "content_chars")


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return with_verdict(docs, train(docs, labels), docs.columns).where("kept").select("row.*")


def run_line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
