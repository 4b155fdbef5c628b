"""Quality jobs; documents and their faults are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from comptide.llm.line_quality import COUNTS, judge
from comptide.llm.quality_classifier import HEURISTICS, estimate, score
from comptide.llm.text_blocks import blocks
from tests.llm.rows import odd_rows, table, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng):
    names = [w[:6].rstrip("0123456789") for w in words(rng.randrange(10**9), 400)]
    return "\n".join(" ".join(rng.sample(names, rng.randint(6, 14))).capitalize() + "." for _ in range(rng.randint(3, 9)))


FAULTS = (
    lambda text, rng: " ".join(w + rng.choice(["###", "$$$", "&&&", "***"]) for w in text.split()),
    lambda text, rng: " ".join(w.upper() + "!!" for w in text.split()),
    lambda text, rng: " | ".join(text.replace(".", "").split()),
    lambda text, rng: " ".join(w for w in text.split()[:12] for _ in range(15)),
)


def _corpus(n, seed):
    """(text, good) pairs, one in five with a fault."""
    rng = random.Random(seed)
    return [(rng.choice(FAULTS)(_prose(rng), rng), 0) if rng.random() < 0.2 else (_prose(rng), 1) for _ in range(n)]


def _plain_counts(text):
    own = WORD.findall(text)
    runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
    seen, inside, lines, again = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            inside.update(range(i, i + 5))
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def _labels(spark, quality):
    return spark.createDataFrame([(i, q, 0) for i, q in enumerate(quality)], "doc_id long, quality int, toxic int")


def test_counts_agree_with_a_plain_reading(spark):
    rng = random.Random(5)
    signs = ["a ", "b ", "é", "\n", " ", "😀 ", "#", "x\n", "\x0b", "\r\n", "\x85", "a b c d e f\n"]
    rows = list(enumerate(["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(400)] + [t for _, t in odd_rows()]))
    for r in judge(table(spark, rows), _labels(spark, [])).collect():
        assert tuple(r[c] for c in COUNTS) == _plain_counts(rows[r.doc_id][1] or "")
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_line_labels_on_unseen_documents(spark):
    corpus = _corpus(700, 1)
    known = _labels(spark, [good for _, good in corpus[:400]])
    found = {r.doc_id: r.kept for r in judge(table(spark, [(i, t) for i, (t, _) in enumerate(corpus)]), known).collect()}
    right = [found[i] == bool(good) for i, (_, good) in enumerate(corpus) if i >= 400]
    assert np.mean(right) > 0.95
    assert np.mean([found[i] for i, (_, good) in enumerate(corpus) if good]) > 0.98


def test_classifier_learns_without_labels(spark):
    corpus = _corpus(600, 2)
    found = {r.doc_id: r.kept for r in score(table(spark, [(i, t) for i, (t, _) in enumerate(corpus)])).collect()}
    assert np.mean([found[i] == bool(good) for i, (_, good) in enumerate(corpus)]) > 0.97
    assert np.mean([found[i] for i, (_, good) in enumerate(corpus) if good]) > 0.98


@pytest.mark.parametrize("kind", [0, 1])
def test_classifier_learns_beside_a_text_with_many_copies(spark, kind):
    """The copied text, a bad or a good one, is the first by hash of its kind."""
    corpus = _corpus(600, 2)
    hashes = table(spark, list(enumerate(t for t, _ in corpus))).selectExpr("doc_id", "xxhash64(text) AS hash").orderBy("hash").collect()
    copied = next(corpus[r.doc_id][0] for r in hashes if corpus[r.doc_id][1] == kind)
    rows = [(i, t) for i, (t, _) in enumerate(corpus)] + [(-1, copied)] * 3000
    found = {r.doc_id: r.kept for r in score(table(spark, rows)).collect()}
    assert np.mean([found[i] == bool(good) for i, (_, good) in enumerate(corpus)]) > 0.97


def test_clean_corpus_stays_whole(spark):
    rng = random.Random(9)
    assert all(r.kept for r in score(table(spark, [(i, _prose(rng)) for i in range(200)])).collect())


def test_estimates_recover_the_heuristics_accuracy():
    """Votes drawn at random: each heuristic finds four in ten bad documents and never blames a good one."""
    rng = np.random.default_rng(4)
    good = rng.random(20_000) < 0.8
    cast = np.where(good[:, None], 1, np.where(rng.random((20_000, len(HEURISTICS))) < 0.4, 2, 1))
    patterns, index, counts = np.unique(cast @ 3 ** np.arange(len(HEURISTICS)), return_inverse=True, return_counts=True)
    assert np.mean((estimate(patterns, counts.astype(float))[index] > 0.5) == good) > 0.98


def test_blocks_cut_between_texts():
    texts = pa.array(["one two", None, "", "three"] * 50)
    cut = list(blocks(texts, 20))
    assert len(cut) > 10
    assert sum(len(b) for _, b in cut) == 200
    assert sum(len(b.word_starts) for _, b in cut) == 150
