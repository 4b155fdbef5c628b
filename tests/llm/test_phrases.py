"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter

from comptide.llm.phrases import find_phrases
from tests.llm.rows import odd_rows, table, with_clashing_columns


def plain(docs, least, most):
    words, counts = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                counts.update((lang, *found[i : i + n]) for i in range(len(found) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = {}
    for (lang, *p), a in phrases.items():
        cuts = [(2000000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        inside = any(q[0] == lang and len(q) > len(p) + 1 and 100 * b >= 80 * a
                     and any(list(q[i : i + len(p)]) == p for i in range(1, len(q) - len(p) + 1)) for q, b in phrases.items())
        if not inside:
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, words[lang], -score)
                  for lang, rows in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1))


def documents(spark, rows):
    return spark.createDataFrame([(lang, text) for lang, text in rows], "lang string, text string").repartition(3)


def test_equals_plain_counts(spark):
    rng = random.Random(3)
    parts = ["New", "new york", "city", "of", "the", "é x", "a,", "b.", "c\nd", "of the", "\t", "Ünd", "the city of", "!", "x" * 40]
    rows = [(rng.choice(["en", "da", None, "und"]), " ".join(rng.choice(parts) for _ in range(rng.randrange(40)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("da", "...")] + [("en", "same text again and again, same text again")] * 9
    for least, most in ((3, 2000), (5, 7)):
        want = plain(rows, least, most)
        assert len(want) > 20
        assert sorted(map(tuple, find_phrases(documents(spark, rows), least, most).collect())) == want


def test_words_named_like_languages(spark):
    rows = [("en", "Vamos es bueno")] * 5 + [("es", "vamos en tren, en casa")] * 7 + [(None, "de und en")] * 4 + [("de", "und und es")] * 3
    assert sorted(map(tuple, find_phrases(documents(spark, rows), 3, 2000).collect())) == plain(rows, 3, 2000)


def test_odd_rows_and_empty_table(spark):
    docs = with_clashing_columns(table(spark, odd_rows()))
    assert sorted(map(tuple, find_phrases(docs).collect())) == plain([("en", t) for _, t in odd_rows()], 30, 2000)
    assert find_phrases(docs.where("doc_id = 99")).collect() == []
