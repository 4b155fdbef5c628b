"""Benchmark passages in documents, against a plain search of every window."""

import random
import re

from comptide.llm.benchmark_overlap import find_passages
from tests.llm.rows import odd_rows, table, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(docs, items, n):
    """(doc_id, n_words, n_hit, items) by comparing every window with every position."""
    out = []
    for doc_id, text in docs:
        words = WORD.findall(lowered(text))
        hit, names = set(), set()
        for name, item in items:
            other = WORD.findall(lowered(item))
            size = min(n, len(other))
            for k in range(len(other) - size + 1 if other else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == other[k : k + size]:
                        hit |= set(range(at, at + size))
                        names.add(str(name))
        out.append((doc_id, len(words), len(hit), sorted(names)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in df.collect()), key=str)


def test_equals_plain_search_whatever_the_parts(spark):
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choice(["Ab", "b9", "c-d", "é", "E,", "f\n"]) for _ in range(n))

    items = [(i, text(rng.randrange(0, 9))) for i in range(12)] + [(12, None), (3, "b9 b9 ab é c d")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(80)] + [(80, None), (81, ""), (5, "ab b9")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items, 4)
    assert any(row[2] for row in want) and not all(row[2] for row in want)
    assert found(find_passages(table(spark, docs), benchmark, n=4)) == want
    assert found(find_passages(table(spark, docs), benchmark, n=4, part_bytes=40)) == want


def test_passages_are_places_in_the_text_as_it_was(spark):
    text = "Þó — (THE  Quick,brown\tfox) jumps; ünd so on. the quick brown fox"
    benchmark = spark.createDataFrame([("q1", "the quick brown fox jumps")], "item_id string, text string")
    row = find_passages(table(spark, [(1, text)]), benchmark, n=4).first()
    assert [text[p.start : p.end] for p in row.passages] == ["THE  Quick,brown\tfox) jumps", "the quick brown fox"]
    assert row["items"] == ["q1"]


def test_odd_rows_and_empty_tables(spark):
    docs = with_clashing_columns(table(spark, odd_rows()))
    benchmark = spark.createDataFrame([(1, "mina walked along the quiet harbour while the ferries came in"), (2, "...")],
                                      "item_id long, text string").selectExpr("*", "1 AS passages")
    rows = find_passages(docs, benchmark).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in odd_rows())
    assert {r.doc_id for r in rows if r.n_hit} == {6, 7, None}
    assert find_passages(docs.where("doc_id = 99"), benchmark).collect() == []
    assert not any(r.n_hit for r in find_passages(docs, benchmark.limit(0)).collect())
