import hashlib
import os
import random

import numpy as np

from comptide.llm import jaccard_join
from comptide.llm.components import _shrink, connected_components
from comptide.llm.exact_dedup import EXACT_COPIES_SQL, drop_copies, find_copies, run_exact_copies
from comptide.llm.jaccard_join import find_groups, keep_one, signature_rows, signatures
from comptide.llm.repeated_text import cut_by_place, remove_repeats
from tests.llm.rows import SENTENCE, odd_rows, table, words


def test_equal_texts_keep_the_largest_id(spark):
    got = {r.doc_id: r for r in find_copies(table(spark, [(1, "same"), (5, "same"), (3, "other"), (4, None), (6, "")])).collect()}
    assert (got[1].keep_id, got[1].group_size, got[1].kept) == (5, 2, False)
    assert got[5].kept and got[3].kept and got[6].kept and not got[4].kept
    assert got[4].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_copies_agree_with_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
    assert sorted(map(tuple, run_exact_copies(spark, sf001).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())


def test_one_copy_stays(spark):
    kept = drop_copies(table(spark, odd_rows())).collect()
    texts = [r.text or "" for r in kept]
    assert sorted(texts) == sorted({t or "" for _, t in odd_rows()})


def _groups(rows, n, percent):
    """(set size, smallest linked id) of each id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        own = (text or "").encode().lower().split()
        sets[i] = {tuple(own[k : k + n]) for k in range(max(1, len(own) - n + 1))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def _near_copies():
    texts = [None, "", "a", "A", "a b", "a b c"]
    for seed, size in enumerate((6, 9, 10, 25, 60, 150, 400)):
        base = words(seed, size)
        for k in range(8):
            own = list(base)
            for change in range(k):
                own[(change * 37 + k) % size] = f"other{seed}{k}{change}"
            texts.append(" ".join(own))
    return list(enumerate(texts))


def test_near_copies_agree_with_all_pairs(spark):
    for n, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_groups(table(spark, _near_copies()), n, percent).collect()}
        assert got == _groups(_near_copies(), n, percent)


def test_one_near_copy_stays(spark):
    rows = _near_copies()
    kept = sorted(r.doc_id for r in keep_one(table(spark, rows)).collect())
    assert kept == sorted({first for _, first in _groups(rows, 5, 80).values()})


def test_altered_copies_are_not_all_compared(spark, monkeypatch):
    rng, text, n = random.Random(4), words(3, 400), 150
    rows = [(0, " ".join(text))]
    for i in range(1, n):
        changed = {rng.randrange(400) for _ in range(rng.randrange(3, 8))}
        rows.append((i, " ".join(f"other{i}" if k in changed else word for k, word in enumerate(text))))
    compared = []
    linked = jaccard_join._linked
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    assert {r.component_id for r in find_groups(table(spark, rows)).collect()} == {0}
    assert compared[1] < n  # after the first step


def test_texts_too_short_for_similar_ones_have_no_signatures(spark):
    rows = [(i, " ".join(words(i, size))) for i, size in enumerate((1, 4, 7, 8, 9))]  # 1, 1, 3, 4 and 5 five-word sequences
    assert signature_rows(table(spark, rows), 5, 80).select("set_id").distinct().count() == 2
    grown = [(1, " ".join(words(1, 8))), (2, " ".join(words(1, 8)) + " more"), (3, " ".join(words(2, 7))), (4, " ".join(words(2, 7)) + " more")]
    assert {r.doc_id: r.component_id for r in find_groups(table(spark, grown)).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_surroundings_of_a_common_phrase_do_not_meet(spark):
    phrase = "a phrase that very many texts have in common"
    pieces = [(1, i, 1, 300, (" ".join(words(i, 60))[:300] + phrase + " ".join(words(-i - 1, 60)))[:650]) for i in range(100)]
    pieces.append((1, 100, 1, 200, pieces[7][4][100:]))  # begins elsewhere, with the same strings
    parts = cut_by_place(spark.createDataFrame([(*p[:4], p[4].encode()) for p in pieces],
                                               "anchor long, content long, copies long, at long, piece binary")).collect()
    together = {}
    for r in parts:
        together.setdefault(r.middle, set()).add(r.content)
    assert sorted(set(map(tuple, map(sorted, together.values())))) == sorted([(i,) for i in range(100) if i != 7] + [(7,), (7, 100)])
    for content, text in ((p[1], p[4].encode()) for p in pieces):
        own = [r for r in parts if r.content == content]
        assert all(text[r.first:][:len(r.part)] == r.part for r in own)
        assert sorted(r.first + k for r in own for k in range(len(r.part) - 399)) == list(range(len(text) - 399))


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5000, 5000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(201)}) == len({found[1000 + i] for i in range(50)}) == 1
    assert found[0] != found[1000] and 5000 not in found


def test_a_star_is_gone_after_one_round(spark):
    edges = [(k, 500) if k % 2 else (500, k) for k in range(1000) if k != 500]
    steps, _ = _shrink(spark.createDataFrame(edges, "a long, b long"))
    assert len(steps) == 1 and {r.next for r in steps[0].collect()} == {500}


def _without_repeats(rows, length=400):
    """(id, bytes removed, stretches, rest) of each row, by looking at every string."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen: dict[bytes, int] = {}
    for _, text in texts:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            seen[part] = seen.get(part, 0) + 1
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, runs, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=str)


def test_repeated_passages_agree_with_all_strings(spark):
    passage, other = " ".join(words(1, 70)), " ".join(words(2, 50))
    rows = [(1, passage + " one"), (2, "two " + passage[100:] + other), (3, other + passage[:380]), (4, "é" * 450), (5, "ab" * 700),
            (6, passage[:399]), (7, None), (8, SENTENCE * 9), (8, SENTENCE * 9), (None, other[3:] + other), (9, "q" * 400), (10, "r" * 401)]
    got = remove_repeats(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_spans, bytes(r.kept)) for r in got), key=str) == _without_repeats(rows)


def test_similar_sets_share_as_many_signatures_as_said():
    rng = random.Random(8)
    for percent in (80, 90):
        for _ in range(400):
            size = rng.choice([1, 2, 3, 5, 8, 13, 20, 50, 90, 200, 700])
            a = {rng.getrandbits(63) for _ in range(size)}
            gone = rng.randrange(size * (100 - percent) // 100 + 1)
            b = set(sorted(a)[gone:]) | {rng.getrandbits(63) for _ in range(rng.randrange(size // 10 + 1))}
            if 100 * len(a & b) < percent * len(a | b):
                continue
            grams = np.concatenate([np.array(sorted(x), np.uint64) for x in (a, b)])
            found, bounds, agree = signatures(grams, np.array([0, len(a), len(a) + len(b)]), percent)
            assert len({*found[: bounds[1]].tolist()} & {*found[bounds[1] :].tolist()}) >= max(agree)
