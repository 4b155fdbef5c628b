"""The prefix tree of conversations against one built by comparing all first turns."""

import hashlib
import random
from zlib import crc32

import pyarrow as pa
import pytest

from comptide.llm import conversation_trie
from comptide.llm.conversation_trie import prefix_tree, shared_openings, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations(rows):
    """Turns of each conversation, without ties."""
    out = {}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        out.setdefault(c, []).append((role or "", text or ""))
    return out


def rebuilt(own):
    taken = {c: crc32(str(c).encode()) % 9 for c in own}
    return {c: own.get(c - c % 5, [])[: taken[c]] + turns[taken[c] :] for c, turns in own.items()}


def plain_tree(lists):
    members = {}
    for c, turns in lists.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(lists[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(1 for m in members if m and m[:-1] == node), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, n):
    """Invented chat turns: few different texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    return [(c, t if t else None, rng.choice(["user", None]), rng.choice(["hé", "hi", None, "ok then"]))
            for c in rng.sample(range(3 * n), n) for t in range(rng.choice([0, 1, 3, 9, 12]))]


@pytest.mark.parametrize("forest", [1, 3, 20_000])
def test_equals_plain_tree_whatever_the_forests(spark, forest):
    rows = made_up(forest, 120) + [(1000 + i, t, "user", "the same") for i in range(20) for t in range(4)]
    found = turn_lists(spark.createDataFrame(rows, SCHEMA).repartition(3))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(forest))
    try:
        own = conversations(rows)
        assert sorted(map(tuple, prefix_tree(found, forest).collect()), key=str) == plain_tree(own)
        assert sorted(map(tuple, prefix_tree(shared_openings(found), forest).collect()), key=str) == plain_tree(rebuilt(own))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_forests_cut_anywhere_give_the_same_sums():
    """Every cut of the sorted paths into two forests adds up to the nodes of one."""
    turn = [bytes([i]) * conversation_trie.TURN for i in range(4)]
    paths = [b"", turn[0], turn[0] + turn[1], turn[0] + turn[1] + turn[2], turn[0] + turn[2], turn[3]]
    batches = pa.RecordBatch.from_arrays(
        [pa.array(paths, pa.binary()), pa.array([[5] * (len(p) // 16) for p in paths], pa.list_(pa.int64())), pa.array(range(6))],
        ["path", "sizes", "conv_id"])
    rows = pa.Table.from_batches(conversation_trie._paths(iter([batches])))
    rows = rows.set_column(2, "shared", rows["shared"].fill_null(-1)).set_column(3, "extends", rows["extends"].fill_null(False))

    def sums(tables):
        nodes = pa.concat_tables(pa.Table.from_batches([conversation_trie.Forest(t).nodes()]) for t in tables if len(t))
        return nodes.group_by("depth").aggregate([(c, "sum") for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).sort_by("depth")

    for cut in range(1, 6):
        assert sums([rows[:cut], rows[cut:]]).equals(sums([rows]))


def test_odd_rows(spark):
    rows = [(None, 1, "a", "b"), (5, None, None, None), (5, 1, "x", ""), (5, 1, "x", ""), (2**60, 3, "", "a" * 300_000)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "role AS path", "turn AS turns", "1 AS parent")
    nodes = prefix_tree(turn_lists(df)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes) == [(5, 0, 2), (5, 1, 1), (5, 2, 1), (5, 3, 1), (2**60, 1, 1)]
    assert prefix_tree(turn_lists(df.limit(0))).collect() == []
