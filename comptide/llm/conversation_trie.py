"""The prefix tree of conversations: which of them begin alike, and what sharing the beginning saves.

A node is a distinct sequence of first turns (role and text); the root has none.  The tree comes
from the sorted conversations, not from comparing them:

1. Every turn becomes a digest of ``TURN`` bytes, and a conversation the digests of its turns end to
   end, its path.  Equal conversations are joined to one path that counts its members.
2. The paths are sorted by ranges over all tasks, and each task reads its range in forests of
   some thousand paths.  Neighbours are linked with the number of turns they share.  Taken from the
   most shared turns to the fewest, each link merges two groups of neighbours, and each merge
   makes the node at which they part; the nodes between two such partings follow from them.
3. Nodes on the edge of a forest can go on in the next one.  They carry the digest of their path and
   are merged by it.  All numbers of a node are sums (or a minimum) over its stretch of the order, so
   its parts add up; what a path shares with the one before it, in another forest too, is known.

Defined results: turns are taken in order of number, null first, and those of equal number in order
of their digests.  Null roles and texts count as empty.  Turns without ``conv_id`` belong to no
conversation and are left out.  Repeated rows are turns of their own.  An empty table has no root.
Other columns are ignored.  A conversation travels as one row of 24 bytes a turn, whatever its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read

TURN = 16
FOREST = 20_000
PATHS = {"path": pa.binary(), "sizes": pa.list_(pa.int64()), "shared": pa.int64(), "extends": pa.bool_(), "conv_id": pa.int64(),
         "members": pa.int64(), "ends": pa.string()}
SCHEMA = "path binary, sizes array<long>, shared long, extends boolean, conv_id long, members long, ends string"
NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "node", "parent"]
NODE_SCHEMA = f"{', '.join(f'{c} long' for c in NODES[:7])}, ends_sha256 string, node binary, parent binary"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_lists(conversations: DataFrame) -> DataFrame:
    """conv_id and ``turns``: digest and UTF-8 bytes of every turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                    F.octet_length(text).cast("long").alias("bytes"))
    rows = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return rows.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["bytes"])).alias("turns"))


def shared_openings(lists: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """``lists`` with the first turns of each conversation replaced by those of its family's first.

    Conversations whose numbers share the quotient by ``family`` are variants of the first of them.
    How many turns a variant takes over, below ``most``, follows from the checksum of its number.
    """
    rows = lists.select("conv_id", "turns", (F.col("conv_id") - F.col("conv_id") % family).alias("first"),
                        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int").alias("taken"))
    first = lists.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, most - 1).alias("opening"))
    opening = F.coalesce(F.slice("opening", 1, F.col("taken")), F.slice("turns", 1, 0))
    own = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return rows.join(first, "first", "left").select("conv_id", F.concat(opening, own).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths have in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    return int(np.argmax(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))) // TURN


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path of rows (path, sizes, conv_id) that come sorted: its members, and what it shares.

    ``ends`` is the digest of the members' list, which is hashed as it passes.  ``shared`` counts the turns
    shared with the path before, and ``extends`` says that those are all its turns; null for a task's first path.
    """
    now: list | None = None
    digest = hashlib.sha256()
    for batch in batches:
        ids, paths = batch["conv_id"].to_pylist(), batch["path"].to_pylist()
        cuts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
        done = []
        for at, to in zip(cuts, cuts[1:], strict=False):
            if now is None or now[0] != paths[at]:
                shared = None if now is None else shared_turns(now[0], paths[at])
                extends = None if now is None else shared == len(now[0]) // TURN
                if now:
                    done.append([*now, digest.hexdigest()])
                now, digest = [paths[at], batch["sizes"][at].as_py(), shared, extends, ids[at], 0], hashlib.sha256()
            digest.update((("," if now[-1] else "") + ",".join(map(str, ids[at:to]))).encode())
            now[-1] += to - at
        if done:
            yield _table(done, PATHS)
    if now:
        yield _table([[*now, digest.hexdigest()]], PATHS)


def _table(rows: list[list], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), columns.values(), strict=True)], [*columns])


class Forest:
    """The nodes of successive sorted paths, given as a table of ``PATHS``."""

    def __init__(self, rows: pa.Table):
        self.paths, sizes = rows["path"].to_pylist(), rows["sizes"].to_pylist()
        self.ends, self.first, members = rows["ends"].to_pylist(), rows["conv_id"].to_pylist(), rows["members"].to_numpy()
        self.length = np.array([len(s) for s in sizes])
        self.shared = rows["shared"].to_numpy()
        self.below = [np.concatenate([[0], np.cumsum(s, dtype=np.int64)]) for s in sizes]  # bytes of the first turns
        self.total = np.array([b[-1] for b in self.below])
        new = self.total - np.array([b[max(s, 0)] for b, s in zip(self.below, self.shared.tolist(), strict=True)])
        sums = (np.concatenate([[0], np.cumsum(v, dtype=np.int64)])
                for v in (members, members * self.total, new, rows["extends"].to_numpy(zero_copy_only=False)))
        self.members, self.bytes, self.new, self.extends = sums

    def stretches(self) -> np.ndarray:
        """Rows of (start, end, lowest depth, highest depth, smallest member, partings, stretch above).

        A stretch is a group of neighbours; the nodes from its lowest to its highest depth have these
        paths and no others.  ``partings`` counts the links at the highest depth, where the group parts.
        """
        n = len(self.paths)
        group, end, top, least, partings = list(range(n)), list(range(1, n + 1)), self.length.tolist(), [*self.first], [0] * n
        inner: list[list[int]] = [[] for _ in range(n)]  # stretches right above a group's highest node
        found: list[list[int]] = []

        def close(g: int, depth: int) -> None:
            for s in inner[g]:
                found[s][-1] = len(found)
            found.append([g, end[g], depth, top[g], least[g], partings[g], -1])

        def group_of(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        for b in (np.argsort(-self.shared[1:], kind="stable") + 1).tolist():
            depth, a = int(self.shared[b]), group_of(b - 1)
            for g in (a, b):
                if top[g] > depth:
                    close(g, depth + 1)
                    top[g], partings[g], inner[g] = depth, 0, [len(found) - 1]
            partings[a] += partings[b] + 1
            inner[a] += inner[b]
            group[b], end[a], least[a] = a, end[b], min(least[a], least[b])
        close(0, 0)
        return np.array(found, np.int64)

    def nodes(self) -> pa.RecordBatch:
        """All nodes; those that may go on in another forest have the digest of their path as ``node``."""
        stretch = self.stretches()
        start, end, low, high, least, partings, above = stretch.T
        count = high - low + 1
        g = np.repeat(np.arange(len(stretch)), count)
        depth = np.arange(len(g)) - np.repeat(np.cumsum(count) - count, count) + low[g]
        a, b = start[g], end[g]
        older = depth <= self.shared[a]  # the path before the first one has the node too
        n_convs = self.members[b] - self.members[a]
        before = np.array([self.below[i][max(d - 1, 0)] for i, d in zip(a.tolist(), depth.tolist(), strict=True)], np.int64)
        saved = (self.bytes[b] - self.bytes[a] - n_convs * before - (self.new[b] - self.new[a + 1])
                 - np.where(older, self.new[a + 1] - self.new[a], self.total[a] - before))
        leaves = b - a - (self.extends[b] - self.extends[np.where(older, a, a + 1)])
        children = np.where(depth == high[g], partings[g], 0) + np.where(older, self.shared[a] == depth, self.length[a] > depth)
        ending = ~older & (self.length[a] == depth)

        up = np.where(depth > low[g], g, above[g])  # the stretch of a node's parent; none above the root
        names = [_prefix_digests(self.paths[i]) for i in (0, -1)]

        def open_names(s: np.ndarray, d: np.ndarray) -> pa.Array:
            """Digests of the nodes at depth ``d`` of stretches ``s`` that may go on in another forest."""
            last, first = end[s] == len(self.paths), (start[s] == 0) & (d <= self.shared[0])
            return pa.array([None if k < 0 else names[1][k] if z else names[0][k] if y else None
                             for k, z, y in zip(d.tolist(), last.tolist(), first.tolist(), strict=True)], pa.binary())

        columns = [least[g], depth, pa.array(least[up], mask=depth == 0), n_convs, children, leaves, saved,
                   pa.array([self.ends[i] if e else None for i, e in zip(a.tolist(), ending.tolist(), strict=True)], pa.string()),
                   open_names(g, depth), open_names(up, depth - 1)]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns], NODES)


def _prefix_digests(path: bytes) -> list[bytes]:
    """A digest of each number of first turns of ``path``, from none to all."""
    digest = hashlib.md5()
    out = [digest.digest()]
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN])
        out.append(digest.digest())
    return out


def _forests(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted paths, ``size`` paths at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= size:
            yield Forest(pa.Table.from_batches(held)).nodes()
            held = []
    if sum(map(len, held)):
        yield Forest(pa.Table.from_batches(held)).nodes()


def _first_shared(edges: pa.Table) -> pa.Table:
    """What the first path of each task shares with the last path of the one before it."""
    edges = edges.sort_by("part")
    firsts, lasts = edges["first"].to_pylist(), [None, *edges["last"].to_pylist()]
    shared = [-1 if z is None else shared_turns(z, a) for z, a in zip(lasts, firsts, strict=False)]
    extends = [z is not None and len(z) // TURN == s for z, s in zip(lasts, shared, strict=False)]
    return pa.table({"path": pa.array(firsts, pa.binary()), "first_shared": pa.array(shared, pa.int64()),
                     "first_extends": pa.array(extends, pa.bool_())})


def prefix_tree(lists: DataFrame, forest: int = FOREST) -> DataFrame:
    """All nodes of the tree over ``lists`` (conv_id and turns, as ``turn_lists`` gives them).

    conv_id is a node's smallest member, parent_conv_id that of its parent.  n_convs counts the
    conversations that begin so, n_children the different next turns, n_leaves the nodes below that
    have none.  saved_tokens are the bytes that storing each node's last turn once saves, summed over
    the node and all below it; ends_sha256 digests the list of conversations that end at the node.
    """
    work = new_work_path(lists.sparkSession, "conversation_trie")
    digests = F.transform("turns", lambda t: F.hex(t["digest"]))
    members = lists.select(F.unhex(F.array_join(digests, "")).alias("path"),
                           F.transform("turns", lambda t: t["bytes"]).alias("sizes"), "conv_id")
    members = members.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    paths = members.mapInArrow(_paths, SCHEMA).withColumn("part", F.spark_partition_id())
    paths = write_and_read(paths, f"{work}/paths")

    # One row for each task that sorted.
    edges = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    firsts = lists.sparkSession.createDataFrame(_first_shared(edges.toArrow()), "path binary, first_shared long, first_extends boolean")
    known = paths.where("shared IS NOT NULL").drop("part").union(
        paths.where("shared IS NULL").join(firsts, "path").select(
            "path", "sizes", "first_shared", "first_extends", "conv_id", "members", "ends"))
    ordered = known.repartitionByRange("path").sortWithinPartitions("path")
    nodes = ordered.mapInArrow(partial(_forests, forest), NODE_SCHEMA)
    nodes = write_and_read(nodes, f"{work}/nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parted = nodes.where("node IS NOT NULL").groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in sums),
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")).select(*NODES)
    every = nodes.where("node IS NULL").union(parted)
    above = parted.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = every.where("parent IS NULL").union(
        every.where("parent IS NOT NULL").join(above, "parent").withColumn("parent_conv_id", F.col("above")).select(*NODES))
    return named.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def run_conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of conversations that share the openings of their families."""
    return prefix_tree(shared_openings(turn_lists(spark.read.parquet(f"{sf_dir}/conversations.parquet"))))
