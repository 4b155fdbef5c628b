"""A Parquet table kept current by key: merge-on-read deltas with periodic compaction.

Each merge (one streaming micro-batch, numbered by its epoch) writes its
rows as they are, as ``<root>/epoch=<n>/``.  Every ``compact_every``-th epoch is
instead folded with those before it into one part ``<root>/base=<n>/`` with one
row per key, every ``compact_every`` such parts into a larger one, and so on.
A folder counts once its write finished (``_SUCCESS``).  Reading folds the
largest parts and the epochs after them, keeping the row with the greatest
``order`` per key (a ``max_by`` aggregate, combined map-side).

A micro-batch therefore costs a write of its own size, and each row is
written again only as often as the logarithm of the number of epochs, however the keys of a
batch are spread.  Every write goes to a new ``attempt=<id>`` folder below
its epoch or base and nothing is ever deleted; writing an epoch or a base
again from the same inputs gives the same rows, and a read takes one
completed attempt of each, so replaying a micro-batch after a failure
neither loses nor repeats rows.  Folders older than the newest base are no
longer read; a retention job may remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from comptide.operators.windows import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _attempts(spark: SparkSession, folder) -> list[str]:
    """Paths of the completed attempts below one epoch or base folder, by name."""
    jvm = spark._jvm
    p, fs = _fs(spark, folder)
    done = []
    for st in fs.listStatus(p):
        if st.isDirectory() and st.getPath().getName().startswith("attempt=") \
                and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(st.getPath().toString())
    return sorted(done)


def committed(spark: SparkSession, root: str, kind: str) -> list[int]:
    """Numbers of the ``kind`` folders (``epoch`` or ``base``) with a completed attempt, ascending."""
    return sorted(committed_paths(spark, root, kind))


def committed_paths(spark: SparkSession, root: str, kind: str) -> dict[int, str]:
    """For each completed ``kind`` folder, the path of its first completed attempt."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return {}
    out = {}
    prefix = f"{kind}="
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            done = _attempts(spark, st.getPath().toString())
            if done:
                out[int(name[len(prefix):])] = done[0]
    return out


def _parts(spark: SparkSession, root: str, last: int | None = None, span: int | None = None) -> list[str]:
    """Paths of the largest parts that hold the ``span`` epochs up to ``last`` (by default all), and of the epochs between."""
    epochs, bases = committed_paths(spark, root, "epoch"), committed_paths(spark, root, "base")
    at = max([*epochs, *bases], default=-1) if last is None else last
    end = -1 if span is None else at - span
    paths = []
    while at > end:
        size = _span_of(bases[at]) if at in bases else 1
        # A folded epoch has no folder of its own, so its part is taken even if it reaches further back.
        whole = size > 1 and (span is None or size <= span or at not in epochs)
        if whole or at in epochs:
            paths.append(bases[at] if whole else epochs[at])
        at -= size if whole else 1
    return paths


def _read(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def _span_of(path: str) -> int:
    """Number of epochs in a part, from its folder's name."""
    return int(path.rsplit("attempt=", 1)[1].split("-")[0])


def read_table(spark: SparkSession, root: str, schema: StructType, keys, order) -> DataFrame:
    """Current contents of the table: one row per key."""
    paths = _parts(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    rows = _read(spark, paths, schema)
    one_base = len(paths) == 1 and paths[0].rsplit("/", 2)[1].startswith("base=")
    return rows if one_base else latest_per_key(rows, keys, order)


def merge_epoch(batch: DataFrame, root: str, epoch: int, keys, order, compact_every: int = 8) -> None:
    """Merge one batch of rows into the table as epoch ``epoch``.

    Within the batch, and against the stored rows, the row with the
    greatest ``order`` wins per key.  An epoch is folded with as many epochs as the
    largest power of ``compact_every`` (2 or more) that divides their number, so
    the decision depends only on the epoch number and a replayed epoch repeats it.
    """
    spark = batch.sparkSession
    span = 1
    while (epoch + 1) % (span * compact_every) == 0:
        span *= compact_every
    if span == 1:
        batch.write.parquet(f"{root}/epoch={epoch}/attempt={uuid.uuid4().hex}")
        return
    before = _parts(spark, root, last=epoch - 1, span=span - 1)
    rows = batch.unionByName(_read(spark, before, batch.schema)) if before else batch
    latest_per_key(rows, keys, order).write.parquet(f"{root}/base={epoch}/attempt={span}-{uuid.uuid4().hex}")
